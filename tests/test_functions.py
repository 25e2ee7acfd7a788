"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import pytest
from hypothesis import given, settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchday.functions import text
from matchday.plans import serving


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_and_clean(spark):
    values = ["  Norvania ", "\tTabbed\t", " ", "", "nan", "NaN", "None", "null", "NULL", None,
              "Inner  space", "Éstmark ", " ", "x　"]
    got = one_col(spark, values, text.clean_text)
    assert got == ["Norvania", "Tabbed", None, None, None, None, None, None, None, None,
                   "Inner  space", "Éstmark", None, "x"]
    # Cleaning twice equals cleaning once.
    assert one_col(spark, [g for g in got], text.clean_text) == got


def test_clean_ref_keeps_none_word(spark):
    assert one_col(spark, [" none ", "nan", " x "], text.clean_ref) == ["none", None, "x"]


def test_lenient_int(spark):
    values = ["2", " 3 ", "-1", "+4", "2.0", "2.7", "1e2", "", None, "x", "99999999999"]
    assert one_col(spark, values, text.lenient_int) == [2, 3, -1, 4, None, None, None, None, None, None, None]


def test_canonical_status_first_recognised_wins(spark):
    df = spark.createDataFrame([("FT", None), (" ft", None), ("mystery", "Match Finished"), (None, None),
                                ("TIMED", "x"), ("1H", None), ("PST", None), ("CANC", None), ("", "")],
                               "a string, b string")
    got = [r[0] for r in df.select(text.canonical_status("a", "b")).collect()]
    assert got == ["FINISHED", "FINISHED", "FINISHED", "UNKNOWN", "SCHEDULED", "LIVE", "POSTPONED",
                   "CANCELLED", "UNKNOWN"]


def test_extract_year(spark):
    df = spark.createDataFrame([("Cup 2013-14", "TRN-1999-1"), ("Cup", "TRN-1999-1"), (None, "TRN-2001-2"),
                                ("Cup 12019", None), ("No year", "none")], "n string, i string")
    got = [r[0] for r in df.select(text.extract_year("n", "i")).collect()]
    assert got == [2013, 1999, 2001, 2019, None]


def test_split_round(spark):
    df = spark.createDataFrame([("Group A - 1",), ("Group Stage - 1",), ("Round of 16",), ("group b",),
                                (None,), ("Group",)], "r string")
    g, s = text.split_round(F.col("r"))
    got = [(r[0], r[1]) for r in df.select(g, F.when(F.col("r").isNotNull(), s)).collect()]
    assert got == [("A", "GROUP_STAGE"), ("Stage", "GROUP_STAGE"), (None, "ROUND_OF_16"),
                   ("group b", "GROUP_STAGE"), (None, None), (None, "GROUP_STAGE")]


def test_canonical_int_like(spark):
    values = ["2006.0", "2006", " 2.00 ", "-1", "007", "", None, "abc", "2.5", " x "]
    got = one_col(spark, values, text.canonical_int_like)
    assert got == ["2006", "2006", "2", "-1", "7", None, None, "abc", "2.5", "x"]
    assert one_col(spark, got, text.canonical_int_like) == got
    for v in values:
        assert serving.canonical_int_like_value(v) == got[values.index(v)]


@hsettings(max_examples=40, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=6), min_size=2, max_size=8))
def test_descending_text_orders_like_reverse(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.orderBy(text.descending_text(F.col("w"))).collect()]
    assert got == sorted(words, key=lambda w: w.encode("utf-8"), reverse=True)


def test_match_winner_ignores_draws(spark):
    df = spark.createDataFrame([(2, 1), (1, 2), (1, 1), (None, 1)], "h int, a int")
    got = [r[0] for r in df.select(text.match_winner(F.col("h"), F.col("a"), F.lit("H"), F.lit("A"))).collect()]
    assert got == ["H", "A", None, None]


@pytest.mark.parametrize("value,expected", [(2006, "2006"), ("2006.0", "2006"), (None, None), ("x", "x")])
def test_filter_literal_canonical(value, expected):
    assert serving.canonical_int_like_value(value) == expected
