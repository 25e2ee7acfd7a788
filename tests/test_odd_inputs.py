"""Long numbers, yes-or-no filters, control characters in CSV, damaged and absent tables."""

from __future__ import annotations

import pytest

from matchday.functions import text
from matchday.plans import ledger, quality, serving
from matchday.sources.tables import RawInputs


def test_long_numbers_keep_their_digits(spark):
    long = "1234567890" * 5
    expected = {"12345678901234567890.0": "12345678901234567890", f"{long}.00": long, long: long, "-0.0": "0", "+007.": "7",
                "-12": "-12", "+-5": "+-5", "1e3": "1000", "1e23": "1" + "0" * 23, "1.5": "1.5", "1e300": "1e300", "x.0": "x.0",
                ".0": "0", "12345678901234567890.5": "12345678901234567890.5", " 2006.0 ": "2006"}
    frame = spark.createDataFrame([(v,) for v in expected], "v string")
    assert dict(frame.select("v", text.canonical_int_like("v")).collect()) == expected
    assert {v: serving.canonical_int_like_value(v) for v in expected} == expected


@pytest.mark.parametrize("value, kept", [(True, [1]), ("false", [2]), (" TRUE ", [1]), ("yes", []), (1, []), ("t", [])])
def test_boolean_columns_match_true_and_false_only(spark, value, kept):
    frame = spark.createDataFrame([(1, True), (2, False), (3, None)], "k int, is_host boolean")
    assert [r.k for r in serving.dynamic_filter(frame, {"is_host": value}).collect()] == kept


def test_a_damaged_table_fails_only_its_own_stage(spark, tmp_path):
    spark.range(3).coalesce(1).write.parquet(f"{tmp_path}/feed_fixtures.parquet")
    spark.range(3).coalesce(1).write.parquet(f"{tmp_path}/feed_teams.parquet")
    # Deliberately corrupted for this test: a file that isn't Parquet among good ones.
    (tmp_path / "feed_teams.parquet" / "zz.parquet").write_bytes(b"not a table" * 9)
    expected = {"sample_teams": ("failed", 0), "sample_fixtures": ("completed", 3), "sample_match_events": ("skipped", 0),
                "history": ("skipped", 0)}
    raw = RawInputs(spark, str(tmp_path))
    assert {r.source_name: (r.status, r.record_count) for r in ledger.raw_stages(raw).collect()} == expected
    absent = dict.fromkeys(["openfootball", "api_football_normalization", "football_data_normalization"], ("skipped", 0))
    assert {r.source_name: (r.status, r.record_count) for r in ledger.source_ingestion_ledger(raw).collect()} == expected | absent


def test_required_columns_are_looked_up_in_the_tables(spark):
    tables = {name: spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns if c != "team_id"))
              for name, columns in quality.REQUIRED_COLUMNS.items()}
    missing = {tuple(r) for r in quality.required_columns(spark, tables).collect()}
    assert missing == {(name, "team_id") for name, columns in quality.REQUIRED_COLUMNS.items() if "team_id" in columns} != set()
