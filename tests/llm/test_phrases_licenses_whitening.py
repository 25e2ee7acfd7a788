"""Licence scans, collocations and whitening against plain versions, on small made-up rows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matchday.llm import licenses, phrases, whitening

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(count: int) -> list:
    """Made-up texts of few words, so that phrases repeat, with odd ones among them."""
    draw, words = np.random.default_rng(3), "The the river of stone. stone, it MIT License É x a-b apache license cc BY \n \t end!".split(" ")
    return [" ".join(draw.choice(words, int(draw.integers(0, 60)))) for _ in range(count)] + [None, "", " \t", "one", "..;", "mit license " * 9000]


def frame(spark, rows, columns="doc_id bigint, text string, lang string, n int, w1 int, phrase int"):
    return spark.createDataFrame(rows, columns).repartition(3)


def test_collocations_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PORTION", 2000)
    rows = [(k, t, (None, "en", "und", "de")[k % 4], 1, 2, 3) for k, t in enumerate(texts(300))]
    count, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LETTERS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    expected = {}
    for (lang, *words), a in count.items():
        longer = [n for (other, *w), n in count.items() if other == lang and len(w) == 3 and n >= 10 and words in (w[:2], w[1:])]
        if len(words) < 2 or a < 10 or len(words) == 2 and any(100 * n >= 50 * a for n in longer):
            continue
        parts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
        score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(parts))
        expected.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *parts[k]))
    found = phrases.collocations(frame(spark, rows), top=40).collect()
    assert sorted(map(tuple, found)) == sorted(
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, own in expected.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:40], 1))
    assert {r.lang for r in found} == {"en", "de", "und"}
    assert phrases.collocations(frame(spark, rows).where("false")).count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_counted_as_windows(spark):
    docs = frame(spark, [(0, "red fox. " * 10 + "fox den. " * 10 + "red fox den", "en"), (1, "old oak tree. " * 10, "en")],
                 "doc_id bigint, text string, lang string")
    found = {tuple(row) for row in phrases.windows(docs, 3, phrases.frequent_places(docs, 3, 10)).select("w1", "w2", "w3").collect()}
    assert ("old", "oak", "tree") in found and ("red", "fox", "") in found
    assert ("red", "fox", "den") not in found


def test_texts_are_counted_in_small_portions():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 1000, "text": ["some words " * 1000] * 1000})
    sizes = [len(tokens.number) for tokens in phrases._portions(iter([batch]))]
    assert sum(sizes) == 1000 * 2001 and max(sizes) < 400_000


def test_counts_beyond_64_bits_are_exact(spark):
    big = 3_000_000_000_000
    frequent = spark.createDataFrame([("en", "a", 1, big + 1), ("en", "b", 1, big), ("en", "a b", 2, big - 1)],
                                     "lang string, phrase string, length int, n bigint")
    row = phrases.scored(frequent.where("length = 2"), frequent).first()
    assert row.score == 1_000_000 * (big - 1) ** 2 // ((big + 1) * big)


def test_license_phrases_match_a_plain_search(spark):
    rows = [(k, t, None, 1, 2, 3) for k, t in enumerate([*texts(200), "émit license", "MIT-license/cc_by", "GNU general\nPublic (license)"])]
    found = {r.doc_id: r for r in licenses.summary(licenses.scan(frame(spark, [*rows, rows[3]]))).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LETTERS))
        places = [(k, label) for phrase, label in licenses.PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        row = found[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
            ",".join(sorted({label for _, label in places})))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""} and 0 <= row.score <= 1
    assert licenses.scan(frame(spark, rows).where("false")).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0-or-later"]),
    ("GNU Lesser General Public License v2.1, or the 3-clause BSD license", ["lgpl-2.1", "bsd-3-clause"]),
    ("Text: CC BY-NC-SA 4.0; code: GPLv3", ["cc-by-nc-sa-4.0", "gpl-3.0"]),
    ("an apache helicopter, a licensed driver and a mit of wool", []),
    ("https://creativecommons.org/licenses/by/4.0/", ["cc-by-4.0"]),
])
def test_surer_and_longer_detections_win(text, labels):
    assert [one.label for one in licenses.Scanner().scan(text)[2]] == labels


def test_contained_detections_are_left_out():
    draw = np.random.default_rng(4)
    for _ in range(200):
        found = [licenses.Found(int(a), int(a + n), int(g), str(k)) for k, (a, n, g) in
                 enumerate(zip(draw.integers(0, 12, 9), draw.integers(1, 6, 9), draw.integers(0, 3, 9)))]
        def beats(x, y):
            inside = x.first <= y.first and y.end <= x.end
            same = (x.first, x.end) == (y.first, y.end)
            return inside and (x.group < y.group or x.group == y.group and (not same or found.index(x) < found.index(y)))
        assert set(licenses.outermost(found)) == {y for y in found if not any(beats(x, y) for x in found if x is not y)}


def test_every_rule_needs_its_keyword():
    for rule in licenses.rules():
        optional = re.sub(rb"\((?:[^()]|\([^()]*\))*\)\?", b"", rule.pattern.pattern)
        assert re.search(rb"(?<![a-z])" + rule.keyword + rb"(?![a-z])", optional), rule
    assert len(licenses.rules()) >= 250


def test_eigenvectors_match_numpy():
    draw = np.random.default_rng(2)
    for size in (1, 2, 3, 17, 64):
        spread = draw.normal(size=(size, size)) * np.geomspace(1, 1e-3, size)
        matrix = spread @ spread.T
        values, vectors = whitening.leading(matrix, 4)
        expected = np.linalg.eigvalsh(matrix)[::-1][:4]
        assert np.allclose(values, expected, rtol=1e-9, atol=1e-13 * expected[0])
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * expected[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    # Equal eigenvalues: any vectors at right angles will do.
    values, vectors = whitening.leading(np.diag([5.0, 5, 5, 1, 5]), 4)
    assert np.allclose(values, 5) and np.allclose(vectors.T @ vectors, np.eye(4))


def test_whitened_vectors_match_numpy(spark):
    draw = np.random.default_rng(1)
    rows = (draw.normal(size=(300, 8)) * np.arange(1, 9) / 10).tolist()
    odd = [None, [], [None] * 8, [float("nan")] * 8, [1.0] * 7 + [float("inf")]]
    table = frame(spark, [(k, v, 1) for k, v in enumerate([*rows, *rows[:50], rows[0], *odd])], "vec_id bigint, embedding array<float>, x int")
    x = np.floor(np.array(rows, np.float32).astype(float) * 256).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    found = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    assert len(found) == 4 * 351
    sign = {c: np.sign(found[0, c].whitened * ((x[0] - sums / n) @ vectors[:, -c])) for c in range(1, 5)}
    for (vec_id, c), row in found.items():
        own = x[vec_id % 300] if vec_id < 350 else x[0]
        assert row.n == n and row.deviation == ((n * own - sums) ** 2).sum()
        assert row.whitened == pytest.approx(sign[c] * ((own - sums / n) @ vectors[:, -c]) / values[-c] ** 0.5, abs=1e-9)
        assert row.explained == pytest.approx(values[-c] / values.sum()) and row.identity_error < 1e-9
    assert whitening.whiten(table.where("false")).count() == 0
    assert whitening.whiten(table.where("vec_id in (0, 300, 350)")).count() == 0  # copies of one vector
    assert whitening.whiten(table.where("vec_id in (0, 1)")).count() == 2  # they vary in one direction
    huge = spark.createDataFrame([(1, [1e12, 1.0]), (2, [-1e12, 3.0])], "vec_id bigint, embedding array<double>")
    assert {r.deviation for r in whitening.whiten(huge).collect()} == {None}
