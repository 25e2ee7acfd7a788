"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams, of one to
three letters, word edges included. A document gets the language whose profile
its own list is nearest to, by the sum of how far each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
PROFILE = 400
#: Labelled documents of each language that profiles are made from, about.
SAMPLE = 2000

_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])
_LOWER = np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x110000)], np.int64)


def grams(text: str) -> np.ndarray:
    """Codes of all n-grams of a text's words: letters in 21 bits each, edges as 32."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_LETTERS[codes], _LOWER[codes], 32)
    codes = np.concatenate(([32], codes, [32]))
    codes = codes[(codes != 32) | (np.concatenate(([0], codes[:-1])) != 32)]  # one edge between words
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    inner = codes[1:-1] != 32  # a triple around an edge would join two words
    return np.concatenate((codes[codes != 32], pairs, triples[inner]))


def most_frequent(codes: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The most frequent codes, most frequent first; equal counts by code."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:most]]


def profiles(labelled: DataFrame, size: int = PROFILE, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Each language's n-grams by rank, from ``labelled`` (doc_id, text, lang).

    Made from about ``sample`` documents of each language, chosen by a hash of
    their ids. Counts are added up within tasks before they meet.
    """
    known = labelled.where("lang is not null and text is not null")
    per_language = known.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"))
    share = (F.xxhash64("doc_id", F.lit(11)) / F.lit(2.0 ** 64) + 0.5) * F.col("documents")
    chosen = known.join(F.broadcast(per_language), "lang").where(share < sample).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in batch.to_pandas().groupby("lang"):
                codes, counts = np.unique(np.concatenate([grams(t) for t in rows["text"]]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()), "gram": codes, "n": counts})

    counted = chosen.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    found: dict[str, list] = {}
    for row in top.orderBy("lang", "rank").collect():  # ``size`` rows for each language
        found.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(ranked, np.int64) for lang, ranked in found.items()}


class Ranks:
    """Out-of-place distances to all profiles at once."""

    def __init__(self, ranked: dict[str, np.ndarray]):
        self.languages = sorted(ranked)
        self.codes = np.unique(np.concatenate([*ranked.values(), [0]]))
        self.size = max([1, *map(len, ranked.values())])
        # A row for each known n-gram and one for all others; absent n-grams are out of place by ``size``.
        self.place = np.full((len(self.codes) + 1, len(ranked)), -1)
        for k, lang in enumerate(self.languages):
            self.place[np.searchsorted(self.codes, ranked[lang]), k] = np.arange(len(ranked[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """Language and score: how much nearer it is than the second, from 0.5 to 1."""
        codes = grams(text or "")
        if not self.languages or not _has_letter(codes):
            return UNKNOWN, 0.0
        own = most_frequent(codes, self.size)
        at = np.searchsorted(self.codes, own)
        at = np.where((at < len(self.codes)) & (self.codes[np.minimum(at, len(self.codes) - 1)] == own), at, len(self.codes))
        place = self.place[at]
        away = np.where(place < 0, self.size, np.abs(place - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        others = np.delete(away, best)
        second = others.min() if len(others) else self.size * len(own)
        return self.languages[best], float(second / max(1, second + away[best]))


def _has_letter(codes: np.ndarray) -> bool:
    return bool(((codes < 1 << 21) & (codes != 32)).any())


def identify(docs: DataFrame, ranked: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``docs`` (doc_id, text).

    Whole texts are read. A text that is null or has no letter is ``und``
    with score 0; equal distances go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Ranks(ranked))

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.nearest(t) for t in texts], columns=["lang", "score"])

    return docs.select("doc_id", nearest("text").alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), "found.score")
