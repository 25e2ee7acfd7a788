"""Block and allow rules for URLs, as exact Bloom filter cascades.

A rule names a host and the start of a path, and fits the host's subdomains
too. The keys a URL can match are its host's endings joined with its path's
beginnings, in the shapes that occur among the rules. A Bloom filter of the
listed keys has false positives; a second filter encodes those, a third the
listed keys that the second one catches by mistake, and so on. Since the
levels are built against every key of the corpus, the cascade answers exactly
for all its pages, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.scratch import written

BITS_PER_KEY = 10
HASHES = 7
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host and path of a URL; both empty for null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(key: str, level: int, bits: int) -> Iterator[int]:
    found = xxhash.xxh64_intdigest(key.encode("utf-8"), level)
    step = (found >> 32) | 1
    return ((found + n * step) % bits for n in range(HASHES))


@dataclass
class Cascade:
    """Bloom filters whose answers alternate; ``levels`` are their bits as bytes."""

    levels: list[np.ndarray]

    def caught(self, key: str, level: int) -> bool:
        words = self.levels[level]
        return all(words[at >> 3] >> (at & 7) & 1 for at in _places(key, level, 8 * len(words)))

    def __contains__(self, key: str) -> bool:
        for level in range(len(self.levels)):
            if not self.caught(key, level):
                return level % 2 == 1
        return len(self.levels) % 2 == 1


def _bloom(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """Bits of a filter of ``count`` keys: they are merged by byte before they meet
    on the driver, which gets ``BITS_PER_KEY`` bits for each listed key at most."""
    bits = 8 * max(8, -(-BITS_PER_KEY * count // 8))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [p for key in batch.column(0).to_pylist() for p in _places(key, level, bits)]
            yield pa.RecordBatch.from_pydict({"at": pa.array(at, pa.int64())})

    merged = keys.mapInArrow(places, "at bigint").groupBy(F.floor(F.col("at") / 8).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(at % 8 as int))")).alias("bits"))
    out = np.zeros(bits // 8, np.uint8)
    for row in merged.collect():
        out[row["byte"]] = row["bits"]
    return out


def cascade(universe: DataFrame) -> Cascade:
    """A cascade that knows exactly which keys of ``universe`` (key, listed) are listed."""
    found = Cascade([])
    inside, outside = universe.where("listed").select("key"), universe.where("not listed").select("key")
    while count := inside.count():
        level = len(found.levels)
        found.levels.append(_bloom(inside, level, count))
        inside, outside = written(_caught(outside, found, level), "false-positives"), inside
    return found


def _caught(keys: DataFrame, so_far: Cascade, level: int) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(so_far)

    @F.pandas_udf("boolean")
    def caught(column: pd.Series) -> pd.Series:
        return column.map(lambda key: shared.value.caught(key, level)).astype(bool)

    return keys.where(caught("key"))


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and action (``allow`` or ``block``). The longest
    fitting rule decides, of equally long ones that with the longer host.
    Columns: page_id, host, path, rule (null when none fits), verdict. A URL
    that is on no list is allowed, and so is null.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    # The shapes of rules: how many labels a host has and how long a path is. Few, whatever the list's length.
    shapes = rules.select((F.length("host") - F.length(F.replace("host", F.lit("."))) + 1).alias("labels"),
                          F.length("path").alias("letters")).distinct().collect()
    labels = F.length("host") - F.length(F.replace("host", F.lit("."))) + 1
    fits = [F.when((labels >= s["labels"]) & (F.length("path") >= s["letters"]), F.struct(
        F.substring_index("host", ".", -s["labels"]).alias("h"), F.left("path", F.lit(s["letters"])).alias("p")))
        for s in shapes]
    none = F.expr("cast(array() as array<string>)")
    ordered = F.array_sort(F.array_compact(F.array(*fits)), lambda a, b: _longer(b) - _longer(a)) if fits else none
    keyed = parsed.withColumn("keys", F.transform(ordered, lambda x: F.concat(x["h"], x["p"])) if fits else none)

    listed = rules.select(F.concat("host", "path").alias("key"), "action").distinct()
    universe = written(keyed.select(F.explode("keys").alias("key")).distinct().join(listed, "key", "left")
                       .select("key", "action"), "url-keys")
    actions = ("block", "allow")
    built = {a: cascade(universe.select("key", F.coalesce(F.col("action") == a, F.lit(False)).alias("listed")))
             for a in actions}
    shared = pages.sparkSession.sparkContext.broadcast(built)

    @F.pandas_udf("rule string, verdict string")
    def decide(keys: pd.Series) -> pd.DataFrame:
        found = [next(((key, a) for key in own for a in actions if key in shared.value[a]), (None, "allow")) for own in keys]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    return keyed.withColumn("decided", decide("keys")).select("page_id", "host", "path", "decided.rule", "decided.verdict")


def _longer(key: F.Column) -> F.Column:
    """Rank of a key: its length, then its host's."""
    return (F.length(key["h"]) + F.length(key["p"])) * 65536 + F.length(key["h"])
