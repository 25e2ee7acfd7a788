"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to all filters whose directions it
lies near enough to. Vectors near each other share filters with high
probability, others hardly ever. Directions are pairs of code words, one for
each half of the coordinates, so that a vector's filters are decoded from two
short lists instead of being compared with every direction. Many codes, each
with its own rotation, see to it that no vector is left without filters.
Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import components
from matchday.scratch import written

#: Vectors that a filter holds by chance.
MEMBERS = 300
#: Filters that two vectors at the least similarity share on average. Nearly all such pairs then share one.
SHARED = 8
#: Codes for each filter that a vector is in. Filters of one code tend to hold the same vectors, those of several don't.
CODES = 2
#: Vectors of one filter that are compared at once; larger filters are split into blocks of about this size.
BLOCK = 1500
#: Coordinates that shorter vectors are filled up to, with zeros: in few dimensions small caps hold no pairs.
LEAST_SIZE = 64


def _above(size: int) -> tuple[np.ndarray, np.ndarray]:
    """For cosines from -1 to 1: how dense random vectors lie there around a direction, and which share lies nearer."""
    cosine = np.linspace(-1, 1, 20001)
    dense = (1 - cosine ** 2) ** ((size - 3) / 2)
    return dense, np.cumsum(dense[::-1])[::-1] / dense.sum()


@lru_cache(maxsize=8)
def cap(vectors: int, size: int, least: float) -> tuple[float, int, int]:
    """Smallest cosine to a filter's direction, codes, and code words in each half, for a number of vectors.

    Caps shrink as a corpus grows, so that a filter's size stays the same. Two
    near vectors are then less often in the same cap, and the number of
    filters grows so that they share as many as before.
    """
    share, cosine = min(0.05, MEMBERS / max(1, vectors)), np.linspace(-1, 1, 20001)
    dense, above = _above(max(size, LEAST_SIZE))
    height = float(np.interp(-share, -above, cosine))
    inside, weight = cosine[cosine > height], dense[cosine > height]
    # A vector at the least similarity to one inside lies anywhere on a circle around it.
    reach = np.maximum((1 - least ** 2) * (1 - inside ** 2), 1e-12) ** 0.5
    both = np.interp((height - least * inside) / reach, cosine, _above(max(size, LEAST_SIZE) - 1)[1])
    filters = SHARED * weight.sum() / (weight * both).sum()
    codes = ceil(CODES * filters)
    return height, codes, max(2, round((filters / codes / share) ** 0.5))


@lru_cache(maxsize=8)
def directions(size: int, codes: int, words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The code words of both halves of the coordinates, for each code. Every code rotates the coordinates its own way."""
    full, found = max(size, LEAST_SIZE), []
    draw = np.random.default_rng(full)
    for _ in range(codes):
        turn = np.linalg.qr(draw.normal(size=(full, full)))[0][:size]
        halves = [draw.normal(size=(n, words)) for n in (full // 2, full - full // 2)]
        left, right = (h / np.linalg.norm(h, axis=0) / 2 ** 0.5 for h in halves)
        found.append((turn[:, :full // 2] @ left, turn[:, full // 2:] @ right))
    return found


def filters_of(unit: np.ndarray, height: float, codes: int, words: int) -> list[np.ndarray]:
    """Numbers of the filters that hold each row of ``unit``."""
    rows, numbers = [], []
    for code, (left, right) in enumerate(directions(unit.shape[1], codes, words)):
        first, second = unit @ left, unit @ right
        # Only first words that reach the height with the best second one are tried with all of these.
        row, own = np.nonzero(first >= height - second.max(axis=1, keepdims=True))
        lead, other = np.nonzero(second[row] >= (height - first[row, own])[:, None])
        rows.append(row[lead])
        numbers.append((code * words + own[lead]) * words + other)
    row = np.concatenate(rows)
    return np.split(np.concatenate(numbers)[np.argsort(row, kind="stable")],
                    np.cumsum(np.bincount(row, minlength=len(unit)))[:-1])


def _filtered(vectors: DataFrame, count: int, least: float) -> DataFrame:
    """Each vector with its filters, its unit vector, and a row for each filter to come."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for size, own in rows.groupby(rows["embedding"].map(len)):
                unit = np.stack(own["embedding"]).astype(np.float64)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(own["vec_id"], pa.int64()), pa.array(own["copies"], pa.int64()),
                    pa.array(own["embedding"], pa.list_(pa.float64())), pa.array([size] * len(own), pa.int32()),
                    pa.array(filters_of(unit, *cap(count, size, least)), pa.list_(pa.int64()))],
                    names=["vec_id", "copies", "embedding", "size", "filters"])

    return vectors.mapInArrow(decode, "vec_id bigint, copies bigint, embedding array<double>, size int, filters array<bigint>")


def compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links among the vectors of one filter, or between two blocks of it.

    A pair may share several filters; only the first of them counts its link.
    ``anchor`` is the smallest vector that links within the group reach.
    """
    here, (low, high) = rows["filter"].iat[0], (rows["low"].iat[0], rows["high"].iat[0])
    unit = np.stack(rows["embedding"])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    if low != high:  # pairs inside a block are compared elsewhere
        side = rows["block"].to_numpy() == low
        linked &= side[:, None] != side
    a, b = np.nonzero(linked)
    if not len(a):
        return pd.DataFrame({"vec_id": [], "links": [], "anchor": []})
    sizes = rows["filters"].map(len).to_numpy()
    numbers = np.concatenate(rows["filters"].to_numpy())
    owner = np.repeat(np.arange(len(rows)), sizes)[numbers < here]
    _, place, shared = np.unique(numbers[numbers < here], return_inverse=True, return_counts=True)
    twice = shared[place] > 1
    _, place = np.unique(place[twice], return_inverse=True)
    earlier = np.zeros((len(rows), place.max(initial=-1) + 1), np.float32)
    earlier[owner[twice], place] = 1
    links = (linked & (earlier @ earlier.T == 0)) @ rows["copies"].to_numpy()
    group = rows["vec_id"].to_numpy().copy()
    while True:
        reached = group.copy()
        np.minimum.at(reached, a, group[b])
        if (reached == group).all():
            break
        group = reached
    return pd.DataFrame({"vec_id": rows["vec_id"], "links": links, "anchor": group})


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links and groups of ``vectors`` (vec_id, embedding) by cosine similarity.

    Columns: vec_id, n_links (other vectors with a cosine of at least
    ``least`` that share a filter), component_id (the smallest vec_id that
    links reach, the vector's own included), kept (whether it is that one).
    Equal vectors are compared once and count as often as they occur. Vectors
    that are null, zero, or have null or non-finite components link with
    nothing, and vectors link only with those of their own length.
    """
    good = (F.exists("embedding", lambda x: x != 0)
            & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", F.when(good, F.col("embedding")).alias("embedding"))
    known = written(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).select("vec_id", "copies", "embedding"), "vectors")
    placed = written(_filtered(known, known.count(), least), "filters")

    member = placed.select("vec_id", "size", F.explode("filters").alias("filter"))
    blocks = member.groupBy("size", "filter").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "size", "filter", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    each = placed.withColumn("filter", F.explode("filters")).join(blocks, ["size", "filter"]).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # A block meets itself and every other one: each pair of blocks is a group.
    paired = each.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    compared = written(paired.groupBy("size", "filter", "low", "high").applyInPandas(
        lambda group: compare(group, least), "vec_id bigint, links bigint, anchor bigint"), "compared")

    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(compared.select("vec_id", "anchor"))
    found = known.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
        F.coalesce("component", "vec_id").alias("c"))
    return rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("c", "vec_id").alias("component_id"),
        F.coalesce(F.col("c") == F.col("vec_id"), F.lit(True)).alias("kept"))
