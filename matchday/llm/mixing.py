"""Mixing the sources of a corpus to target weights.

Every document gets a hash-random key. The documents of a source, in the order
of their keys, are a line of words; the mix takes words from its start up to
the source's budget, starting again when the budget exceeds the source. The
place of a document on that line is a distributed prefix sum: the range of
keys is cut into slices, slices are summed, and only rows of one slice are
ever sorted together. So a source of any size spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.scratch import written

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source for each shuffle partition of the session.
SLICES = 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source, from (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and
    divide ``share`` times all words. No target exceeds ``most`` times its
    source; what a source can't give is shared by the others by weight. So all
    others get a common level per unit of weight. Taking out the sources in
    the order in which they run out raises the level as long as they do run
    out, and lowers it from then on: the highest level is the right one. One
    row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.select("source", "source_size", (F.row_number().over(by_name) - 1).alias("turn")).select(
        "source", "source_size", (F.col("source_size") * F.lit(float(most))).alias("cap"),
        F.get(F.array(*map(F.lit, weights)), F.col("turn") % len(weights)).cast("double").alias("weight"),
        (F.sum("source_size").over(everything) * F.lit(float(share))).alias("total"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    levels = weighed.withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                                / F.sum("weight").over(onward))
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 7) -> DataFrame:
    """How many words the mix takes from each of ``docs`` (doc_id, text, source).

    Columns: doc_id, source, size (words of the text; null: 0), source_size,
    target, taken. ``taken`` counts repeats; the document at which the budget
    ends gives only the words up to there, so a source's ``taken`` sums to its
    rounded target. The order depends on the ids, the texts and ``seed``
    alone, so reruns agree. Rows that repeat an id are separate documents.
    """
    return _mix(docs.select("doc_id", "text", "source"), weights, share, most, seed)


def _mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
         seed: int = 7) -> DataFrame:
    """:func:`mix` with all columns of ``docs`` but the text."""
    carried = [name for name in docs.columns if name != "text"]
    slices = SLICES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The text spreads rows without an id, or with the same one, over the slices.
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)
    sized = written(docs.select(
        *carried, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        key.alias("key")).withColumn("slice", F.floor(F.col("key") / F.lit(2.0 ** 63) * slices)), "sizes")
    per_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(per_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, most)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = per_slice.select(F.col("source").alias("s"), F.col("slice").alias("k"),
                              F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("base"))
    placed = placed.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")
    inside = (Window.partitionBy("source", "slice").orderBy("key", *carried, "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("base") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    budget = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.greatest(F.lit(0), F.least("size", F.col("budget") - F.col("epochs") * F.col("source_size") - F.col("start")))
    return (sized.join(placed, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
            .withColumns({"start": start, "budget": budget, "epochs": whole})
            .select(*carried, "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + rest).cast("bigint").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns.

    Documents stay whole: the one at which a budget ends is taken when at
    least half of it lies within the budget. Documents without words are not
    part of a mix.
    """
    # Ids may repeat or be missing, so each row gets a number of its own, kept by writing it.
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "documents")
    plan = _mix(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), **options).select(
        "row", F.round(F.try_divide("taken", "size")).cast("int").alias("times")).where("times > 0")
    return rows.join(plan, "row").select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")
