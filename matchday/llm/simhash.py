"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

A fingerprint has 64 bits, in two segments of 32. Two fingerprints that differ
in at most two bits differ in at most one within some segment. So a table lists
each fingerprint under both of its segments, every fingerprint looks up the
small Hamming ball around each of its own, and the complete distance of each
match is verified.

Thousands of fingerprints can share a segment. Comparing them all would take
a number of pairs that grows with their square, so the table only notes that
such a segment is crowded. Fingerprints that meet a crowded segment are
entered whole instead, as they are and with each bit flipped. An entry gathers
only fingerprints that are truly near each other, and they link to its smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from matchday.llm.components import components
from matchday.scratch import written

SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space. A shorter
    text is one shingle; one without words has the fingerprint 0. A bit is 1
    when more than half of the shingles' XXH64 hashes have it.
    """
    # Bytes methods know ASCII letters and white space only, as is wanted here.
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[first:first + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fp) of ``docs`` (doc_id of any type, text), the fingerprint as a signed integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fp"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(hashed, StructType([rows.schema["doc_id"], StructField("fp", LongType())]))


def _flips(bits: int) -> F.Column:
    """Masks that flip none or one of the lowest ``bits`` bits."""
    return F.array(*[F.lit(mask).cast("bigint") for mask in np.array([0, *(1 << bit for bit in range(bits))], np.uint64)
                     .astype(np.int64).tolist()])


def near_links(prints: DataFrame, distance: int = 2, crowd: int = 64) -> DataFrame:
    """Links that connect all different ``fp`` within ``distance`` (1 or 2) bits, as (fp, anchor).

    ``fp`` must be distinct. A segment that more than ``crowd`` fingerprints
    share is crowded, and so are those one bit from it; the links found
    connect the same fingerprints whatever the number.

    Joins merge sorted rows: Spark's estimates leave out that balls multiply the
    rows, so it would broadcast tables that are far from small.
    """
    if distance not in (1, 2):
        raise ValueError("balls of radius one find distances of 1 and 2")
    # The upper segment's number is its 33rd bit, which sets it apart from the lower one.
    segments = F.array(F.col("fp").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned("fp", 32) + F.lit(1 << 32))
    table = prints.select("fp", F.explode(segments).alias("segment"))
    ball = _flips(32 if distance == 2 else 0)

    def around(rows: DataFrame, *others: str) -> DataFrame:
        return rows.select(*others, "segment", F.explode(ball).alias("flip")).select(
            *others, F.col("segment").bitwiseXOR(F.col("flip")).alias("segment"))

    crowded = around(table.groupBy("segment").count().where(F.col("count") > crowd)).distinct()
    listed = table.join(crowded.withColumn("crowded", F.lit(True)).hint("merge"), "segment", "left").select(
        "segment", F.when(F.col("crowded").isNull(), F.col("fp")).alias("anchor")).distinct()
    matches = around(table, "fp").join(listed.hint("merge"), "segment")
    found = written(matches.where(F.col("anchor").isNull() | ((F.col("anchor") < F.col("fp")) & _near(distance)))
                    .select("fp", "anchor").distinct(), "matches")
    return found.where("anchor is not null").unionByName(
        _links_of_whole(found.where("anchor is null").select("fp"), distance))


def _links_of_whole(prints: DataFrame, distance: int) -> DataFrame:
    """The same links for fingerprints in crowded segments, by entries of whole fingerprints."""
    entries = prints.select("fp", F.explode(_flips(64)).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("entry"))
    if distance == 1:
        anchors = prints.select(F.col("fp").alias("entry"), F.col("fp").alias("anchor"))
    else:
        anchors = entries.groupBy("entry").agg(F.min("fp").alias("anchor"), F.max("fp").alias("last")).where("anchor != last")
    return (entries.join(anchors.hint("merge"), "entry").where((F.col("fp") != F.col("anchor")) & _near(distance))
            .select("fp", "anchor").distinct())


def _near(distance: int) -> F.Column:
    return F.bit_count(F.col("fp").bitwiseXOR(F.col("anchor"))) <= distance


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The group of near-duplicates of each of ``docs`` (doc_id, text).

    Columns: doc_id, fingerprint (16 hex digits), component_id: the smallest
    doc_id that links reach, the document's own included. Documents with equal
    fingerprints are linked. Texts without words share the fingerprint zero and
    are linked like any others; a null doc_id gets a row, and is smaller than no id.
    """
    prints = written(fingerprints(docs, words), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("smallest")), "distinct")
    groups = components(near_links(distinct.select("fp"), distance))
    placed = distinct.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "smallest", F.coalesce("component", "fp").alias("component"))
    roots = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return prints.join(placed.join(roots, "component").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``, with all its columns.

    It is the row with the smallest doc_id; a null id comes after all others.
    Ids may repeat: a row is known by its id and a hash of its text, and only
    one of several rows that share both stays.
    """
    # Column names of ``docs`` can't clash with the key's.
    name = "_row" + "_" * max(map(len, docs.columns))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("version"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), words, distance)
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.withColumn(name, row).join(chosen, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
