"""Best-fit packing of documents into training sequences of fixed capacity.

Documents become token pieces of at most ``capacity`` tokens, and pieces are
packed by minimum bin slack: each sequence takes the largest piece left and
the combination of other pieces that fills the rest best, found by a
subset-sum over a bitset of reachable sums.

Only piece *lengths* matter for that, and there are at most ``capacity``
different ones. So the plan is made from the histogram of lengths, whose size
does not grow with the corpus, and says "the n-th piece of length l goes to
this sequence, at this offset". Pieces find their place with a distributed
rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.llm.tokens import END_ID, word_encoder
from matchday.scratch import written

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
PACKED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of each document's ids, the end id included.

    A document of up to ``capacity`` ids is one piece; longer ones are cut
    every ``capacity`` ids. A null text counts as empty. ``ids_crc32`` is the
    checksum of the piece's ids as little-endian unsigned 32-bit integers;
    ``part`` and ``nth`` (from 0) number the pieces of one length in one task.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), END_ID).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own), part, seen[len(own)]))
                    seen[len(own)] += 1
            yield _batch(rows, PIECES)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    types = {"bigint": pa.int64(), "int": pa.int32()}
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], names=list(names))


def fullest_fill(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``.

    ``counts``: length -> pieces available. Bit ``s`` of ``reach`` says that
    the lengths looked at so far can sum to ``s``.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        steps.append((length, reach))
        copies, step = min(counts[length], room // length), 1
        while copies:
            step = min(step, copies)
            reach |= (reach << (step * length)) & mask
            copies -= step
            step *= 2
        if reach >> room & 1:
            break
    left, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> left & 1:
            left -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int = 2048) -> np.ndarray:
    """Where the pieces of each length go, from the number of pieces per length.

    Rows (length, first rank, copies per sequence, first sequence, first
    offset), sorted by length and rank: pieces of a length fill ``copies``
    places of one sequence after the other. A combination is used as often as
    its pieces last, so the work depends on the number of lengths only.
    """
    counts = {n: c for n, c in histogram.items() if c}
    used, rows, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        largest = max(counts)
        counts[largest] -= 1
        combination = fullest_fill(capacity - largest, counts)
        counts[largest] += 1
        combination[largest] = combination.get(largest, 0) + 1
        times = min(counts[n] // copies for n, copies in combination.items())
        offset = 0
        for length, copies in combination.items():
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += times * copies
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns one row per piece with its sequence and its offset there; offsets
    are gapless from 0. Null and empty texts are pieces of one end id; rows
    that repeat a doc_id are packed like any others; an empty table gives an
    empty result.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity), "pieces")
    per_task = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    # At most ``capacity`` rows.
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(packing_plan(histogram, capacity))
    shift = 44  # a length and a rank share one sortable integer

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, copies, sequence, offset = plan.value.T
        keys = (length << shift) + first
        for batch in batches:
            own = batch.column("length").to_numpy()
            rank = batch.column("nth").to_numpy() + batch.column("base").to_numpy()
            row = np.searchsorted(keys, (own << shift) + rank, side="right") - 1
            into, slot = np.divmod(rank - first[row], copies[row])
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence[row] + into), pa.array(offset[row] + slot * own)],
                names=[*kept.schema.names, "sequence_id", "offset"])

    return pieces.join(bases, ["part", "length"]).mapInArrow(place, PACKED)
