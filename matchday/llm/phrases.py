"""Collocations: phrases whose words belong together.

Each word is taken with the words that follow it in its piece of text, up to
the longest phrase, and padded where the piece ends. Only these longest windows
are counted. Every shorter phrase begins some of them, so a rollup over their
first words sums up its count, and texts are expanded once, not once for each
length.

Most windows occur once and belong to no frequent phrase. So a first pass counts
phrases of all lengths by a hash, in a table of fixed size, and windows are padded
from where their beginning is surely too rare. Their shorter beginnings keep
their counts. In a corpus of many billions of words the table fills up, and then
more rare windows are counted than would be needed, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.scratch import written

UNKNOWN = "und"
#: Scores are fractions of this.
SCALE = 1_000_000
#: Phrases are counted in 2 ** PLACE_BITS places, and these in blocks of 2 ** BLOCK_BITS, 16 at most.
PLACE_BITS, BLOCK_BITS = 28, 16
#: Bytes of text that a task counts at a time, about. The arrays made of them take many times as much memory.
PORTION = 2_000_000

# A-Z become a-z, spaces and tabs a space, marks and line ends a byte that no text has.
_BREAK = b"\xff"
_BYTES = bytes(c + 32 if 65 <= c <= 90 else 32 if c in b" \t" else 255 if c in b".,;:!?\n\v\f\r" else c for c in range(256))


class _Numbers(dict):
    """Words by the order in which they were first met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class Tokens:
    """The words of a batch of texts as numbers, one after the other; 0 ends each piece."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        numbers, found = _Numbers({_BREAK: 0}), []
        for text in texts:
            words = (text.as_py() or "").encode().translate(_BYTES).replace(_BREAK, b" \xff ").split()
            found.append(np.fromiter(map(numbers.__getitem__, [*words, _BREAK]), np.int64, len(words) + 1))
        self.words = list(numbers)
        self.number = np.concatenate(found) if found else np.zeros(0, np.int64)
        languages = languages.dictionary_encode()
        self.languages = languages.dictionary
        self.language = np.repeat(languages.indices.to_numpy().astype(np.int64), [len(f) for f in found])

    def ahead(self, steps: int) -> np.ndarray:
        """The word that stands so many steps behind each."""
        return np.concatenate((self.number[steps:], np.zeros(min(steps, len(self.number)), np.int64)))

    def places(self, longest: int) -> Iterator[np.ndarray]:
        """For phrases of two words, three and so on up to ``longest``: the place in the table
        of the one that starts at each word, -1 where the piece ends before it does."""
        def hashes(values: list) -> np.ndarray:
            return np.array([xxhash.xxh64_intdigest(v) for v in values], np.uint64)

        own, inside = hashes(self.words), self.number > 0
        mixed = own[self.number] ^ hashes(self.languages.to_pylist())[self.language]
        for steps in range(1, longest):
            after = self.ahead(steps)
            inside = inside & (after > 0)
            mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) ^ own[after]
            place = (mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - PLACE_BITS)
            yield np.where(inside, place.astype(np.int64), -1)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    """The tokens of rows (lang, text), a portion at a time."""
    for batch in batches:
        sizes = np.cumsum([len(text.as_buffer() or b"") if text.is_valid else 0 for text in batch.column(1)])
        cuts = np.flatnonzero(np.diff(sizes // PORTION)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
            part = batch.slice(start, stop - start)
            yield Tokens(part.column(1), part.column(0))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")


def _slices(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Bytes, cut at ``ends`` (the first is 0), as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values.astype(np.uint8))])


def frequent_places(docs: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bit for each place in the table: whether its phrases occur ``least`` times together."""
    size = 1 << BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _portions(batches):
            places, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *tokens.places(longest)]), return_counts=True)
            # Each place as often as it counts. Steps between them are small, so their high bytes take hardly any room.
            places = np.repeat(places[places >= 0], np.minimum(counts[places >= 0], least))
            blocks, starts = np.unique(places >> BLOCK_BITS, return_index=True)
            steps, ends = np.diff(places, prepend=0), np.append(starts, len(places))
            steps[starts] = places[starts] & (size - 1)
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), _slices(steps & 255, ends), _slices(steps >> 8, ends)],
                                             names=["block", "low", "high"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, kind = {}, np.min_scalar_type(least)
        for batch in batches:
            for block, low, high in zip(*(column.to_pylist() for column in batch.columns)):
                steps = np.frombuffer(low, np.uint8) + (np.frombuffer(high, np.uint8).astype(np.int64) << 8)
                places, counts = np.unique(np.cumsum(steps), return_counts=True)
                own = total.setdefault(block, np.zeros(size, kind))
                own[places] = np.minimum(own[places] + counts, least)
        bits = [np.packbits(own >= least).tobytes() for own in total.values()]
        yield pa.RecordBatch.from_pydict({"block": pa.array(total, pa.int32()), "bits": pa.array(bits, pa.binary())})

    parts = _texts(docs).mapInArrow(count, "block int, low binary, high binary")
    out = np.zeros((1 << PLACE_BITS - BLOCK_BITS, size // 8), np.uint8)
    for row in parts.repartition("block").mapInArrow(add, "block int, bits binary").toLocalIterator():
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def windows(docs: DataFrame, longest: int, frequent: np.ndarray) -> DataFrame:
    """Every word of ``docs`` (text, lang) as ``w1`` with those that follow it in ``w2``, ``w3``...

    ``n`` counts equal windows of a portion of the texts. Words are empty from where
    the piece of text has ended, or the phrase up to there has no bit in ``frequent``.
    """
    shared, names = docs.sparkSession.sparkContext.broadcast(frequent), [f"w{k}" for k in range(1, longest + 1)]

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _portions(batches):
            start, places = np.flatnonzero(tokens.number), tokens.places(longest)
            key, columns = tokens.language[start], []
            open_ = np.ones(len(start), bool)
            for k in range(longest):
                if k:
                    place = next(places)[start]
                    open_ &= (place >= 0) & (shared.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 > 0)
                columns.append(np.where(open_, tokens.ahead(k)[start], 0))
                # The number of each different beginning, up to this word.
                key = np.unique(key * len(tokens.words) + columns[-1], return_inverse=True)[1]
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            words = pa.array([b"", *tokens.words[1:]], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([
                tokens.languages.take(pa.array(tokens.language[start[first]])),
                *(words.take(pa.array(column[first])) for column in columns), pa.array(count, pa.int64())], names=["lang", *names, "n"])

    return _texts(docs).mapInArrow(lead, f"lang string, {', '.join(f'{name} string' for name in names)}, n bigint")


def counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Phrases of up to ``longest`` words and how often they occur: lang, phrase, length, n.

    Phrases are joined by spaces. The empty phrase, of length 0, has the number
    of all words of its language. Phrases that occur less than ``least`` times
    may be absent.
    """
    names = [f"w{k}" for k in range(1, longest + 1)]
    found = windows(docs, longest, frequent_places(docs, longest, least))
    top = written(found.groupBy("lang", *names).agg(F.sum("n").alias("n")), "windows")
    shorter = top.rollup("lang", *names[:-1]).agg(F.sum("n").alias("n")).where("lang is not null")
    every = shorter.withColumn(names[-1], F.lit(None).cast("string")).unionByName(top)
    # Sums over fewer words have nulls in place of the others. Those that end in padding count no phrase.
    words = F.array_compact(F.array(*names))
    return every.where(~F.exists(words, lambda word: word == "")).select(
        "lang", F.array_join(words, " ").alias("phrase"), F.size(words).alias("length"), "n")


def outermost(frequent: DataFrame, share: int) -> DataFrame:
    """Phrases of two words or more that don't mostly occur inside a longer one.

    A phrase goes if a longer phrase of ``frequent`` holds its words side by
    side and is at least ``share`` percent as frequent.
    """
    phrases = frequent.where("length > 1")
    inner = (phrases.where("length > 2").select("length", "lang", F.col("n").alias("longer"), F.split("phrase", " ").alias("words"))
             .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
             .select("lang", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase"), "longer"))
    most = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(most, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("n"))).drop("longer")


def scored(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """``phrases`` by how much more often they occur than their parts suggest, at their weakest cut.

    Columns: lang, phrase, a (its count), l and r (counts of the parts before
    and behind the cut, from ``frequent``) and score: a squared over l times r,
    in millionths, rounded down. Of cuts with equal scores the first counts.
    """
    cuts = (phrases.withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - length)")))
    before = frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    behind = frequent.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Products of two counts exceed 64 bits, but not 38 digits.
    a, l, r = (f"cast({name} as decimal(16,0))" for name in "alr")
    rated = cuts.join(before, ["lang", "first"]).join(behind, ["lang", "rest"]).withColumn(
        "score", F.expr(f"({SCALE} * {a} * {a}) div ({l} * {r})"))
    return rated.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def best(rated: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language by score, count and phrase, with their rank.

    A language's phrases are ranked in many parts first, so that no task gets them all.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = int(rated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    ahead = rated.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(
        F.col("rank") <= top)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang), best first.

    They have 2 to ``longest`` words and occur ``least`` times or more.
    Columns: lang, rank, phrase, a, l, r, n and score, as :func:`scored` explains
    them; n is the number of all words of the language. Letters A-Z are
    lower-cased; words end at spaces and tabs, phrases also at marks and line
    ends. Phrases with equal scores are ranked by count, then by their bytes.

    A null lang counts as ``und``. Null and empty texts have no words, repeated
    rows count each time, and a language without frequent phrases has no rows.
    """
    # Parts of a frequent phrase are at least as frequent, so the others aren't needed.
    frequent = written(counts(docs, longest, least).where((F.col("n") >= least) | (F.col("length") == 0)), "phrases")
    words = frequent.where("length = 0").select("lang", "n")
    found = best(scored(outermost(frequent, share), frequent), top)
    return found.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
