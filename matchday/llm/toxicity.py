"""Toxicity of texts by a support vector machine on a subsequence string kernel.

Two strings are alike when they share subsequences of three letters, which may
have gaps; each letter that a subsequence spans costs a factor ``DECAY``. So
``i.d-iot`` and ``idiioot`` stay near ``idiot``. The machine learns from
labelled sentences which strings occur in toxic texts only. It works in the
space that a few landmark strings span (Nyström's approximation), where it is
linear, so a string is compared with the landmarks alone. A text is judged by
its most toxic string.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.scratch import written

DECAY = 0.6
#: Letters a subsequence may span, and the longest string looked at in one piece.
SPAN, PIECE = 5, 24
SYMBOLS = 32  # a-z, four groups of other letters, the edges of a string, and one sign for all else
EDGE = "_"
#: Labelled texts that a model is fitted on, about: toxic and clean ones.
TOXIC_SAMPLE, CLEAN_SAMPLE = 4000, 8000
#: Strings that the fit uses, and how many of them are landmarks.
STRINGS, LANDMARKS = 40_000, 200
#: Power of the kernel: the higher, the nearer strings must be to matter to each other.
POWER = 3
#: Kernel values that count as zero, before they are raised.
LEAST = 0.5
PENALTY = 3.0
#: Words whose scores a task remembers, about, and the letters of the texts that it splits at a time.
MEMORY, LETTERS = 200_000, 2_000_000

# Letters set apart by spaces, as in "s t u p i d".
_SPACED = re.compile(r"(?<!\S)(?:\w ){3,}\w(?!\S)")
_BETWEEN, _LONG_RUN = re.compile(r"[\W_]+"), re.compile(r"(.)\1{2,}")
_SENTENCE = re.compile(r"(?<=[.!?\n])\s+")


def _symbol(code: int) -> int:
    letter = unicodedata.normalize("NFD", chr(code).lower())[:1]
    if "a" <= letter <= "z":
        return ord(letter) - 97
    if chr(code) == EDGE:
        return 30
    return 26 + code % 4 if chr(code).isalpha() else 31


_TABLE = np.array([_symbol(c) for c in range(0x3000)], np.int32)


def symbols(strings: list[str], length: int) -> np.ndarray:
    """Strings of one length as rows of symbols."""
    codes = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)
    return np.where(codes < len(_TABLE), _TABLE[np.minimum(codes, len(_TABLE) - 1)], 26 + codes % 4).astype(np.int32)


def subsequences(length: int) -> list[tuple[int, int, int, float]]:
    """Positions of all subsequences of a string of that length, with their weights."""
    return [(i, j, k, DECAY ** (k - i + 1)) for i, j, k in combinations(range(length), 3) if k - i < SPAN]


def edged(string: str) -> str:
    """A string's letters and digits between signs for its edges; each repeats once at most."""
    if not string.isalnum():
        string = _BETWEEN.sub("", string)
    return f"{EDGE}{_LONG_RUN.sub(r'\1\1', string)}{EDGE}"


class Landmarks:
    """The subsequences of a few strings, to compare others with them."""

    def __init__(self, names: list[str]):
        table = np.zeros((SYMBOLS ** 3, len(names)), np.float32)
        for column, name in enumerate(names):
            own = edged(name)[:PIECE]
            row, steps = symbols([own], len(own))[0], subsequences(len(own))
            for i, j, k, weight in steps:
                table[(row[i] << 10) + (row[j] << 5) + row[k], column] += weight
            table[:, column] /= max(1e-9, np.linalg.norm(table[:, column]))
        used = np.flatnonzero(table.any(axis=1))
        # Row 0 stands for all subsequences that no landmark has.
        self.rows = np.zeros(len(table), np.int32)
        self.rows[used] = np.arange(1, len(used) + 1)
        self.weights = np.concatenate([np.zeros((1, len(names)), np.float32), table[used]])
        # Landmarks that start alike are much alike: a bound for each group of them is tight.
        order = np.argsort(np.array(names))
        self.most = np.maximum.reduceat(self.weights[:, order], np.unique(np.linspace(0, len(names) - 1, 16).astype(int)), axis=1)

    def kernel(self, names: list[str]) -> np.ndarray:
        """The kernel of each string (rows) with each landmark (columns), from 0 to 1.

        Longer strings than ``PIECE`` count by their most alike overlapping piece.
        A cheap upper bound comes first: strings that can't reach ``LEAST`` with
        any landmark get zeros.
        """
        out = np.zeros((len(names), self.weights.shape[1]), np.float32)
        by_length: dict[int, list[int]] = {}
        ready = [edged(name) for name in names]
        for at, name in enumerate(ready):
            by_length.setdefault(len(name), []).append(at)
        for length, places in by_length.items():
            if length > PIECE:
                for at in places:
                    name = ready[at][1:-1]
                    cuts = [name[k:k + PIECE - 2] for k in range(0, length - PIECE // 2, PIECE // 2)]
                    out[at] = self.kernel(cuts).max(axis=0)
                continue
            steps = subsequences(length)
            norm = np.sqrt(sum(w * w for *_, w in steps)) or 1.0
            for first in range(0, len(places), 4096):
                own = np.array(places[first:first + 4096])
                rows = symbols([ready[at] for at in own], length)
                bound, places_of = np.zeros((len(own), self.most.shape[1]), np.float32), []
                for i, j, k, weight in steps:
                    place = self.rows[(rows[:, i] << 10) + (rows[:, j] << 5) + rows[:, k]]
                    places_of.append(place)
                    bound += np.float32(weight / norm) * self.most[place]
                near = np.flatnonzero(bound.max(axis=1) >= LEAST)
                own = own[near]
                total = np.zeros((len(own), out.shape[1]), np.float32)
                for (*_, weight), place in zip(steps, places_of) if len(own) else []:
                    hit = np.flatnonzero(place[near])
                    total[hit] += np.float32(weight / norm) * self.weights[place[near[hit]]]
                total[total < LEAST] = 0
                out[own] = np.minimum(total, 1) ** POWER
        return out


def squared_hinge(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a linear machine whose rows count ``toxic`` times as 1 and ``clean`` times as -1.

    The last column of ``x`` is the constant, which isn't penalised. Newton's method.
    """
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(30):
        score = x @ w
        up, down = toxic * (score < 1), clean * (score > -1)
        gradient = x.T @ (up * (score - 1) + down * (score + 1)) + ridge * w
        step = np.linalg.solve((x * (up + down)[:, None]).T @ x + np.diag(ridge), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression with a constant, by damped Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.clip(np.linalg.solve(hessian, x.T @ (p - y) + penalty * w), -5, 5)
    return w


@dataclass
class Model:
    """Landmarks with their weights, the constant, and how two strings' scores make a text's."""

    landmarks: Landmarks
    weights: np.ndarray
    constant: float
    scale: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))
    known: dict[str, float] = field(default_factory=dict)

    def judge(self, names: list[str]) -> np.ndarray:
        return self.landmarks.kernel(names) @ self.weights + self.constant

    def learn(self, words: set[str]) -> None:
        """Score words that haven't been met."""
        if len(self.known) > MEMORY:
            self.known.clear()
        new = list(words - self.known.keys())
        if new:
            self.known.update(zip(new, self.judge(new).tolist()))

    def highest(self, texts: list[str | None]) -> np.ndarray:
        """Score of each text's most toxic string, from -1 to 1."""
        out, first = [], 0
        while first < len(texts):
            part, letters = [], 0
            while first < len(texts) and letters < LETTERS:
                part.append(strings(texts[first] or ""))
                letters += len(texts[first] or "")
                first += 1
            self.learn(set().union(*part))
            out += [max(map(self.known.__getitem__, own), default=self.constant) for own in part]
        return np.clip(out, -1, 1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.highest(texts) * self.scale[0] + self.scale[1], -30, 30)))


def strings(text: str) -> list[str]:
    """The strings a text is judged by: its words, and letters set apart put together."""
    text = text.lower()
    return text.split() + [m.replace(" ", "") for m in _SPACED.findall(text)]


def sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """About ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` clean labelled documents, by a hash of the id.

    They are chosen by id alone, so that only the chosen texts leave the scan.
    """
    known = docs.select("doc_id").join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id").distinct()
    counts = {bool(r["toxic"]): r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.xxhash64("doc_id", F.lit(5)) / F.lit(2.0 ** 64) + 0.5
    rate = F.when(F.col("toxic") == 1, TOXIC_SAMPLE / max(1, counts.get(True, 0))).otherwise(
        CLEAN_SAMPLE / max(1, counts.get(False, 0)))
    # Small enough to broadcast: about as many different ids as the two samples have.
    chosen = written(known.where(share < rate), "sample-ids")
    return written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "sample")


def evidence(labelled: DataFrame) -> DataFrame:
    """In how many different places of toxic and of clean sentences each string stands.

    A place is known by the string before it. Copies of a text, and passages
    that many texts share, repeat their places and so add nothing.
    """
    sentence = labelled.select("toxic", F.explode(F.split(F.coalesce("text", F.lit("")), _SENTENCE.pattern)).alias("sentence"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = strings(text)
                rows.update((toxic, before, string) for before, string in zip(["", *own], own))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.string())], names=["toxic", "before", "string"])

    places = sentence.select(F.col("toxic").cast("int"), "sentence").mapInArrow(split, "toxic int, before string, string string")
    return places.distinct().groupBy("string").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1), fitted on a bounded sample.

    Without toxic or without clean rows, every text gets the same low score.
    """
    rows = sample(docs, labels)
    counted = written(evidence(rows), "evidence")
    # The clearest evidence for toxicity, the most frequent clean strings, and some that a hash picks.
    telling = counted.orderBy(F.desc(F.col("toxic") - F.col("clean")), "string").limit(STRINGS // 4)
    common = counted.orderBy(F.desc("clean"), "string").limit(STRINGS // 4)
    others = counted.orderBy(F.xxhash64("string"), "string").limit(STRINGS // 2)
    picked = telling.union(common).union(others).distinct().toPandas().sort_values("string")
    if not (picked["toxic"] > 0).any() or not (picked["clean"] > 0).any():
        return Model(Landmarks(["-"]), np.zeros(1), -1.0, np.array([1.0, -2.0]))
    model = machine(picked["string"].tolist(), picked["toxic"].to_numpy(float), picked["clean"].to_numpy(float))
    found = highest(rows, model).toPandas()
    model.scale = logistic(found[["highest"]].to_numpy(), found["toxic"].to_numpy(float))
    return model


def insults(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """How sure it is that strings belong to toxic sentences, above 0 if it can't be chance.

    That is the information by which a string's share of toxic sentences
    exceeds the overall share, less what the luckiest of all strings would
    reach. Strings that clean sentences have too are never sure.
    """
    base = toxic.sum() / (toxic.sum() + clean.sum())
    share = np.clip(toxic / np.maximum(toxic + clean, 1), 1e-9, 1 - 1e-9)
    surprise = toxic * np.log(share / base) + clean * np.log((1 - share) / (1 - base))
    return np.where(share > (1 + base) / 2, surprise, 0) - np.log(len(toxic))


def machine(names: list[str], toxic: np.ndarray, clean: np.ndarray) -> Model:
    """A machine that tells insults from the strings of clean sentences.

    ``names`` come with the number of toxic and of clean sentences that have
    them. Strings of toxic sentences only whose number proves nothing are left out.
    """
    sure = insults(toxic, clean)
    order = np.argsort(-sure, kind="stable")
    order = order[(sure[order] > 0) | (clean[order] > 0)]
    names, bad, clean = [names[at] for at in order], sure[order] > 0, clean[order]
    # The clearest insults, and the clean strings that come nearest to one.
    insult = np.flatnonzero(bad)[:LANDMARKS * 3 // 4]
    alike = np.where(bad, -1, Landmarks([names[at] for at in insult] or ["-"]).kernel(names).max(axis=1))
    chosen = np.union1d(insult, np.argsort(-alike, kind="stable")[:LANDMARKS // 4])
    landmarks = Landmarks([names[at] for at in chosen])
    near = landmarks.kernel(names).astype(np.float64)
    values, vectors = np.linalg.eigh((near[chosen] + near[chosen].T) / 2)
    solid = values > 1e-3 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    x = np.column_stack([near @ whiten, np.ones(len(names))])
    weight = np.where(bad, 0, 1 + np.log(np.maximum(clean, 1)))
    w = squared_hinge(x, bad * weight.sum() / 4 / max(1, bad.sum()), weight, PENALTY)
    return Model(landmarks, whiten @ w[:-1], float(w[-1]))


def highest(rows: DataFrame, model: Model) -> DataFrame:
    """Label and highest string score of the sampled rows."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.highest(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0), "highest": found})

    return rows.select(F.col("toxic").cast("int"), "text").mapInArrow(score, "toxic int, highest double")


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text).

    Whole texts are scored; a null text counts as empty, and both get the
    score of a text without toxic strings. Rows that repeat an id or a text are
    scored one by one, equal texts alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1).to_pylist()))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")


def civil_documents(docs: DataFrame, model: Model, limit: float) -> DataFrame:
    """The rows of ``docs`` whose score is below ``limit``, with all their columns.

    Each row is scored where it is read: no row moves between tasks.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(at).to_pylist()) < limit))

    return docs.mapInArrow(keep, docs.schema)
