"""Licence scans by ordered signature rules.

A text becomes a sequence of lower-case words, and regular expressions look for
licence notices, titles, names and hints in it. Few texts have any of the
words that the rules need, so most cost no more than splitting them. Detections
often overlap: ``gnu general public license version 3`` is a title, and holds a
name. A detection inside the interval of one from a surer group of rules, or
inside a longer one of its own group, is left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm import license_rules

#: How sure a licence is when a rule of each group finds it.
CONFIDENCE = ((license_rules.NOTICES, 1.0), (license_rules.TITLES, 0.9), (license_rules.NAMES, 0.7), (license_rules.HINTS, 0.3))
#: Words and the label they give wherever they stand side by side, whatever the rules find.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))

# A-Z become a-z and all ASCII but letters and digits becomes a space. Bytes of
# other characters stay, so these belong to words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_VERSION = re.compile(r"\{(\d+)\.(\d+)\}")


class Rule(NamedTuple):
    """A signature: the group it belongs to (0 is the surest), its label, keyword and pattern."""

    group: int
    label: str
    keyword: bytes
    pattern: re.Pattern


class Found(NamedTuple):
    """A detection: its first word, the word behind its last, its rule's group and label."""

    first: int
    end: int
    group: int
    label: str


def _version(match: re.Match) -> str:
    major, minor = match.groups()
    return rf"(?:version |v ?)?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


def _whole_words(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<= )(?:{pattern})(?= )".encode())


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All signature rules, the surest group first."""
    lines = [(group, line) for group, (text, _) in enumerate(CONFIDENCE) for line in text.strip().split("\n")]
    split = [(group, *line.split(None, 2)) for group, line in lines]
    return tuple(Rule(group, label, keyword.encode(), _whole_words(_VERSION.sub(_version, pattern)))
                 for group, label, keyword, pattern in split)


def words_of(text: str | None) -> list[bytes]:
    """A text's words: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or "").encode().translate(_WORDS).split()


def outermost(found: Iterable[Found]) -> list[Found]:
    """The detections that no surer or longer one contains, by position.

    Of detections with one interval and group, that of the first rule stays.
    """
    kept, reach = [], defaultdict(int)
    for one in sorted(found, key=lambda f: (f.first, -f.end, f.group)):
        # Whatever came before starts no later, so it contains this one if it reaches as far.
        if all(reach[group] < one.end for group in range(one.group + 1)):
            kept.append(one)
        reach[one.group] = max(reach[one.group], one.end)
    return kept


class Scanner:
    """Finds phrases and licences in texts."""

    def __init__(self, phrases: Iterable[tuple[str, str]] = PHRASES):
        self.phrases = [(label, phrase.encode().split(), _whole_words(re.escape(phrase))) for phrase, label in phrases]
        self.by_keyword = defaultdict(list)
        for rule in rules():
            self.by_keyword[rule.keyword].append(rule)
        self.keywords = frozenset(self.by_keyword) | {words[0] for _, words, _ in self.phrases}

    def scan(self, text: str | None) -> tuple[int, list[Found], list[Found]]:
        """Number of words, places of phrases, and detections of the rules."""
        words = words_of(text)
        present = self.keywords.intersection(words)
        if not present:
            return len(words), [], []
        joined = b" %b " % b" ".join(words)
        hits = [(m.start(), m.end(), -1, label) for label, own, pattern in self.phrases if own[0] in present
                for m in pattern.finditer(joined)]
        hits += [(m.start(), m.end(), rule.group, rule.label) for keyword in sorted(present)
                 for rule in self.by_keyword.get(keyword, ()) for m in rule.pattern.finditer(joined)]
        placed, at, word = [], 0, 0
        for start, end, group, label in sorted(hits, key=lambda hit: hit[0]):
            word += joined.count(b" ", at, start)
            at = start
            placed.append(Found(word - 1, word + joined.count(b" ", start, end), group, label))
        return len(words), [f for f in placed if f.group < 0], outermost(f for f in placed if f.group >= 0)


_PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("confidence", pa.float64())])


def scan(docs: DataFrame, phrases: Iterable[tuple[str, str]] = PHRASES) -> DataFrame:
    """Licences in every row of ``docs`` (doc_id of any type, text).

    Columns: doc_id, n_words, ``phrases`` (all places of the given phrases) and
    ``licenses`` (detections of the signature rules, none inside a surer or
    longer one). Both are arrays of label, first_word (from 0), n_words and
    confidence, by position. Whole texts are read where they lie. A null or
    empty text has no words and two empty arrays; repeated rows are scanned one
    by one, and other columns of ``docs`` don't matter.
    """
    phrases = tuple(phrases)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases)

        def place(one: Found) -> dict:
            return {"label": one.label, "first_word": one.first, "n_words": one.end - one.first,
                    "confidence": CONFIDENCE[one.group][1] if one.group >= 0 else 0.7}

        for batch in batches:
            rows = [scanner.scan(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _, _ in rows], pa.int64()),
                 *(pa.array([[place(one) for one in row[k]] for row in rows], pa.list_(_PLACE)) for k in (1, 2))],
                names=["doc_id", "n_words", "phrases", "licenses"])

    place = "array<struct<label: string, first_word: bigint, n_words: bigint, confidence: double>>"
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(found, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, "
                                  f"phrases {place}, licenses {place}")


def summary(scanned: DataFrame) -> DataFrame:
    """One row of counts and labels for each row of :func:`scan`.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    phrases; ``labels`` adds what the rules found. ``score`` is the highest
    confidence of all, 0 without any.
    """
    def labels(places: F.Column) -> F.Column:
        return F.array_join(F.sort_array(F.array_distinct(places)), ",")

    both = F.concat("phrases", "licenses")
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"), labels(both["label"]).alias("labels"),
        F.coalesce(F.array_max(both["confidence"]), F.lit(0.0)).alias("score"))
