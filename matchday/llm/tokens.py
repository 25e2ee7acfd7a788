"""Token ids of whole texts, with the tokenizers library.

Natural text repeats its words, and a byte-pair tokenizer splits at spaces
before it merges anything, so the ids of a word do not depend on its
neighbours. :class:`WordEncoder` therefore encodes each word once, keeps the
result, and assembles texts from words. Its ids equal those of
``Tokenizer.encode`` on the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

END_ID = 0

# A word of Latin letters with at most one mark behind it, and perhaps a second
# one on the next line: rules that split by character class split it into the
# groups of this pattern.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)(?:\n([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?))?")

# White space that runs on behind a space or before one is split in one go. The
# pattern begins with the space, so that a search goes from space to space.
_RUNS_ON = re.compile(r" (?<=\s )").search


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level tokenizers write for each byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def _latin(text: str) -> bool:
    """Whether all letters are of Latin-1, where lower case depends on no neighbour."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class _Known(dict):
    """Word -> its ids as bytes, in two generations.

    Words that were not met since the last change of generation are forgotten
    at the next one. Words with a line end in them hardly ever recur, so they
    aren't kept.
    """

    def __init__(self, learn: Callable[[str], bytes]):
        self._learn, self._before = learn, {}

    def __missing__(self, word: str) -> bytes:
        ids = self._before.get(word) or self._learn(word)
        if "\n" not in word:
            self[word] = ids
        return ids

    def age(self) -> None:
        self._before = dict(self)
        self.clear()


def _bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordEncoder:
    """Encodes texts with a tokenizer file, word by word.

    The tokenizer must split texts at spaces and be byte-level. At most about
    ``max_words`` words are remembered, the frequent ones for longest. Texts that
    hold one of the tokenizer's own tokens, such as an end mark, are encoded in
    one piece: these tokens split a text before spaces do.
    """

    def __init__(self, path: str, max_words: int = 750_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        own = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._marked = re.compile("|".join(sorted(own, key=len, reverse=True)) or "(?!)").search
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        self._letters = _byte_letters()
        self._table = {b: self._letters[b] for b in range(256)}
        probe = self._whole(" a")
        self._space = self._letters[32] if probe != self._whole("a") else ""
        self._lower = self._whole("Ab") == self._whole("ab")
        self._marks = {m: _bytes(self._whole(m)) for m in ".,;:!?\n"} | {"": b""}
        words = ("Plain", "words", "étÉ", "ÀB", "x")
        self._direct = all(self._letters_only(self._space, w) == _bytes(self._whole(" " + w))
                           and self._letters_only("", w) == _bytes(self._whole(w)) for w in words)
        self._inner = _Known(lambda w: self._learn(w, " "))
        self._first = _Known(lambda w: self._learn(w, ""))

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _with_marks(self, text: str) -> list[int]:
        self.tokenizer.encode_special_tokens = False
        try:
            return self._whole(text)
        finally:
            self.tokenizer.encode_special_tokens = True

    def _letters_only(self, space: str, word: str) -> bytes:
        """Ids of a run of letters, straight from the merge table."""
        if self._lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode("utf-8").decode("latin-1").translate(self._table)
        return _bytes([t.id for t in self.tokenizer.model.tokenize(space + word)])

    def _learn(self, word: str, before: str) -> bytes:
        if self._direct and word.isalpha() and word.isascii():
            return self._letters_only(self._space if before else "", word)
        plain = self._direct and _PLAIN.fullmatch(word)
        if not plain:
            return _bytes(self._whole(before + word))
        letters, mark, below, last = plain.groups()
        if len(letters) == len(word):
            return self._letters_only(self._space if before else "", word)
        ids = (self._inner if before else self._first)[letters] + self._marks[mark]
        return ids + self._marks["\n"] + self._first[below] + self._marks[last] if below else ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers."""
        if not text:
            return np.zeros(0, np.uint32)
        if self._marked(text):
            return np.array(self._with_marks(text), np.uint32)
        for known in (self._inner, self._first):
            if len(known) > self.max_words // 2:
                known.age()
        if self._lower and _latin(text):
            text = text.lower()  # so that fewer words are different
        parts = text.split(" ")
        if not parts[0] or _RUNS_ON(text):
            joined = parts[:1]
            for part in parts[1:]:
                if not joined[-1] or joined[-1][-1].isspace():
                    joined[-1] += " " + part
                else:
                    joined.append(part)
            parts = joined
        return np.frombuffer(self._first[parts[0]] + b"".join(map(self._inner.__getitem__, parts[1:])), np.uint32)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(path)
