"""Token ids of whole texts, by the tokenizers library.

Ids travel as binary columns: little-endian unsigned 32-bit numbers, one after
the other. That is four bytes a token in Arrow, Parquet and shuffles, and
``numpy.frombuffer`` reads it without a copy.
"""

from __future__ import annotations

import os
import re
import struct
from unicodedata import is_normalized

import numpy as np

#: Words whose ids a worker keeps, twice this at most.
KEPT_WORDS = 200_000
#: Marks after a word, which no token has together with letters before them, and how many sequences of them a worker keeps.
MARKS, KEPT_MARKS = ".,;:!?*#$%&", 10_000
#: Byte-level vocabularies write each byte as a character: itself if it is printable, else the next one from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512), strict=False))


_KEPT: dict[tuple[str, str], object] = {}


def kept_in_worker(kind: str, name: str, make):
    """``make()``, or what it gave before in this worker process, if nothing else was asked for since.

    Workers last over tasks and operators. As only the latest thing is kept,
    the memory of operators that follow each other doesn't add up.
    """
    if (kind, name) not in _KEPT:
        _KEPT.clear()
        _KEPT[kind, name] = make()
    return _KEPT[kind, name]


class WordCache(dict):
    """Results of ``compute(word)``; words that aren't used while ``size`` others arrive are forgotten."""

    def __init__(self, compute, size: int = KEPT_WORDS):
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, word):
        found = self.older.get(word)
        if found is None:
            found = self.compute(word)
        self.put(word, found)
        return found

    def find(self, word):
        """What is kept for a word, or None."""
        found = self.get(word)
        return self.older.get(word) if found is None else found

    def put(self, word, found) -> None:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[word] = found


class TextEncoder:
    """Encodes texts word by word, so that a word costs the tokenizer's work only once.

    For byte-level vocabularies that split before a space (``spaces=True``) and
    for those that drop white space (``spaces=False``). Either way the ids of a
    text are those of its words one after the other, if each word but the first
    keeps the space before it. Texts where white space surrounds a space are
    encoded whole, because there the tokenizer's split depends on the run.
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaces = self.whole("a b") != self.whole("a") + self.whole("b")
        self.folds = self.whole("A") == self.whole("a")
        self.lead = " ".translate(BYTE_CHARACTERS) * self.spaces
        self.marks = WordCache(self.whole, KEPT_MARKS)
        self.plain = all(self._letters(w) == self.whole(" " * self.spaces + w) for w in ("a", "tokens", "été"))
        self.words = WordCache(self._word, kept_words)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a word of letters that normalising leaves as it is; nothing splits it, so merging is all there is to do."""
        written = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = [t.id for t in self.tokenizer.model.tokenize(self.lead + written)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if word.isalpha():
            if self.folds and not word.islower() and (lower := word.lower()) != word:
                # Some letters' lower case depends on their place, or is more than a letter.
                if word.isascii() or "Σ" not in word and lower.isalpha() and is_normalized("NFC", word) and is_normalized("NFC", lower):
                    return self.words[lower]
            elif self.plain and (not self.folds or word.isascii() or is_normalized("NFC", word)):
                return self._letters(word)
        elif (stem := word.rstrip(MARKS)) != word and stem.isalpha():  # a split comes before the marks
            return self.words[stem] + self.marks[word[len(stem) :]]
        return self.whole(" " + word) if self.spaces else self.whole(word) if word else b""

    def encode(self, text: str) -> bytes:
        if self.spaces:
            if "  " in text or re.search(r"\s \s", text):
                return self.whole(text)
            first, _, rest = text.partition(" ")
            return self.whole(first) + b"".join(map(self.words.__getitem__, rest.split(" "))) if _ else self.whole(text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def text_encoder(path: str, kept_words: int = KEPT_WORDS) -> TextEncoder:
    """The encoder of this worker process; it and its words last over tasks."""
    return kept_in_worker("tokenizer", path, lambda: TextEncoder(path, kept_words))
