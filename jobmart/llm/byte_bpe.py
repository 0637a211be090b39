"""Byte-level BPE in linear time: longest matches from an Aho-Corasick automaton, with backtracking.

A sequence of tokens is what merging by rank gives exactly if each token is
next to one it is compatible with: merging the bytes of the two alone gives
the two again. A prefix of the text then has one encoding only, so a position
from which no token leads on is dead for good, and every position is tried
once. Bytes are mapped to the Latin-1 characters of the same number, as the
automaton reads text.
"""

from __future__ import annotations

import base64

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.llm.token_ids import WordCache, kept_in_worker

#: How texts are split before merging: contractions, words, numbers and other signs with the space before them, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: Pairs of tokens of which a worker remembers whether they fit together.
KEPT_PAIRS = 500_000


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.marks = {mark: self.ranks[mark.encode()].to_bytes(4, "little") for mark in (".", ",")}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.words = WordCache(self._word)
        self.wide = regex.compile(r"\s \s")

    def last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens that ``token`` was merged from; itself twice for a byte, None if merging never makes it."""
        if token not in self.halves:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                pairs = [self.ranks.get(self.tokens[a] + self.tokens[b], token) for a, b in zip(parts, parts[1:], strict=False)]
                least = min(pairs)
                if least >= token:
                    break
                at = pairs.index(least)
                parts[at : at + 2] = [least]
            self.halves[token] = (token, token) if len(parts) == 1 else tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' bytes together gives the two tokens."""
        key = (left, right)
        if key not in self.fitting:
            if len(self.fitting) >= KEPT_PAIRS:
                self.fitting.clear()
            self.fitting[key] = self._compatible(left, right)
        return self.fitting[key]

    def _compatible(self, left: int, right: int) -> bool:
        # Undo the merges beside the boundary, latest first. The tokens that then meet there must not have had a
        # merge of their own that came before the one just undone. Of equal ranks the leftmost merge comes first.
        before = len(self.tokens) + max(left, right) + 1
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < before:
                return False
            left_bytes, right_bytes = len(self.tokens[left]), len(self.tokens[right])
            if left_bytes == right_bytes == 1:
                return True
            if right_bytes == 1 or left_bytes > 1 and left > right:
                before, left = left, self.last_merge(left)[1]
            else:
                before, right = right + 1, self.last_merge(right)[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        starting: list[list[int]] = [[] for _ in piece]
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            starting[end + 1 - self.sizes[token]].append(token)
        found, at, dead = [], 0, bytearray(len(piece) + 1)
        untried = [starting[0].copy()]  # for each position on the way, tokens to try, longest last
        while at < len(piece):
            options = untried[-1]
            while options:
                token = options.pop()
                end = at + self.sizes[token]
                if not dead[end] and self.last_merge(token) and (not found or self.compatible(found[-1], token)):
                    found.append(token)
                    at = end
                    untried.append(starting[at].copy() if at < len(piece) else [])
                    break
            else:
                dead[at] = 1
                untried.pop()
                if not found:
                    raise ValueError("the ranks aren't those of merges: no tokens fit together")
                at -= self.sizes[found.pop()]
        return found

    def _pieces(self, text: str) -> bytes:
        ids = [i for piece in self.split.findall(text) for i in self.encode_piece(piece.encode())]
        return np.array(ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if word[-1:] in self.marks and word[:-1].isalpha():  # a split comes before the mark
            return self.words[word[:-1]] + self.marks[word[-1]]
        if word.isalpha():
            return np.array(self.encode_piece(b" " + word.encode()), "<u4").tobytes()
        return self._pieces(" " + word)

    def encode(self, text: str) -> bytes:
        """Ids of a text in the form that ``token_ids`` describes.

        The pattern always splits before a space, unless white space is on both
        sides of it, so words are encoded once and looked up after that.
        """
        first, space, rest = text.partition(" ")
        if not space or self.wide.search(text):
            return self._pieces(text)
        return self._pieces(first) + b"".join(map(self.words.__getitem__, rest.split(" ")))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token, from a file of lines with a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_pair_encoder(path: str) -> BytePairEncoder:
    """The encoder of this worker process for a file of ranks."""
    return kept_in_worker("ranks", path, lambda: BytePairEncoder(read_ranks(path)))


def encode_text(text: Column, ranks_file: str) -> Column:
    """Token ids (binary, see ``token_ids``) of whole texts; a null text counts as empty and has none."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = byte_pair_encoder(ranks_file)
        return pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode.asNondeterministic()(text)  # so that Spark never runs it twice for two uses of the ids


def decode_ids(ids: Column, ranks_file: str) -> Column:
    """The bytes that token ids stand for; null stays null."""

    @F.arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        decoder = byte_pair_encoder(ranks_file)
        return pa.array([decoder.decode(v.as_py()) if v.is_valid else None for v in values], pa.binary())

    return decode(ids)
