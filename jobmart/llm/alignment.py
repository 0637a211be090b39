"""Tokens of two tokenizers aligned over the same text.

Where a token ends is read from the spans that the tokenizers give: character
offsets from the tokenizers library, byte spans from sentencepiece. These
are coarse where several tokens share a character, as byte-level tokens and
byte fallback do; there the bytes that each token stands for tell the places.
Places where tokens of both end cut them into groups.

Ids are packed in binary columns, as described in ``token_ids``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from jobmart.llm.storage import join_common, stored
from jobmart.llm.token_ids import BYTE_CHARACTERS, WordCache, kept_in_worker

#: Texts whose tokens a worker holds at a time.
BATCH_TEXTS = 500
KEPT_WORDS = 120_000
COLUMNS = ["a_ids", "b_ids", "a_sizes", "b_sizes"]
#: New words that are tokenized as one text.
JOINED_WORDS = 500
#: Marks on the ids that are kept for a word, A's before B's: of tokenizer B, and last of its group.
OF_B, LAST = 1 << 31, 1 << 30
#: A space between two other characters. Neither tokenizer has a token across it.
WORD_SPACE = re.compile(r"(?<=\S) (?=\S)")
WIDE_SPACE = re.compile(r" \s|\s |\A | \Z")


def split_words(text: str) -> list[str]:
    """The text cut at each space between two other characters."""
    return WORD_SPACE.split(text) if WIDE_SPACE.search(text) else text.split(" ")


def token_ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes.

    ``spans`` has the start and end of each token; tokens inside one character
    share its span or have an empty one. ``sizes`` has the bytes of each token.
    """
    starts, ends = spans.T
    inside = np.r_[starts[1:] < ends[:-1], False] | (ends - starts != sizes)
    decoded = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(inside, -1, np.arange(len(ends))))  # the token before that ended with a character
    since = np.where(last < 0, 0, decoded[last])
    return np.where(last < 0, 0, ends[last]) + decoded - since


class TokenAligner:
    """Aligns a byte-level tokenizer (A) with a sentencepiece model (B) that puts a space before each text.

    Both must split before a space between words, so that the words of a text can
    be aligned one by one, and each word only once.
    """

    def __init__(self, tokenizer: str, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(tokenizer), SentencePieceProcessor(model_file=model)
        self.a.encode_special_tokens = True
        byte_of = {chr(c): bytes([b]) for b, c in BYTE_CHARACTERS.items()}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = b"".join(byte_of.get(c) or c.encode("latin-1", "replace") for c in token)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # Words are kept without a full stop or comma after them, if no token has one together with a letter.
        apart = [m for m in ".," if not any(m in p and any(map(str.isalpha, p)) for p in map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        ends = {m: (self.a.encode(f" a{m}", add_special_tokens=False).ids[-1] | LAST, self.b.encode(f"a{m}")[-1] | LAST | OF_B) for m in apart}
        self.marks = {m: np.array(ids, "<u4").tobytes() for m, ids in ends.items()}
        self.words = WordCache(lambda word: self._align([word])[0], KEPT_WORDS)

    def _tokens(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of A's and B's tokens; None if the tokens' bytes aren't those of the text."""
        single = len(data) == len(text)  # then the bytes of the tokens are their spans, and the libraries needn't make any
        if single:
            encoded = self.a.encode_batch_fast([text], add_special_tokens=False)[0]
            b = np.array(self.b.encode(text[1:]), np.int64)
        else:
            encoded = self.a.encode(text, add_special_tokens=False)
            pieces = [(p.id, p.begin, p.end) for p in self.b.encode(text[1:], return_type="proto").pieces]
            b, begin, end = np.array(pieces, np.int64).reshape(-1, 3).T
        a = np.array(encoded.ids, np.int64)
        if b"".join([self.a_bytes[i] for i in a.tolist()]) != data or b"".join([self.b_bytes[i] for i in b.tolist()]) != data:
            return None
        if single:
            return a, np.cumsum(self.a_sizes[a]), b, np.cumsum(self.b_sizes[b])
        offsets = np.fromiter(chain.from_iterable(encoded.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        offsets = np.r_[0, np.cumsum(widths)][offsets]  # from characters to bytes
        # B's spans leave out the space that it puts before the text.
        spans = np.c_[np.r_[0, begin[1:] + 1], end + 1]
        return a, token_ends(offsets, self.a_sizes[a]), b, token_ends(spans, self.b_sizes[b])

    def _align(self, words: list[str]) -> list[bytes]:
        """The marked ids of each word, from one text of them all; empty for a word that its tokens don't give back."""
        text = " " + " ".join(words)
        found = self._tokens(text, text.encode())
        if found is None:
            half = len(words) // 2
            return self._align(words[:half]) + self._align(words[half:]) if half else [b""]
        a, a_ends, b, b_ends = found
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a[np.searchsorted(a_ends, cuts)] |= LAST
        b[np.searchsorted(b_ends, cuts)] |= LAST
        a, b = a.astype("<u4").tobytes(), (b | OF_B).astype("<u4").tobytes()
        words_end = np.cumsum([len(w.encode()) + 1 for w in words])
        a_to, b_to = (4 * np.searchsorted(ends, words_end, "right") for ends in (a_ends, b_ends))
        return [a[i:j] + b[k:n] for i, j, k, n in zip([0, *a_to.tolist()], a_to.tolist(), [0, *b_to.tolist()], b_to.tolist(), strict=False)]

    def align_texts(self, texts: list[str]) -> list[tuple[bytes, bytes, bytes, bytes]]:
        """The columns ``COLUMNS`` of each text."""
        split = [split_words(t) if t else [] for t in texts]
        words = set().union(*split)
        stems = {w: w[:-1] for w in words if w[-1:] in self.marks and w[:-1].isalpha()}
        parts = {w: self.words.find(w) for w in (words - stems.keys()).union(stems.values())}
        new = [w for w, part in parts.items() if part is None]
        inner = [w for w in new if w.strip() == w]
        alike = [[w for w in inner if w.isascii()], [w for w in inner if not w.isascii()]]
        # Other words begin or end a text. Their white space must not meet that of others.
        joined = [some[i : i + JOINED_WORDS] for some in alike for i in range(0, len(some), JOINED_WORDS)] + [[w] for w in new if w.strip() != w]
        for some in joined:
            for word, part in zip(some, self._align(some), strict=True):
                parts[word] = part
                self.words.put(word, part)
        parts |= {w: parts[stem] and parts[stem] + self.marks[w[-1]] for w, stem in stems.items()}
        return [self._columns([parts[w] for w in words]) for words in split]

    @staticmethod
    def _columns(parts: list[bytes]) -> tuple[bytes, bytes, bytes, bytes]:
        if b"" in parts:
            return b"", b"", b"", b""
        marked = np.frombuffer(b"".join(parts), "<u4")
        sides = marked[marked < OF_B], marked[marked >= OF_B] - np.uint32(OF_B)
        sizes = [np.diff(np.flatnonzero(ids & LAST), prepend=-1) for ids in sides]
        return tuple(x.astype("<u4").tobytes() for x in (*(ids & np.uint32(LAST - 1) for ids in sides), *sizes))


def align_tokens(
    docs: DataFrame,
    tokenizer: str,
    model: str,
    text_column: str = "text",
    make: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """``docs`` with the tokens of a space and the text by both tokenizers, cut into groups.

    ``a_ids`` and ``b_ids`` have the ids, ``a_sizes`` and ``b_sizes`` the number of
    tokens that each group has of them. ``tokenizer`` is a file of the tokenizers
    library, ``model`` one of sentencepiece. Special tokens' strings are plain text.

    Aligned tokens take several times the space of the text. To keep less of
    them, ``make`` turns each batch of rows into one of ``schema`` where it arises.

    All four are empty for texts that are null or empty or that the tokens of
    one side don't give back byte by byte. Every row is treated on its own, so
    repeated rows all stay. Columns of ``docs`` named like the new ones are replaced.
    """
    names = [c for c in docs.columns if c not in COLUMNS]
    given = docs.select(*(F.col(f"`{c}`") for c in names), F.coalesce(text_column, F.lit("")).alias("_text"))

    def align(batches):
        aligner = kept_in_worker("aligner", f"{tokenizer} {model}", lambda: TokenAligner(tokenizer, model))
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            found = zip(*aligner.align_texts(batch.column(len(names)).to_pylist()), strict=True)
            aligned = pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *(pa.array(f, pa.binary()) for f in found)], [*names, *COLUMNS])
            yield make(aligned) if make else aligned

    return given.mapInArrow(align, schema or StructType([*given.schema[: len(names)], *(StructField(c, BinaryType()) for c in COLUMNS)]))


def unpacked(aligned: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The columns ``COLUMNS`` of each row as numbers."""
    for packed in zip(*map(aligned.column, COLUMNS), strict=True):
        yield tuple(np.frombuffer(p.as_py(), "<u4") for p in packed)


@cache
def _written_ids(largest: int) -> list[str]:
    """All ids in decimal, first followed by a comma, then by a bar, then by a semicolon."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(largest + 1)]


def groups_text(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """The groups of a text as ``a1,a2|b1;a3|b2,b3``, in decimal ids."""
    if not len(a_sizes):
        return ""
    largest = (1 << int(max(a_ids.max(), b_ids.max())).bit_length()) - 1
    marks = [np.zeros(len(ids), np.int64) for ids in (a_ids, b_ids)]
    marks[0][np.cumsum(a_sizes) - 1], marks[1][np.cumsum(b_sizes) - 1] = 1, 2
    written = np.r_[a_ids, b_ids] + np.concatenate(marks) * (largest + 1)
    groups = np.arange(len(a_sizes))
    order = np.argsort(np.r_[np.repeat(groups, a_sizes) * 2, np.repeat(groups, b_sizes) * 2 + 1], kind="stable")
    return "".join(map(_written_ids(largest).__getitem__, written[order].tolist()))[:-1]


def links(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """For each group of a text the two tokens that end together, as A's id times 2**32 plus B's id."""
    return (a_ids[np.cumsum(a_sizes) - 1].astype(np.int64) << 32) + b_ids[np.cumsum(b_sizes) - 1]


def count_links(linked: DataFrame) -> DataFrame:
    """``link, count, best`` over the arrays of the column ``links``.

    ``best`` tells whether no other A id is linked to the same B id more often; ties are all best.
    """
    counts = stored(linked.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count")))
    b = F.col("link").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(b.alias("_b")).agg(F.max("count").alias("_highest"))
    return counts.join(highest, b == F.col("_b")).select("link", "count", (F.col("count") == F.col("_highest")).alias("best"))


def link_totals(linked: DataFrame) -> DataFrame:
    """``linked`` with ``n_best``, how many of the row's links are best ones, and ``count_sum``, the sum of their counts.

    ``linked`` has to be a stored table with a ``row`` number for each row, and
    ``links``. The commonest links are joined by broadcast, the others by a shuffle.
    """
    each = linked.select("row", F.explode("links").alias("link"))
    found = join_common(each, stored(count_links(linked)), ["link"], "count")
    totals = found.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")}
    return linked.drop("links").join(totals, "row", "left").withColumns(zero)
