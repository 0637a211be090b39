"""Words that repeat periodically, as in loops of generated text or pasted lists.

A run is a stretch of words where words one period apart are equal, three
periods long or more. Each of its words then occurs three times in it. So a
word that is rarer than that within a stretch of text is in no run there and
splits the stretch, which may make other words too rare in its parts. What is
left after splitting to the end is scanned for equal words at every distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_PERIODS = 3
LEAST_WORDS = 24
#: Texts whose words a worker holds at a time.
BATCH_TEXTS = 500
#: Word pairs that are compared at a time.
BATCH_PAIRS = 1 << 20


def frequent_segments(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the segments that may hold runs; ``texts`` numbers the text of each word in ascending order."""
    found, at, segments, kinds = [], np.arange(len(words)), texts.astype(np.int64), int(words.max(initial=0)) + 1
    while len(at):
        _, which, counts = np.unique(segments * kinds + words[at], return_inverse=True, return_counts=True)
        often = counts[which] >= LEAST_PERIODS
        begins = np.flatnonzero(np.r_[True, segments[1:] != segments[:-1]])
        whole = np.logical_and.reduceat(often, begins)
        sizes = np.diff(np.r_[begins, len(at)])
        found += [(int(at[b]), int(at[b]) + int(n)) for b, n in zip(begins[whole], sizes[whole], strict=True) if n >= LEAST_WORDS]
        again = often & ~np.repeat(whole, sizes)
        at, segments = at[again], segments[again]
        parts = np.cumsum(np.r_[True, (np.diff(at) > 1) | (np.diff(segments) > 0)][: len(at)]) - 1
        long = np.bincount(parts)[parts] >= LEAST_WORDS if len(at) else np.zeros(0, bool)
        at, segments = at[long], parts[long]
    return found


def _equal_for(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements the two arrays, of equal length, have in common."""
    done, size = 0, 64
    while done < len(left):
        differ = left[done : done + size] != right[done : done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, size * 2
    return len(left)


def scan_segment(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``words``, by start and period.

    At distance ``q`` a run has at least ``max(24, 3q) - q`` equal pairs of words
    in a row. Comparing four pairs in that space finds it, so all distances
    together take n log n comparisons. Then the run is followed both ways.
    """
    n, found = len(words), {}
    reach, period_at = np.zeros(n, np.int64), np.ones(n, np.int64)  # the run that goes on furthest from each word
    first = 1
    while first <= n // LEAST_PERIODS:
        # No distance of a batch is a multiple of another, so runs found before explain what repeats at their multiples.
        lags = np.arange(first, min(2 * first, n // LEAST_PERIODS + 1, first + max(1, BATCH_PAIRS * first // (2 * n))))
        first += len(lags)
        pairs = np.maximum(LEAST_WORDS - lags, (LEAST_PERIODS - 1) * lags)
        steps = pairs // 4
        samples = (n - lags + steps - 1) // steps
        ends = np.cumsum(samples)
        lag = np.repeat(np.arange(len(lags)), samples)
        at = (np.arange(ends[-1]) - np.repeat(ends - samples, samples)) * steps[lag]
        same = words[at] == words[at + lags[lag]]
        hits = np.flatnonzero(same[:-3] & same[1:-2] & same[2:-1] & same[3:] & (lag[:-3] == lag[3:]))
        at, lag = at[hits], lag[hits]
        known = (reach[at] > at + 3 * steps[lag] + lags[lag]) & (lags[lag] % period_at[at] == 0)
        done = (-1, 0)
        for i, k in zip(at[~known].tolist(), lag[~known].tolist(), strict=True):
            if done[0] == k and i < done[1]:
                continue
            q = int(lags[k])
            end = i + _equal_for(words[i : n - q], words[i + q :])
            start = i - _equal_for(words[:i][::-1], words[q : i + q][::-1])
            done = (k, end)
            if end - start >= pairs[k]:
                # Of several periods of the same stretch the smallest comes first.
                found.setdefault((start, end + q), q)
                further = reach[start : end + q] < end + q
                reach[start : end + q][further], period_at[start : end + q][further] = end + q, q
    return sorted((start, end - start, q) for (start, end), q in found.items())


def find_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """For each text its runs, and its words without those that only repeat."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    split, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    real = pc.not_equal(split, "").to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), sizes)[real]
    split = split.filter(pa.array(real))
    words = split.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.searchsorted(text, np.arange(len(texts) + 1))
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    repeats = np.zeros(len(words) + 1, np.int64)
    for start, end in frequent_segments(words, text):
        for at, length, period in scan_segment(words[start:end]):
            of = int(text[start])
            runs[of].append({"start": start + at - int(begins[of]), "length": length, "period": period})
            repeats[start + at + period] += 1
            repeats[start + at + length] -= 1
    stays = np.cumsum(repeats[:-1]) == 0
    ends = np.searchsorted(text[stays], np.arange(len(texts) + 1))
    kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), split.filter(pa.array(stays)))
    for of in runs:
        of.sort(key=lambda run: (run["start"], run["period"]))
    return pa.array(runs, RUNS), pc.binary_join(kept, " ")


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def with_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, by start and period) and ``collapsed_text``.

    Words are separated by ASCII white space. A run has the smallest period at
    which its words repeat, is 24 words and three periods long or more, and as
    long as it can be. ``collapsed_text`` has the words that are not in any run
    after its first period, joined by single spaces.

    A null or empty text has no runs and an empty collapsed text. Every row is
    treated on its own, so repeated rows all stay. Columns of ``docs`` named
    like the new ones are replaced.
    """

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed_text:string>")
    def find(texts: pa.Array) -> pa.Array:
        parts = [find_runs(texts.slice(i, BATCH_TEXTS)) for i in range(0, len(texts), BATCH_TEXTS)]
        runs = pa.concat_arrays([p[0] for p in parts]) if parts else pa.array([], RUNS)
        collapsed = pa.concat_arrays([p[1] for p in parts]) if parts else pa.array([], pa.string())
        return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed_text"])

    names = [c for c in docs.columns if c not in ("runs", "collapsed_text")]
    found = docs.select(F.struct("*").alias("_given"), find.asNondeterministic()(F.col(text_column)).alias("_found"))
    return found.select(*(F.col(f"_given.`{c}`") for c in names), "_found.runs", "_found.collapsed_text")


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first, then that of the smaller period. Null without runs."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
