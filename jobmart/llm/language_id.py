"""Language identification: a linear-chain conditional random field labels every word.

A word's features are its affixes, its letter n-grams and the word itself (the
lexicon). Weights for features and for transitions between languages are
learned together. To learn transitions from texts that have one label each,
training sequences are joined from runs of words of several texts, as in
code-switched text. A text's language is the one with the largest mean
posterior of its words, found by the forward-backward algorithm.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.token_ids import WordCache, kept_in_worker

UNDETERMINED = "und"
FEATURES = 1 << 16
#: Labelled texts that are learned from, for each language.
TRAINING_TEXTS = 300
SEQUENCE_WORDS = 48
SEQUENCES = 192
UPDATES = 150
#: Words that are labelled together.
BATCH_WORDS = 500_000
#: Long texts are labelled in runs of so many words, each with some words more on either side. What lies
#: beyond those has no measurable effect on a word's label.
RUN_WORDS, BESIDE_WORDS = 512, 32
#: Words whose scores a worker keeps, twice this at most.
KEPT_WORDS = 250_000
#: Longer words are split at punctuation and into pieces of so many characters, as in scripts without spaces.
LONGEST_WORD = 24
_PUNCTUATION = re.compile(r"[\d_!-/:-@\[-`{-~\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u3020\uff00-\uff20\uff3b-\uff40\uff5b-\uff65]+")
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(word: str) -> str:
    """The word's letters in lower case."""
    if not word.isalpha():
        word = _NO_LETTERS.sub("", word)
        if not word.isalpha():  # such as fractions and raised numbers
            word = "".join(filter(str.isalpha, word))
    return word.lower()


def split_words(text: str) -> list[str]:
    """The text's words, none longer than ``LONGEST_WORD``."""
    words = text.split()
    if len(max(words, key=len, default="")) <= LONGEST_WORD:
        return words
    parts = (part for word in words for part in ([word] if len(word) <= LONGEST_WORD else _PUNCTUATION.split(word)))
    return [part[i : i + LONGEST_WORD] for part in parts for i in range(0, len(part), LONGEST_WORD)]


def features(word: str) -> np.ndarray:
    """Feature numbers of a word in lower-case letters: the word, its first and last bytes, and all runs of three."""
    marked = f"<{word}>".encode()
    found = [crc32(marked, 1), crc32(marked[:4], 2), crc32(marked[-3:], 3), crc32(marked[-5:], 4)]
    found += [crc32(marked[i : i + 3]) for i in range(len(marked) - 2)]
    return np.array(found) % FEATURES


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # by feature and language
    transitions: np.ndarray  # scores of going from one language to another
    name: str = field(default_factory=lambda: uuid4().hex)

    def word_scores(self) -> WordCache:
        """Scores of words as bytes, none for words without letters; a worker process keeps them over tasks."""
        return kept_in_worker("languages", self.name, lambda: WordCache(self._word, KEPT_WORDS))

    def _word(self, word: str) -> bytes:
        known = letters(word)
        if known != word:
            return self.word_scores()[known] if known else b""
        return np.add.reduce(self.weights.take(features(known), axis=0), axis=0).tobytes()

    def scores(self, text: str) -> np.ndarray:
        """Scores by word and language; words without letters are left out."""
        words = map(self.word_scores().__getitem__, split_words(text))
        return np.frombuffer(b"".join(words), np.float32).reshape(-1, len(self.languages))


def posteriors(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``scores`` holds the sequences' words one after the other; ``lengths`` are
    positive and don't rise. Returns the probability of each language for each word, and
    the expected number of transitions.
    """
    moves = np.exp(transitions).astype(np.float32)
    chances = np.exp(scores - scores.max(axis=1, keepdims=True))
    starts = np.cumsum(lengths) - lengths
    running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    forward, expected = np.empty_like(chances), np.zeros_like(transitions, np.float64)
    state = None
    for t, n in enumerate(running):
        at = starts[:n] + t
        state = chances[at] if state is None else (state[:n] @ moves) * chances[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    back = np.ones((0, scores.shape[1]), np.float32)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        if len(back):
            ahead = back * chances[at[: len(back)] + 1]
            here = forward[at[: len(back)]]
            back = ahead @ moves.T
            total = (here * back).sum(axis=1, keepdims=True)
            expected += ((here / total).T @ ahead) * moves
            back /= total
        back = np.concatenate([back, np.ones((n - len(back), scores.shape[1]), np.float32)]) if n > len(back) else back
        forward[at] *= back
    return forward / forward.sum(axis=1, keepdims=True), expected


def train(texts: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """A model of the languages in ``texts``, pairs of text and language, by stochastic gradient (Adagrad)."""
    languages = sorted({language for _, language in texts})
    model = LanguageModel(languages, np.zeros((FEATURES, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    random = np.random.default_rng(seed)
    known: dict[str, int] = {}
    words = [np.array([known.setdefault(w, len(known)) for w in map(letters, split_words(text)) if w], np.int64) for text, _ in texts]
    labels = np.array([languages.index(language) for _, language in texts])
    groups = [g for i in range(len(languages)) if (g := [k for k in np.flatnonzero(labels == i) if len(words[k])])]
    if not groups:
        return model
    lists = [features(w) for w in known]
    sizes = np.array([len(x) for x in lists])
    flat, ends = np.concatenate([np.array(x) for x in lists]), np.cumsum(sizes)
    squares, move_squares = np.full(model.weights.shape, 1e-2, np.float32), np.full(model.transitions.shape, 1e-2)
    lengths = np.full(SEQUENCES, SEQUENCE_WORDS)
    for _ in range(UPDATES):
        chosen, truth = [], []
        while len(chosen) < SEQUENCES * SEQUENCE_WORDS:
            text = random.choice(groups[random.integers(len(groups))])
            start, run = random.integers(len(words[text])), random.geometric(1 / 20)
            part = words[text][start : start + run]
            chosen.extend(part)
            truth.extend([labels[text]] * len(part))
        chosen, truth = np.array(chosen[: SEQUENCES * SEQUENCE_WORDS]), np.array(truth[: SEQUENCES * SEQUENCE_WORDS])
        at = np.repeat(ends[chosen] - np.cumsum(sizes[chosen]), sizes[chosen]) + np.arange(sizes[chosen].sum())
        used = flat[at]
        first = np.cumsum(sizes[chosen]) - sizes[chosen]
        error, expected = posteriors(np.add.reduceat(model.weights[used], first), lengths, model.transitions)
        error[np.arange(len(truth)), truth] -= 1
        spread = np.repeat(error, sizes[chosen], axis=0)
        slope = np.stack([np.bincount(used, spread[:, i], FEATURES) for i in range(len(languages))], axis=1) + 1e-3 * model.weights
        squares += slope**2
        model.weights -= (0.1 * slope / np.sqrt(squares)).astype(np.float32)
        seen = truth.reshape(SEQUENCES, -1)
        np.subtract.at(expected, (seen[:, :-1].ravel(), seen[:, 1:].ravel()), 1)
        move_squares += expected**2
        model.transitions -= 0.1 * expected / np.sqrt(move_squares)
    return model


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from ``texts`` rows of each language, picked by a hash of the text; rows that lack either value are left out.

    That sample is all that reaches the driver.
    """
    language, mark = F.col(language_column).alias("language"), F.xxhash64(text_column).alias("mark")
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(language, mark, F.col(text_column).alias("text"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy("mark"))
    chosen = rows.select("language", "mark").distinct().withColumn("_rank", rank).where(F.col("_rank") <= texts).drop("_rank")
    sample = rows.join(F.broadcast(chosen), ["language", "mark"]).dropDuplicates(["language", "mark"]).orderBy("language", "mark")
    return train([tuple(r) for r in sample.select("text", "language").collect()])


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the mean posterior of that language over the text's words.

    The prediction is ``und`` with score 0 if the text is null or has no
    letters, or if the model knows no language. Earlier columns of the two
    names are replaced.
    """

    @F.arrow_udf("lang_pred string, lang_score double")
    def identify(texts: pa.Array) -> pa.Array:
        sums, totals = np.zeros((len(texts), max(1, len(model.languages)))), np.zeros(len(texts))
        runs: list[tuple[int, np.ndarray, int, int]] = []  # row, scores, and the part of them that counts

        def label() -> None:
            runs.sort(key=lambda run: -len(run[1]))
            lengths = np.array([len(run[1]) for run in runs])
            found, _ = posteriors(np.concatenate([run[1] for run in runs]), lengths, model.transitions)
            starts = np.cumsum(lengths) - lengths
            edges = np.stack([starts + [run[2] for run in runs], starts + [run[3] for run in runs]], axis=1).ravel()
            found = np.concatenate([found, np.zeros((1, found.shape[1]), np.float32)])
            np.add.at(sums, [run[0] for run in runs], np.add.reduceat(found, edges, dtype=np.float64)[::2])
            runs.clear()

        words = 0
        for row, text in enumerate(texts):
            if not model.languages:
                break
            scores = model.scores(text.as_py() or "")
            totals[row] = len(scores)
            for start in range(0, len(scores), RUN_WORDS):
                first, end = max(0, start - BESIDE_WORDS), min(len(scores), start + RUN_WORDS)
                runs.append((row, scores[first : end + BESIDE_WORDS], start - first, end - first))
            words += len(scores)
            if words >= BATCH_WORDS:
                label()
                words = 0
        if runs:
            label()
        best = np.where(totals > 0, sums.argmax(axis=1), -1)
        score = (sums.max(axis=1) / np.maximum(totals, 1)).clip(0, 1)
        names = np.array([*model.languages, UNDETERMINED], object)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "lang_score"])

    given = [F.col(f"_given.`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score")]
    return docs.select(F.struct("*").alias("_given"), identify(F.col(text_column)).alias("_found")).select(*given, "_found.lang_pred", "_found.lang_score")
