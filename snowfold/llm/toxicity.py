"""Toxicity scores that disguised spelling does not escape.

Writers hide words by look-alike characters, doubled letters and spaces between letters. That is a
noisy channel: every written character allows several intended ones, and a Viterbi search picks the
reading that a character language model of the corpus finds likeliest. The restored words are then
scored by a logistic model over words and word beginnings.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowfold.llm.encoding import small_batches, worker_cache

#: Labelled documents that the model is fitted on, at most; which ones depends on their ids alone.
TRAINING_DOCUMENTS = 12_000
FEATURES = 3_000
BEGINNINGS = range(3, 8)
CACHE_WORDS = 200_000

#: Characters that stand for others.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
FILLERS = set(".-_*~'^")
DISGUISED = re.compile(r"[^\W\d_][\d@$!|+(€£.\-_*~'^]+[^\W\d_]|^[\d@$!|(€£]+[^\W\d_]{2}|(\w)\1\1|[^\W\d_]{2}[\d$@!|]")
SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
LETTERS = re.compile(r"[^\W\d_]+")

# The language model knows 28 classes: letters without their accents, digits, and the rest as a break.
CLASSES = 28
_CLASS = np.zeros(256, np.int64)
for _i in range(26):
    _CLASS[ord("a") + _i] = _CLASS[ord("A") + _i] = _i + 1
for _plain, _accented in {"a": "àáâãäå", "c": "ç", "e": "èéêë", "i": "ìíîï", "n": "ñ", "o": "òóôõöø", "u": "ùúûü", "y": "ýÿ"}.items():
    for _letter in _accented + _accented.upper().replace("Ÿ", ""):
        _CLASS[ord(_letter)] = ord(_plain) - ord("a") + 1
_CLASS[ord("0") : ord("9") + 1] = 27


def character_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each class follows each two others, over the whole texts of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in small_batches(batches):
            for value in batch.column(0).to_pylist():
                c = _CLASS[np.frombuffer(f"  {value or ''} ".encode("latin-1", "replace"), np.uint8)]
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    rows = docs.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(CLASSES**3)
    for row in rows:
        counts[row.code] = row.n
    return counts.reshape(CLASSES, CLASSES, CLASSES)


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a class after two others, smoothed by the class after one."""
    pairs = counts.sum(axis=0) + 0.5
    after_one = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((counts + 20 * after_one) / (counts.sum(axis=2, keepdims=True) + 20))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest intended spelling of a lower-case word."""

    def code(char: str) -> int:
        return int(_CLASS[ord(char)]) if ord(char) < 256 else 0

    def spelled(read: tuple) -> str:
        letters = []
        while read:
            read, letter = read
            letters.append(letter)
        return "".join(reversed(letters))

    # A reading is a pair of the reading before and a letter, so that long words take no longer per letter.
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for i, char in enumerate(word):
        readings = [(char, 0.0 if char.isalpha() else log(0.02))] + [(c, log(0.3)) for c in LOOKALIKES.get(char, "")]
        repeated = i > 0 and word[i - 1] == char
        drop = log(0.7) if char in FILLERS else log(0.3) if repeated else None
        following: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, read) in paths.items():
            options = [((a, b), score + drop, read)] if drop is not None else []
            for intended, cost in readings:
                c = code(intended)
                options.append(((b, c), score + cost + float(model[a, b, c]), (read, intended)))
            for state, value, reading in options:
                if state not in following or value > following[state][0]:
                    following[state] = (value, reading)
        paths = following
    return max((score + float(model[a, b, 0]), spelled(read)) for (a, b), (score, read) in paths.items())[1]


def word_features(word: str, model: np.ndarray) -> set[str]:
    """A word's restored form (marked by its end) and its beginnings."""
    lower = word.lower()
    found = set(LETTERS.findall(lower))
    if DISGUISED.search(lower) and any(c.isalpha() for c in lower):
        trimmed = lower.strip(".,;:?\"'()[]{}<>#%&*!$~") if lower[0].isalnum() else lower.strip(".,;:?\"'[]{}<>#%&*~")
        found.update(LETTERS.findall(restore(trimmed or lower, model)))
    return {f for w in found for f in (w + "$", *(w[:n] for n in BEGINNINGS if n <= len(w)))}


def words_of(text: str) -> set[str]:
    """The distinct words of a text; letters that stand alone in a row also count as one word."""
    words = set(text.split())
    for run in SPACED.findall(text.replace("\n", " ")):
        words.add(run.replace(" ", ""))
    return words


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model; small enough to go with every task."""

    language: np.ndarray
    numbers: dict[str, int]
    weights: np.ndarray
    bias: float

    def identity(self) -> int:
        return zlib.crc32(self.weights.tobytes() + self.language.tobytes())

    def found(self, text: str) -> set[int]:
        """Numbers of the features that a text has."""
        plain, hits = worker_cache("toxicity", self.identity()).setdefault("words", (set(), {}))
        found: set[int] = set()
        for word in words_of(text) - plain:
            if word not in hits:
                have = tuple(self.numbers[f] for f in word_features(word, self.language) if f in self.numbers)
                if not have:
                    if len(plain) >= CACHE_WORDS:
                        plain.clear()
                    plain.add(word)
                    continue
                if len(hits) >= CACHE_WORDS:
                    hits.clear()
                hits[word] = have
            found.update(hits[word])
        return found

    def score(self, text: str) -> float:
        total = self.bias + float(self.weights[list(self.found(text))].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def is_held_out(key):
    """A fifth of the keys, which no fit may see."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fits the language model on all documents and the scorer on labelled ones outside the held-out fifth.

    Null labels and keys are left out; of contradicting labels the higher counts. Without any
    labelled document the model finds nothing toxic.
    """
    language = language_model(character_counts(docs, text))
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~is_held_out(F.col(key)))
        .groupBy(F.col(key).alias("k")).agg(F.max(label).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("k"), "k").limit(TRAINING_DOCUMENTS)
    )
    texts = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # The chosen labels are at most TRAINING_DOCUMENTS narrow rows.
    training = texts.join(F.broadcast(chosen), "k").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic, known = Counter(), Counter(), {}
        for batch in batches:
            for value, is_toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = words_of(value)
                known.update((w, word_features(w, language)) for w in words if w not in known)
                features = set().union(*(known[w] for w in words))
                seen.update(features)
                toxic.update(features if is_toxic else ())
        names = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([seen[f] for f in names], pa.int64()), pa.array([toxic[f] for f in names], pa.int64())],
            ["feature", "n", "toxic"],
        )

    size = chosen.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("rate")).first()
    rate = min(max(size.rate, 1e-3), 1 - 1e-3)
    excess = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    best = (
        training.mapInArrow(count, "feature string, n long, toxic long")
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where((F.col("n") >= 4) & (excess > 3)).orderBy(excess.desc(), "feature").limit(FEATURES).collect()
    )
    numbers = {row.feature: i for i, row in enumerate(best)}
    blank = ToxicityModel(language, numbers, np.zeros(len(numbers)), 0.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(blank.found(value)) for value in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["found", "toxic"])

    # The same documents with the same features and label are one row with a weight.
    rows = training.mapInArrow(describe, "found array<int>, toxic int").groupBy("found", "toxic").count().collect()
    rows.sort(key=lambda r: (r.found, r.toxic))
    weights, bias = fit_logistic([r.found for r in rows], np.array([r.toxic for r in rows], float), np.array([r["count"] for r in rows], float), len(numbers))
    return ToxicityModel(language, numbers, weights, bias)


def fit_logistic(found: list[list[int]], label: np.ndarray, count: np.ndarray, features: int, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Weights (never negative) and bias by accelerated gradient steps with an L2 penalty."""
    if not found:
        return np.zeros(features), -5.0
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.array([c for f in found for c in f], np.int64)
    # Many copies of one document must not outweigh many documents.
    count = np.sqrt(count)
    total, weights, bias = count.sum(), np.zeros(features), -2.0
    velocity, bias_velocity = np.zeros(features), 0.0
    for _ in range(rounds):
        score = bias + np.bincount(row, weights[column], len(found))
        error = count * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - label)
        velocity = 0.9 * velocity - 2.0 * (np.bincount(column, error[row], features) / total + 1e-4 * weights)
        bias_velocity = 0.9 * bias_velocity - 0.5 * error.sum() / total
        weights, bias = np.maximum(0, weights + velocity), bias + bias_velocity
    return weights, float(bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; higher means likelier toxic. A null text scores as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    schema = docs.select("*", F.lit(0.0).alias(column)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, at = shared.value, names.index(text)
        for batch in small_batches(batches):
            scores = [fitted.score(value or "") for value in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, column])

    return docs.mapInArrow(score, schema)
