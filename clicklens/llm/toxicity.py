"""Toxicity of texts from averaged subword vectors.

A word is a bag of character n-grams. Each n-gram has a vector, a word's vector is
their mean, and a linear softmax over it gives the chance that the word belongs to
a toxic text. Vectors and softmax are trained together in numpy. Words that share
most of their n-grams share most of their vectors, so a misspelt insult that was in
no training text still scores like the word it imitates.

A document is as toxic as its worst word: one insult in a long text would vanish in
a mean over the whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.samples import labelled_sample, logistic, sigmoid

GRAMS = (3, 4, 5, 6)  # bytes to an n-gram, with one blank at either end of a word
BUCKETS = 1 << 18
_STRETCH = 1 << 16  # n-grams summed up at once

# Words are runs of ASCII letters and digits and of all longer characters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def lower_bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def subwords(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a lower-case text and the number of the word each is in."""
    data = np.frombuffer(b" " + raw + b" ", np.uint8)
    inside = _IN_WORD[data]
    code = np.where(inside, data, 32).astype(np.uint32)
    breaks = np.concatenate((np.zeros(1, np.int32), np.cumsum(~inside, dtype=np.int32)))
    ids, places = [np.zeros(0, np.uint32)], [np.zeros(0, np.int32)]
    hashed = code
    for n in range(2, min(max(GRAMS), len(code)) + 1):
        hashed = hashed[: len(code) - n + 1] * np.uint32(0x01000193) ^ code[n - 1 :]
        if n in GRAMS:
            # a blank may be the first or the last byte, not one between
            at = np.flatnonzero(breaks[n - 1 : len(code)] == breaks[1 : len(code) - n + 2])
            mixed = hashed[at] * np.uint32(0x9E3779B1)
            ids.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS))
            places.append(breaks[at + 1])
    return np.concatenate(ids), np.concatenate(places)


@dataclass
class Model:
    """``weight`` is each n-gram's vector times the softmax's difference of the classes."""

    weight: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def worst(self, text: str | None) -> float:
        """The highest mean weight of a word of ``text``; 0 without any word."""
        ids, places = subwords(lower_bytes(text or ""))
        if not len(ids):
            return 0.0
        count = np.bincount(places)
        total = np.bincount(places, self.weight[ids])
        return float((total[count > 0] / count[count > 0]).max())

    def score(self, text: str | None) -> float:
        """The chance that ``text`` is toxic; that of a text without words is low."""
        return float(sigmoid(self.scale * self.worst(text) + self.shift))


def _sums(at: np.ndarray, values: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``values[of]`` for each number below ``size`` in ``at``, without a copy as long as ``of``."""
    total = np.zeros(size)
    for start in range(0, len(at), _STRETCH):
        part = slice(start, start + _STRETCH)
        np.add.at(total, at[part].astype(np.intp), values[of[part]].astype(float))
    return total


def train_vectors(
    texts: list[str], labels: list[int], *, size: int = 8, steps: int = 30, seed: int = 7
) -> np.ndarray:
    """Train n-gram vectors with the softmax; returns the vectors' products with it.

    The examples are the distinct words, weighted by the shares of toxic and of
    other texts that hold them.
    """
    held_by, count = (Counter(), Counter()), [0, 0]
    for text, label in zip(texts, labels):
        held_by[label].update(set(_WORD.findall(lower_bytes(text))))
        count[label] += 1
    words = sorted(held_by[0].keys() | held_by[1].keys())
    ids, places = subwords(b" ".join(words))
    # words too short for any n-gram have no say
    grams = np.bincount(places)
    names = np.flatnonzero(grams)
    places = (np.cumsum(grams > 0, dtype=np.int32) - 1)[places]
    grams = grams[names]
    other, toxic = (
        np.array([held_by[k][words[n - 1]] for n in names.tolist()]) * 1000 / max(1, count[k])
        for k in (0, 1)
    )
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    softmax = random.normal(0, 0.5, size).astype(np.float32)
    reach = _sums(ids, (toxic + other) / grams, places, BUCKETS) / 4 + 50
    for _ in range(steps):
        mean = _sums(places, vectors @ softmax, ids, len(grams)) / grams
        error = sigmoid(mean) * (toxic + other) - toxic
        # Every n-gram of a word gets an equal share of its error, so one number an
        # n-gram holds the gradient of its whole vector.
        pull = _sums(ids, error / grams, places, BUCKETS)
        turn = vectors.T @ pull.astype(np.float32)
        vectors -= np.outer(pull / reach, softmax / (softmax @ softmax)).astype(np.float32)
        softmax -= 0.01 * turn / max(1.0, float(np.linalg.norm(turn)))
    return vectors @ softmax


def train(
    docs: DataFrame, labels: DataFrame, *, per_class: int = 3_000, most_chars: int = 20_000
) -> Model:
    """Train on at most ``per_class`` documents of each label (see ``labelled_sample``).

    ``labels`` has ``doc_id`` and ``label``, 1 for toxic. A fifth of the sample is
    kept from the vectors and turns their outcome into chances. Without examples of
    both labels every text scores one half.
    """
    texts, marks = labelled_sample(docs, labels, per_class, most_chars)
    if len(set(marks)) < 2:
        return Model(np.zeros(BUCKETS))
    learn = [n for n in range(len(texts)) if n % 5]
    check = range(0, len(texts), 5)
    if len({marks[n] for n in learn}) < 2 or len({marks[n] for n in check}) < 2:
        learn = check = range(len(texts))
    model = Model(train_vectors([texts[n] for n in learn], [marks[n] for n in learn]))
    worst = np.array([[model.worst(texts[n])] for n in check])
    model.scale, model.shift = logistic(worst, np.array([marks[n] for n in check]), 0.1).tolist()
    return model


def toxicity(text: Column, docs: DataFrame, model: Model) -> Column:
    """The score of ``text``, a column of ``docs``, from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype=float)

    return score(text)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns as they are."""
    return docs.where(toxicity(F.col("text"), docs, model) < threshold)
