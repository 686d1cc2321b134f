"""Quality of texts from how well good and bad examples compress them.

Two zstandard dictionaries hold text of good and of bad documents. A text that
resembles the good ones compresses better with their dictionary. The difference of
the two sizes, divided by their sum, and the size that is left at all (repetitive
text leaves little) become a chance by a logistic calibration.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.samples import labelled_sample, logistic, sigmoid

PIECE = 1_000  # bytes compressed at once, so that the dictionary matters in all of a long text
LEVEL = 3


@dataclass
class Model:
    """The dictionaries of label 0 and label 1, and the calibration of what they show."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray | None = None
    _ready: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "weights": self.weights, "_ready": []}

    def _compressors(self) -> list:
        if not self._ready:
            for content in self.dictionaries:
                shared = zstandard.ZstdCompressionDict(
                    content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
                )
                shared.precompute_compress(level=LEVEL)
                one = zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False
                )
                self._ready.append((one.compress, len(one.compress(b""))))
        return self._ready

    def features(self, text: str | None) -> list[float]:
        """What the compressed sizes of all pieces of ``text`` show."""
        raw = (text or "").encode("utf-8", "replace")
        pieces = [raw[i : i + PIECE] for i in range(0, len(raw), PIECE)] or [b""]
        bad, good = (
            np.array([len(compress(piece)) - empty + 1 for piece in pieces], float)
            for compress, empty in self._compressors()
        )
        difference = (bad - good) / (bad + good)
        return [
            (bad - good).sum() / (bad + good).sum(),
            difference.min(),
            np.log(good.sum() / (len(raw) + 20)),
            1 / np.log(len(raw) + 20),
        ]

    def score(self, text: str | None) -> float:
        """The chance that ``text`` is good."""
        if self.weights is None:
            return 0.5
        return float(sigmoid(np.append(self.features(text), 1.0) @ self.weights))


def build_dictionary(texts: list[str], size: int, stretch: int = 500, seed: int = 7) -> bytes:
    """About ``size`` bytes of random stretches of ``texts``."""
    pick, parts, length = random.Random(seed), [], 0
    texts = [t for t in texts if t]
    while texts and length < size:
        text = pick.choice(texts)
        start = pick.randrange(max(1, len(text) - stretch))
        parts.append(text[start : start + stretch].encode("utf-8", "replace"))
        length += len(parts[-1])
    return b"".join(parts)


def train(
    docs: DataFrame, labels: DataFrame, *, per_class: int = 3_000, most_chars: int = 20_000,
    dictionary_bytes: int = 1_000_000,
) -> Model:
    """Train on at most ``per_class`` documents of each label (see ``labelled_sample``).

    ``labels`` has ``doc_id`` and ``label``, 1 for good. Half of the sample fills the
    dictionaries, the other half calibrates. Without examples of both labels every
    text scores one half.
    """
    texts, marks = labelled_sample(docs, labels, per_class, most_chars)
    if len(set(marks[::2])) < 2 or len(set(marks[1::2])) < 2:
        return Model((b"", b""))
    model = Model(
        tuple(
            build_dictionary([t for t, m in zip(texts[::2], marks[::2]) if m == label], dictionary_bytes)
            for label in (0, 1)
        )
    )
    seen = np.array([model.features(text) for text in texts[1::2]])
    spread = np.append(seen.std(axis=0) + 1e-9, 1.0)
    weights = logistic(seen / spread[:-1], np.array(marks[1::2]), 0.01)
    model.weights = weights / spread
    return model


def quality(text: Column, docs: DataFrame, model: Model) -> Column:
    """The score of ``text``, a column of ``docs``, from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype=float)

    return score(text)
