"""Labelled texts to train small models on, and the calibration of their scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_class: int, most_chars: int
) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each label.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label``; labels other
    than 0 and 1 are left out. Documents are picked by a hash of their id, so reruns
    pick the same. Of a text longer than ``most_chars`` a stretch of that length is
    used, from a place that the hash gives. The sample is all that reaches the driver.
    """
    pick = F.xxhash64("doc_id")
    picked = None
    for label in (0, 1):
        part = (
            labels.where(F.col("label") == label)
            .select("doc_id", "label")
            .orderBy(pick, "doc_id")
            .limit(per_class)
        )
        picked = part if picked is None else picked.unionByName(part)
    room = F.greatest(F.length("text") - most_chars, F.lit(0)) + 1
    stretch = F.substring(F.col("text"), (F.pmod(pick, room) + 1).cast("int"), F.lit(most_chars))
    rows = (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(picked), "doc_id")
        .select("doc_id", stretch.alias("text"), "label")
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.label, r.text))
    return [r.text for r in rows], [int(r.label) for r in rows]


def logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, the constant last, of a logistic regression by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    keep = penalty * np.eye(x.shape[1])
    for _ in range(50):
        chance = sigmoid(x @ weights)
        slope = x.T @ (chance - labels) + keep @ weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + keep
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
