"""Near-duplicate documents by weighted MinHash over bags of word shingles.

The signature is a BagMinHash. Every shingle is a Poisson process of points in time;
a point also has a level, and a shingle that occurs ``w`` times owns the points below
level ``w``. Each point falls to one component of the signature, which keeps its
earliest point. Two bags agree in a component with a chance equal to their weighted
Jaccard similarity. Levels are split into ranges that double in size, so a frequent
shingle costs a process per doubling; points come in the order of time and end once
no component can improve, so a long text costs little more than a point per shingle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.shingles import STEP, Bag, mix
from clicklens.llm.similar import similar_groups

# Texts of similarity 0.8 share at least one of 16 bands of 4 components with a
# chance of 0.9998.
BANDS = 16
BAND_SIZE = 4

_LOW = np.uint64(0xFFFFFFFF)
_UNIT = 2.0**-53


def bag_minhash(bags: list[Bag], size: int = BANDS * BAND_SIZE) -> np.ndarray:
    """The earliest point of each of ``size`` components, a row for each bag.

    An empty bag has no points: its row is infinite.
    """
    shingles, counts = map(np.concatenate, zip(*bags))
    owner = np.repeat(np.arange(len(bags)), [len(bag[0]) for bag in bags])
    process, width, share, bag = [mix(shingles)], [np.ones(len(owner))], [np.ones(len(owner))], [owner]
    low = 1
    while len(more := np.flatnonzero(counts > low)):
        process.append(mix(shingles[more] ^ np.uint64(low)))
        width.append(np.full(len(more), float(low)))
        share.append(np.minimum(1.0, (counts[more] - low) / low))
        bag.append(owner[more])
        low *= 2
    process, width, share, bag = map(np.concatenate, (process, width, share, bag))
    earliest = np.full(len(bags) * size, np.inf)
    time = np.zeros(len(process))
    number = np.array([STEP])
    while len(process):
        draw = mix(process + number)
        number += STEP
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * _UNIT) / width
        on = time < earliest.reshape(-1, size).max(axis=1)[bag]
        process, width, share, bag, time = (x[on] for x in (process, width, share, bag, time))
        place = mix(draw[on] ^ STEP)
        own = (place >> np.uint64(32)).astype(float) * 2.0**-32 < share
        part = bag[own] * size + ((place[own] & _LOW) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, part, time[own])
    return earliest.reshape(-1, size)


def near_duplicates(docs: DataFrame, *, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """The class of every document of ``docs`` (``doc_id``, ``text``): ``doc_id, class_id``.

    Documents of one class have the same words, or are connected by pairs whose bags
    of ``shingle`` words have a weighted Jaccard similarity of ``least`` or more. A
    class is named by its smallest ``doc_id``. Null texts are empty; texts without
    words are alike only if equal. Rows with equal ids are versions of one document
    and share a class. A row without an id has a null class. Other columns are not
    used. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    groups = similar_groups(texts, bag_minhash, bands=BANDS, shingle=shingle, least=least)
    found = groups.select(F.col("id").alias("doc_id"), F.col("group").alias("class_id"))
    nameless = texts.where("id is null").select(
        F.col("id").alias("doc_id"), F.lit(None).cast("long").alias("class_id")
    )
    return found.unionByName(nameless)


def drop_near_duplicates(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with one document of each class, the one that names it.

    All columns are kept. Rows without an id stay; of rows that repeat an id, any one
    stays.
    """
    classes = near_duplicates(docs, **how).where("doc_id = class_id").select("doc_id").distinct()
    named = docs.join(classes, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))
