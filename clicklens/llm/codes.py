"""Vectors compressed to one small code for each of their parts, in whole numbers only.

Components become integers, and each part of a vector is replaced by the number of the
nearest entry of a codebook, which a few rounds of averaging fit to the data. The same
rows give the same codes on every machine and in every order of summation.

Entries are compared after an integer Walsh-Hadamard transform of the zero-padded parts.
It scales all squared distances by the padded length and moves most of the difference of
smooth data into the first coefficients. These are summed up in the order of their number
of sign changes, and an entry is out as soon as its sum exceeds that of a known one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256  # a component x counts as floor(SCALE * x)
_BLOCK = 4096  # vectors compared at once


def transform(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform along the last axis, fewest sign changes first.

    Integers in, integers out. The axis is filled up with zeros to a power of two.
    """
    width = 1 << max(0, parts.shape[-1] - 1).bit_length()
    return _turned(_padded(parts, width))[..., _sequency(width)]


def _padded(parts: np.ndarray, width: int) -> np.ndarray:
    room = [(0, 0)] * (parts.ndim - 1) + [(0, width - parts.shape[-1])]
    return np.pad(parts, room)


def _turned(parts: np.ndarray) -> np.ndarray:
    shape, step = parts.shape, 1
    while step < shape[-1]:
        pairs = parts.reshape(*shape[:-1], -1, 2, step)
        left, right = pairs[..., 0, :], pairs[..., 1, :]
        parts = np.stack([left + right, left - right], axis=-2).reshape(shape)
        step *= 2
    return parts


def _sequency(width: int) -> np.ndarray:
    """The transform's coefficients by the number of sign changes of their pattern."""
    patterns = _turned(np.eye(width, dtype=np.int64))
    return np.argsort((patterns[1:] != patterns[:-1]).sum(axis=0))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``parts`` its nearest entry, the first of several, and its scaled distance.

    Both are transformed. The distance is the squared one times the padded length.
    """
    sums = parts[:, None, 0] - entries[None, :, 0]
    sums *= sums
    gap = parts - entries[sums.argmin(axis=1)]
    bound = (gap * gap).sum(axis=1)
    part, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[part, entry]
    for n in range(1, parts.shape[1]):
        gap = parts[part, n] - entries[entry, n]
        sums += gap * gap
        left = sums <= bound[part]
        part, entry, sums = part[left], entry[left], sums[left]
    starts = np.searchsorted(part, np.arange(len(parts)))
    least = np.minimum.reduceat(sums, starts)
    hits = np.flatnonzero(sums == least[part])
    return entry[hits[np.searchsorted(part[hits], np.arange(len(parts)))]], least


@dataclass
class Codebooks:
    """Integer entries by part, entry and position within the part."""

    entries: np.ndarray
    length: int  # components of the longest vector

    @property
    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal text with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """The integers of ``vectors``, by vector, part and position."""
        count, _, width = self.entries.shape
        return integers(vectors, count, width)

    def nearest(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each part position in turn the nearest entries and squared distances."""
        width = 1 << max(0, parts.shape[2] - 1).bit_length()
        for n, entries in enumerate(self.entries):
            entries = transform(entries)
            done = [
                nearest_entries(transform(parts[start : start + _BLOCK, n]), entries)
                for start in range(0, len(parts), _BLOCK)
            ]
            yield np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done]) // width


def integers(vectors: pa.Array, count: int, width: int) -> np.ndarray:
    """Lists of numbers as integers in ``count`` parts of ``width``, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), count * width), np.int64)
    numbers = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found[np.arange(count * width) < lengths[:, None]] = np.floor(numbers * SCALE)
    return found.reshape(-1, count, width)


def usable(vector: Column, most: float = float("inf")) -> Column:
    """Whether a vector has components, all of them finite and smaller than ``most``."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < most))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def train(
    vectors: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, Codebooks | None]:
    """The rows of ``vectors`` (``vec_id``, ``embedding``) that can be coded, and codebooks for them.

    Rows whose vector is null or empty, or holds null or non-finite components, are left
    out. So are components so large (beyond a million for parts of 4) that squared
    distances would not fit 64 bits. Vectors are cut into ``parts`` of equal length;
    shorter ones count as filled up with zeros. Codebooks start as the parts of the first
    vectors by id, those without an id last, ties by their components. Without any usable
    vector there are no codebooks. Only codebooks and their sums reach the driver.
    """
    kept = vectors.where(usable(F.col("embedding")))
    length = kept.agg(F.max(F.size("embedding"))).first()[0]
    if not length:
        return kept, None
    width = -(-length // parts)
    padded = 1 << (width - 1).bit_length()
    kept = vectors.where(usable(F.col("embedding"), 2.0**30 / padded / SCALE))
    first = (
        kept.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries)
    ).collect()
    if not first:
        return kept, None
    start = integers(pa.array([row.embedding for row in first], pa.list_(pa.float64())), parts, width)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)), length)
    for _ in range(rounds):
        books = Codebooks(_averages(kept, books), length)
    return kept, books


def _averages(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """New entries: the rounded-down average of the parts nearest to each old one."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            parts = books.parts(batch.column(0))
            for n, (entry, _) in enumerate(books.nearest(parts)):
                np.add.at(sums[n], entry, parts[:, n])
                counts[n] += np.bincount(entry, minlength=len(counts[n]))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "count", "sums"],
        )

    exact = "decimal(38,0)"
    rows = (
        vectors.select("embedding")
        .mapInArrow(add_up, "part long, entry long, count long, sums array<long>")
        .select("part", "entry", "count", F.posexplode("sums"))
        .groupBy("part", "entry", "pos")
        .agg(F.sum(F.col("col").cast(exact)).alias("sum"), F.sum("count").alias("count"))
        .collect()
    )
    new = books.entries.copy()
    for row in rows:
        new[row.part, row.entry, row.pos] = int(row.sum) // row["count"]
    return new


def encode(vector: Column, books: Codebooks) -> Column:
    """``code, error`` of a usable vector: entry numbers, two hex digits each, and what they miss.

    ``error`` is the squared distance between the vector's integers and the entries'.
    """

    @F.arrow_udf("struct<code:string,error:long>")
    def run(vectors: pa.Array) -> pa.Array:
        found = list(books.nearest(books.parts(vectors)))
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        errors = sum(distance for _, distance in found)
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(errors, pa.int64())],
            ["code", "error"],
        )

    return run(vector)
