"""Texts as hashed words and as bags of word shingles, many texts at a time.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII,
in lower case. Numpy hashes all words of a stretch of texts in a few passes over
their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

Bag = tuple[np.ndarray, np.ndarray]  # sorted distinct hashes, and how often each occurs

STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST, _SECOND = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_30, _27, _31 = np.uint64(30), np.uint64(27), np.uint64(31)

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

_BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse among 64-bit integers
_CHUNK = 1 << 19  # characters hashed at once
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers evenly."""
    x = x ^ (x >> _30)
    x *= _FIRST
    x ^= x >> _27
    x *= _SECOND
    x ^= x >> _31
    return x


def chunks(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about as many characters; null becomes empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= _CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def powers_to(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse for at least ``size`` places."""
    if not _powers or len(_powers[0]) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[:] = [
            np.cumprod(np.full(size + _CHUNK, number, np.uint64)) for number in (_BASE, inverse)
        ]
    return _powers


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of ``texts``, in order, and where each text's words start and end."""
    raw = [text.lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    inside = _IN_WORD[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    up, down = powers_to(len(data))
    # Differences of these sums are polynomials of each word's bytes, times a power of
    # the base that the word's place gives.
    sums = np.cumsum(data * up[: len(data)])
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    edges = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return hashes, np.searchsorted(starts, edges)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    found = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for n in range(size):
        found = mix(found + STEP + hashes[n : n + len(found)])
    return found


def bags(hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[Bag]:
    """Each text's bag of runs of ``size`` words.

    Fewer words than ``size`` make one run, no words make none.
    """
    every, found = runs(hashes, size), []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            own = np.sort(every[start : end - size + 1])
        else:
            own = runs(hashes[start:end], end - start) if end > start else every[:0]
        turns = np.ones(len(own) + 1, bool)
        np.not_equal(own[1:], own[:-1], out=turns[1:-1])
        edges = np.flatnonzero(turns)
        found.append((own[edges[:-1]], edges[1:] - edges[:-1]))
    return found


def bag_of(text: str | None, size: int) -> Bag:
    return bags(*hashed_words([text or ""]), size)[0]


def bag_similarity(a: Bag, b: Bag) -> float:
    """Weighted Jaccard similarity: shared occurrences over all. 1 if both bags are empty."""
    total = int(a[1].sum() + b[1].sum())
    if not total:
        return 1.0
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][left], b[1][right]).sum())
    return shared / (total - shared)
