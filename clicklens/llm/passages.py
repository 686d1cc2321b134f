"""Removing passages that an earlier document already has.

Two kinds of repeats are found. Paragraphs, the lines of a text, are compared by
MinHash: banding is tuned to miss next to none, colliding paragraphs are verified by
their exact Jaccard similarity, and of the paragraphs that links connect only the
earliest stays. A passage that was pasted
into the middle of another paragraph leaves that paragraph unlike its source; it shows
as successive runs of words that all occur in earlier documents, and goes from its first
shared word to its last once it is long enough. Few runs of each text are looked up at
first, chosen by their hashes so that every long passage has one that its source chose
too; all runs are looked up only around those that documents share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.neardup import bag_minhash
from clicklens.llm.shingles import Bag, chunks, hashed_words, runs
from clicklens.llm.similar import similar_groups
from clicklens.workspace import stored

# Paragraphs of similarity 0.8 share at least one of 12 bands of 3 with a chance of 0.9998.
BANDS = 12
BAND_SIZE = 3

# The words that ``hashed_words`` finds, and the punctuation that goes with a passage.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_OPENING = re.compile(r"(?<!\S)[^\s0-9A-Za-z\x80-\U0010ffff]+\Z")
_CLOSING = re.compile(r"[^\s0-9A-Za-z\x80-\U0010ffff]*(?!\S)")


def minhash(bags: list[Bag]) -> np.ndarray:
    """MinHash signatures of the sets of shingles, however often each occurs."""
    return bag_minhash([(shingles, np.ones_like(counts)) for shingles, counts in bags], BANDS * BAND_SIZE)


def _run_size(min_words: int) -> int:
    """Words in a run that is looked up: half a passage."""
    return max(1, min_words // 2)


def _extremes(of: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum or maximum, as ``of`` says, of each ``reach`` successive values."""
    width = 1
    while 2 * width <= reach:
        values = of(values[:-width], values[width:])
        width *= 2
    rest = reach - width
    return of(values[: len(values) - rest], values[rest:])


def _chosen(found: np.ndarray, reach: int) -> np.ndarray:
    """Places of the least hash among each ``reach`` successive ones."""
    if len(found) < reach:
        return np.zeros(0, np.int64)
    least = np.zeros(len(found) + reach - 1, found.dtype)
    least[reach - 1 : len(found)] = _extremes(np.minimum, found, reach)
    # A hash is the least of some stretch if no stretch around it has a larger least one.
    return np.flatnonzero(found == _extremes(np.maximum, least, reach))


def _around(places: np.ndarray, reach: int, size: int) -> np.ndarray:
    """All places below ``size`` that are less than ``reach`` from one of ``places``."""
    turns = np.zeros(size + 1, np.int64)
    np.add.at(turns, np.maximum(places - reach + 1, 0), 1)
    np.add.at(turns, np.minimum(places + reach, size), -1)
    return np.flatnonzero(np.cumsum(turns[:-1]))


def _runs_of(docs: DataFrame, min_words: int) -> DataFrame:
    """``key, doc_id, place`` of runs of words: those around ``near`` if there is such a column.

    ``content`` is a hash of all words of the text, ``words`` their number.
    """
    size = _run_size(min_words)
    reach = max(1, min_words - size + 1)  # the runs in a passage of the least length

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for part in chunks(frame["text"]):
                hashes, bounds = hashed_words(part)
                every, keys, places = runs(hashes, size), [], []
                contents = [xxhash.xxh3_64_intdigest(hashes[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:]), done):
                    own = every[start : max(start, end - size + 1)]
                    if "near" in frame:
                        near = np.asarray(frame["near"].iat[row], np.int64)
                        at = _around(near[near < len(own)], reach, len(own))
                    else:
                        at = _chosen(own, reach)
                    keys.append(own[at])
                    places.append(at)
                ids = frame["doc_id"].to_numpy()[done : done + len(part)]
                times = [len(at) for at in places]
                yield pd.DataFrame(
                    {
                        "key": np.concatenate(keys).view(np.int64),
                        "doc_id": np.repeat(ids, times),
                        "place": np.concatenate(places),
                        "content": np.repeat(np.array(contents, np.uint64).view(np.int64), times),
                        "words": np.repeat(np.diff(bounds), times),
                    }
                )
                done += len(part)

    return docs.mapInPandas(find, "key long, doc_id long, place int, content long, words int")


def _shared(found: DataFrame) -> DataFrame:
    """The rows of ``found`` whose key several documents have, with the ``first`` of these."""
    keys = (
        found.groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .select("key", "first")
    )
    # Such keys are few beside the rows and none comes twice: a task can hold its own without sorting the rows.
    return found.join(keys.hint("shuffle_hash"), "key")


def _earlier_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, places, copied``: where runs of words start that an earlier document has.

    A document with all the words of an earlier one has their number in ``copied``; its
    runs are not looked up, and those of the earlier one stand for them.
    """
    chosen = stored(_runs_of(docs, min_words), "passages")
    texts = chosen.select("content", "doc_id", "words").distinct()
    firsts = texts.groupBy("content").agg(F.min("doc_id").alias("original"))
    texts = stored(texts.join(firsts, "content"), "passages")
    copies = texts.where("doc_id > original").groupBy("doc_id").agg(F.max("words").alias("copied"))
    near = _shared(chosen).groupBy("doc_id", "content").agg(F.collect_set("place").alias("near"))
    originals = texts.where("doc_id = original").select("doc_id", "content")
    near = stored(near.join(originals, ["doc_id", "content"]).select("doc_id", "near"), "passages")
    found = stored(_runs_of(docs.join(near, "doc_id"), min_words).select("key", "doc_id", "place"), "passages")
    earlier = _shared(found).where("doc_id > first")
    places = earlier.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    return stored(places.join(copies, "doc_id", "full"), "passages")


def _repeated_lines(docs: DataFrame, min_words: int, shingle: int, least: float) -> DataFrame:
    """``doc_id, lines``: the lines of each document that are like one of an earlier line."""
    lines = (
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .where(F.col("text").rlike(rf"^(?:\S*+\s++){{{max(0, min_words - 1)}}}"))
        .select(F.xxhash64("doc_id", "line").alias("id"), "doc_id", "line", "text")
    )
    groups = similar_groups(
        lines, minhash, bands=BANDS, shingle=shingle, least=least, carried=["doc_id", "line"]
    )
    places = groups.select("group", F.struct("doc_id", "line").alias("at"))
    first = (
        places.groupBy("group")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .where("first < last")
    )
    return (
        places.join(first, "group")
        .where("at > first")
        .groupBy("at.doc_id")
        .agg(F.collect_set("at.line").alias("lines"))
    )


def _long_enough(places: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """First and last word of the passages of ``min_words`` or more that runs of words from ``places`` on form."""
    places = np.sort(places)
    gaps = np.flatnonzero(np.diff(places) > 1)
    first = places[np.concatenate(([0], gaps + 1))]
    last = places[np.append(gaps, len(places) - 1)] + _run_size(min_words) - 1
    enough = last - first + 1 >= min_words
    return list(zip(first[enough].tolist(), last[enough].tolist()))


def _cut(text: str, passages: list[tuple[int, int]], lines: set[int], min_words: int) -> tuple[str, int]:
    """``text`` without the given lines and without the passages between the given words."""
    drop = []
    if lines:
        start = 0
        for number, line in enumerate(text.split("\n")):
            if number in lines:
                drop.append((start, start + len(line)))
            start += len(line) + 1
    if passages:
        words = [word.span() for word in _WORD.finditer(text)]
        for first, last in passages:
            last = min(last, len(words) - 1)
            if last - first + 1 < min_words:  # another version of the text was longer
                continue
            start, end = words[first][0], words[last][1]
            opening = _OPENING.search(text, words[first - 1][1] if first else 0, start)
            closing = _CLOSING.match(text, end)
            drop.append((opening.start() if opening else start, closing.end() if closing else end))
    if not drop:
        return text, 0
    kept, at, count = [], 0, 0
    for start, end in sorted(drop):
        count += start > at or not count
        kept.append(text[at:start])
        while end < len(text) and text[end] == " ":  # the space before the passage stays
            end += 1
        at = max(at, end)
    kept.append(text[at:])
    rows = (row.strip(" ") for row in "".join(kept).split("\n"))
    return "\n".join(row for row in rows if row), count


def cut_passages(
    docs: DataFrame, *, min_words: int = 40, shingle: int = 5, least: float = 0.8
) -> DataFrame:
    """``row, text, passages`` of every row of ``docs`` (``doc_id``, ``text``).

    ``row`` holds the row as it was. ``text`` lacks the passages of ``min_words`` or
    more that a document with a smaller id, or an earlier line of the same one, has
    too; ``passages`` counts them. Lines that this empties go, too; other texts stay
    exactly as they are. A null text stays null, and rows without an id stay as they
    are. Rows with equal ids lose the same passages by place. An empty table gives no
    rows.
    """
    usable = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        "doc_id is not null and text is not null"
    )
    found = _earlier_runs(usable, min_words).join(
        _repeated_lines(usable, min_words, shingle, least), "doc_id", "full"
    )

    @F.pandas_udf("text string, passages int")
    def cut(text: pd.Series, places: pd.Series, copied: pd.Series, lines: pd.Series) -> pd.DataFrame:
        done = []
        for t, p, words, n in zip(text, places, copied, lines):
            passages = [] if p is None else _long_enough(p, min_words)
            if words >= min_words:  # false if there is no such number
                passages.append((0, int(words) - 1))
            done.append((t, 0) if t is None else _cut(t, passages, set(() if n is None else n), min_words))
        return pd.DataFrame(done, columns=["text", "passages"])

    return (
        docs.select(F.struct("*").alias("row"))
        .join(found, F.col("row.doc_id") == found["doc_id"], "left")
        .select("row", cut("row.text", "places", "copied", "lines").alias("cut"))
        .select("row", "cut.text", "cut.passages")
    )


def drop_passages(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with the texts that :func:`cut_passages` leaves, all columns kept.

    ``n_chars`` follows the new text if there is such a column. A document goes if it
    consisted of repeated passages alone.
    """
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return (
        cut_passages(docs, **how)
        .where("passages = 0 or text <> ''")
        .select(row.alias("row"))
        .select("row.*")
    )
