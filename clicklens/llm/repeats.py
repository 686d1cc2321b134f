"""Removing every long byte string that occurs more than once in a corpus.

A suffix array of all texts would bring equal strings side by side, but no task could
hold it. The same neighbours are found by hashing. Each string of the given length has
an anchor, the shorter string in it with the smallest hash, and equal strings have equal
anchors. Successive strings that share an anchor form a stretch; a text of n bytes has
some n / 100 of them. Only stretches whose anchor occurs elsewhere can repeat. If all of
a stretch occurs elsewhere, all its strings are repeated. Of the others, at the ends of
copied passages, every single string is looked up by its hash.

All groups are counts by key, so a passage that a third of all texts share is as cheap
as any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.shingles import STEP, mix, powers_to
from clicklens.workspace import stored

_PIECE = 1 << 22  # strings of a text looked at together
_PLACE = np.uint64((1 << 24) - 1)


class Hashed:
    """Hashes of any stretch of a text, from running sums of its bytes."""

    def __init__(self, data: np.ndarray):
        self._up, self._down = powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` successive values."""
    short = -len(values) % width
    blocks = np.concatenate((values, np.full(short, np.iinfo(values.dtype).max, values.dtype)))
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def stretches(raw: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor, content, start, strings`` of the stretches of ``raw``, as arrays.

    ``content`` is the hash of all bytes of a stretch, ``strings`` the number of
    strings of ``length`` bytes that start in it.
    """
    # Longer anchors occur less often in texts that share only shorter strings; shorter
    # ones make longer, and so fewer, stretches.
    size = length * 13 // 20
    for base in range(0, max(0, len(raw) - length + 1), _PIECE):
        data = np.frombuffer(raw, np.uint8, min(_PIECE + length - 1, len(raw) - base), base)
        hashed = Hashed(data)
        at = np.arange(len(data) - size + 1)
        grams = mix(hashed.of(at, at + size))
        # the smallest hash, and the first place that has it
        least = sliding_minimum((grams & ~_PLACE) | at.astype(np.uint64), length - size + 1)
        place = (least & _PLACE).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        ends = np.append(starts[1:], len(place))
        content = mix(hashed.of(starts, ends - 1 + length) + STEP)
        yield grams[place[starts]], content, starts + base, ends - starts


def _find_stretches(texts: DataFrame, length: int) -> DataFrame:
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (*found, np.full(len(found[0]), doc_id))
                for doc_id, text in zip(frame["doc_id"], frame["text"])
                for found in stretches(text.encode(), length)
            ]
            if rows:
                anchor, content, start, strings, ids = map(np.concatenate, zip(*rows))
                yield pd.DataFrame(
                    {"anchor": anchor.view(np.int64), "content": content.view(np.int64),
                     "doc_id": ids, "start": start, "strings": strings}
                )

    return texts.mapInPandas(
        find, "anchor long, content long, doc_id long, start int, strings int"
    )


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """``key, doc_id, start``: the hash of every string in the stretches of ``texts``.

    The hash has 64 bits. Among a thousand million strings two different ones share it
    with a chance of a few in a hundred.
    """

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"]):
                data = np.frombuffer(text.encode(), np.uint8)
                at = np.concatenate([np.arange(s["start"], s["start"] + s["strings"]) for s in spans])
                low = int(at.min())
                key = Hashed(data[low : int(at.max()) + length]).of(at - low, at - low + length)
                yield pd.DataFrame(
                    {"key": mix(key).view(np.int64), "doc_id": doc_id, "start": at.astype(np.int32)}
                )

    return texts.mapInPandas(look, "key long, doc_id long, start int")


def _repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, spans``: where strings start that also start elsewhere, in stretches."""
    found = _find_stretches(texts, length)
    shared = (
        found.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("times"))
        .where("times > 1")
    )
    candidates = stored(found.join(shared, "anchor"), "repeats")
    at = F.struct("doc_id", "start")
    copies = candidates.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(at).alias("first")
    )
    mixed = copies.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("mixed"))
    candidates = stored(
        candidates.join(copies, ["anchor", "content"]).join(mixed, "anchor").select(
            "doc_id", "start", "strings", (F.col("copies") > 1).alias("whole"),
            # one copy of each content stands for it when single strings are compared
            (F.col("mixed") & (at == F.col("first"))).alias("compare"),
        ),
        "repeats",
    )
    span = F.struct("start", "strings")
    compared = candidates.where("compare").groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    strings = _strings(texts.join(compared, "doc_id"), length)
    repeated = strings.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    single = strings.join(repeated.select("key"), "key").select(
        "doc_id", "start", F.lit(1).alias("strings")
    )
    return (
        candidates.where("whole")
        .select("doc_id", "start", "strings")
        .unionByName(single)
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("spans"))
    )


def _cut(text: str, spans, length: int) -> tuple[bytes, list[dict]]:
    """The bytes of ``text`` that no repeated string covers, and the removed runs."""
    raw = text.encode()
    if spans is None or not len(spans):
        return raw, []
    change = np.zeros(len(raw) + 1, np.int64)
    starts = np.array([span["start"] for span in spans])
    ends = starts + [span["strings"] for span in spans] + length - 1
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    removed = [{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), removed


def remove_repeats(docs: DataFrame, *, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` of every row of ``docs`` (``doc_id``, ``text``).

    ``kept`` holds the UTF-8 bytes that no repeated string of ``length`` bytes covers:
    strings that start at two places of the corpus, in one text or in two, are removed
    at both. Cuts may fall inside a character. ``removed`` lists the runs of removed
    bytes. Null texts are empty. Rows without an id take no part and keep all bytes;
    rows that repeat an id must repeat the text. Other columns are not used. An empty
    table gives no rows.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    named = rows.where("doc_id is not null")

    @F.pandas_udf("kept binary, removed array<struct<start: int, end: int>>")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_cut(t, s, length) for t, s in zip(text, spans)], columns=["kept", "removed"]
        )

    return (
        named.join(_repeated_starts(named, length), "doc_id", "left")
        .unionByName(rows.where("doc_id is null"), allowMissingColumns=True)
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut"))
        .select("doc_id", "n_bytes", "cut.kept", "cut.removed")
    )
