"""Packing tokenized documents into training windows without padding.

Documents go to tiers of window lengths, each a power of two: a document longer
than the largest window is cut into full windows, and what is left goes to the
smallest tier that holds it in one piece. Tiers are packed from the longest down.
The gap that a document leaves in its window is filled from shorter documents,
the longest that fits first, and the last filler is cut to close the gap. Only
when the documents of a task run out does a window end early; its tokens are then
laid out in windows of smaller powers of two, so that no window is ever padded.

Windows are dealt into step groups of equal token counts. Since every length is a
power of two, longest first, the groups fill up exactly, and a training step costs
the same whichever tiers it draws on.

Each task packs its own partition, a few million tokens at a time, so there is no
shuffle and memory does not grow with the data.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tokens import Encoder, Vocabulary, read_vocabulary

SCHEMA = (
    "doc_id long, start long, ids binary, length long, doc_tokens long, "
    "sequence_id long, offset long, context int, step long"
)

# A piece: where it starts in the buffered document with this number.
Piece = tuple[int, int, int]  # length, document, start


def lay_out(sizes: list[int], window: int, shortest: int) -> list[tuple[int, list[Piece]]]:
    """Cut documents of these token counts into windows: ``(window length, pieces)`` each.

    All windows are full. Lengths are powers of two, at most ``window``; those
    below ``shortest`` occur only at the end, for what is left over.
    """
    full, left = [], []
    for doc, size in enumerate(sizes):
        whole = size - size % window
        full += [(window, [(window, doc, start)]) for start in range(0, whole, window)]
        if size > whole:
            left.append((size - whole, doc, whole))
    left.sort()
    total = sum(piece[0] for piece in left)
    while left:
        tier = max(shortest, 1 << (left[-1][0] - 1).bit_length())
        while tier > total:  # too little is left to fill this window
            tier //= 2
        total -= tier
        gap, pieces = tier, []
        while gap:
            at = bisect_right(left, gap, key=lambda piece: piece[0])
            if at:
                piece = left.pop(at - 1)
            else:  # all that are left are longer than the gap: cut the shortest
                size, doc, start = left.pop(0)
                piece = (gap, doc, start)
                insort(left, (size - gap, doc, start + gap))
            pieces.append(piece)
            gap -= piece[0]
        full.append((tier, pieces))
    return sorted(full, key=lambda w: -w[0])


def pack(
    docs: DataFrame,
    *,
    window: int = 2048,
    shortest: int = 256,
    step_tokens: int = 32_768,
    end_id: int = 1,
    vocabulary: Vocabulary | None = None,
    buffer_tokens: int = 2_000_000,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into windows.

    Returns one row per piece of a document: ``start`` counts the document's
    tokens before it, ``ids`` holds its token ids (little-endian, 32 bits each),
    ``offset`` is its place in window ``sequence_id``, whose length is
    ``context``, and ``step`` is the window's step group. ``end_id`` closes every
    document, so an empty or null text is a document of one token. Rows that
    repeat an id, or lack one, are documents of their own. Other columns of
    ``docs`` are not used. An empty table gives no rows.
    """
    if window & (window - 1) or shortest & (shortest - 1) or not 0 < shortest <= window:
        raise ValueError("window lengths must be powers of two")
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        first = TaskContext.get().partitionId() << 36
        windows = steps = 0
        keys: list[int | None] = []
        tokens: list[array] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal windows, steps, held
            rows, room = [], step_tokens
            for length, pieces in lay_out([len(t) for t in tokens], window, shortest):
                if length > room:
                    steps, room = steps + 1, step_tokens
                room -= length
                offset = 0
                for size, doc, start in pieces:
                    ids = tokens[doc][start : start + size].tobytes()
                    rows.append(
                        (keys[doc], start, ids, size, len(tokens[doc]), first + windows, offset,
                         length, first + steps)
                    )
                    offset += size
                windows += 1
            steps += 1
            keys.clear()
            tokens.clear()
            held = 0
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)], _NAMES
            )

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "")
                ids.append(end_id)
                keys.append(key)
                tokens.append(ids)
                held += len(ids)
                if held >= buffer_tokens:
                    yield flush()
        if tokens:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, SCHEMA)


_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
_TYPES = [
    {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[field.split()[1]]
    for field in SCHEMA.split(", ")
]
