"""Locating addresses in an IP range library (a range join).

A plain ``ip BETWEEN start AND end`` join plans as a nested loop over every
event and every range. Instead each range is copied into the fixed-width
address buckets it touches (``ip >> shift``; /16 blocks by default) and
events are joined on their bucket plus the bounds: a hash equi-join that
costs one bucket probe per event. For a disjoint library this adds at most
one copy per bucket boundary, ``2^(32-shift)`` rows in all.

The rule for an address inside several ranges is: the largest start wins,
then the smallest end, then the smallest province (NULL first). Rather than
joining to every match and picking afterwards (a shuffle of all events),
the library is first turned into disjoint pieces that already carry the
winning province, so every event meets at most one piece. Clean libraries
need no work for that; only a library with overlaps is swept, bucket by
bucket, on the library side.

The lookup table is broadcast only when its measured size is below
``broadcast_limit_bytes``; beyond that both sides are shuffled on the
bucket, and adaptive execution splits a hot bucket (a crawler's address).
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_SHIFT = 16
DEFAULT_BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
# Rough in-memory cost of one lookup row in a broadcast hash relation.
_ROW_OVERHEAD_BYTES = 64
# Rows without an address are spread over this many negative join keys.
_NULL_SPREAD = 4096


def explode_to_buckets(ranges: DataFrame, start: str, end: str, shift: int) -> DataFrame:
    """One row per range and address bucket it touches, in column ``bucket``."""
    return ranges.withColumn(
        "bucket",
        F.explode(F.sequence(F.shiftright(start, shift), F.shiftright(end, shift))),
    )


def _with_clash(pieces: DataFrame) -> DataFrame:
    """Flag pieces that start at or before the largest end seen before them.

    Within each bucket, ranges sorted by start overlap exactly when some
    start is not above the largest end seen before it. The window is
    partitioned by bucket, so the check is spread over the cluster.
    """
    w = (
        Window.partitionBy("bucket")
        .orderBy("start_num", "end_num")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_end = F.max("end_num").over(w)
    return pieces.withColumn("_clash", F.coalesce(F.col("start_num") <= prev_end, F.lit(False)))


def has_overlaps(ranges: DataFrame, shift: int = DEFAULT_SHIFT) -> bool:
    """True when two ranges share an address."""
    pieces = explode_to_buckets(ranges, "start_num", "end_num", shift)
    return bool(_with_clash(pieces).where("_clash").limit(1).count())


def _profile(ranges: DataFrame, shift: int) -> tuple[bool, int, int]:
    """``(has overlaps, bucket pieces, province characters)`` in one pass."""
    pieces = _with_clash(explode_to_buckets(ranges, "start_num", "end_num", shift))
    row = pieces.agg(
        F.max(F.col("_clash").cast("int")).alias("clash"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.length("province")), F.lit(0)).alias("chars"),
    ).first()
    return bool(row.clash), int(row.n), int(row.chars)


def _sweep_bucket(shift: int):
    """Pandas function turning one bucket's ranges into disjoint winning pieces."""

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        bucket = int(pdf["bucket"].iloc[0])
        lo_b, hi_b = bucket << shift, ((bucket + 1) << shift) - 1
        rows = []
        for s, e, p in zip(pdf["start_num"], pdf["end_num"], pdf["province"]):
            p = None if p is None or (isinstance(p, float) and pd.isna(p)) else p
            rows.append((max(int(s), lo_b), min(int(e), hi_b), int(s), int(e), p))
        rows.sort(key=lambda row: row[:4])  # provinces may be missing, and need no order here
        bounds = sorted({r[0] for r in rows} | {r[1] + 1 for r in rows})
        heap: list = []
        out, i = [], 0
        for x, nxt in zip(bounds, bounds[1:]):
            while i < len(rows) and rows[i][0] <= x:
                lo, hi, s, e, p = rows[i]
                # Smallest key wins: largest start, smallest end, NULL province first.
                key = (-s, e, (0, "") if p is None else (1, p))
                heapq.heappush(heap, (key, hi, p))
                i += 1
            while heap and heap[0][1] < x:
                heapq.heappop(heap)
            if heap:
                p = heap[0][2]
                if out and out[-1][2] == x - 1 and out[-1][3] == p:
                    out[-1][2] = nxt - 1
                else:
                    out.append([bucket, x, nxt - 1, p])
        return pd.DataFrame(out, columns=["bucket", "lo", "hi", "province"])

    return sweep


def lookup_table(ranges: DataFrame, shift: int = DEFAULT_SHIFT, overlapping: bool | None = None) -> DataFrame:
    """Disjoint ``bucket, lo, hi, province`` pieces equivalent to ``ranges``.

    ``ranges`` has ``start_num, end_num, province``. An address in
    ``[lo, hi]`` has the winning province of all ranges holding it.
    ``overlapping`` may pass a known answer of :func:`has_overlaps`.
    """
    if overlapping is None:
        overlapping = has_overlaps(ranges, shift)
    pieces = explode_to_buckets(ranges, "start_num", "end_num", shift)
    if not overlapping:
        return pieces.select(
            "bucket",
            F.col("start_num").alias("lo"),
            F.col("end_num").alias("hi"),
            "province",
        )
    return pieces.groupBy("bucket").applyInPandas(
        _sweep_bucket(shift), "bucket bigint, lo bigint, hi bigint, province string"
    )


class RangeLookup:
    """A prepared lookup table of an IP range library and how to join it."""

    def __init__(self, table: DataFrame, broadcast: bool, shift: int):
        self.table = table
        self.broadcast = broadcast
        self.shift = shift


def prepare_lookup(
    ranges: DataFrame,
    shift: int = DEFAULT_SHIFT,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> RangeLookup:
    """Profile the library once and build its disjoint lookup table.

    Jobs that locate many inputs with one library (a stream's batches)
    prepare it once and pass it to :func:`geolocate`.
    """
    overlapping, n_pieces, chars = _profile(ranges, shift)
    table = lookup_table(ranges, shift, overlapping).select(
        F.col("bucket").alias("_rb"),
        F.col("lo").alias("_lo"),
        F.col("hi").alias("_hi"),
        F.col("province").alias("_province"),
    )
    # The sweep of an overlapping library gives at most two pieces per input piece.
    rows = n_pieces * (2 if overlapping else 1)
    fits = rows * _ROW_OVERHEAD_BYTES + 4 * chars <= broadcast_limit_bytes
    return RangeLookup(table, fits, shift)


def geolocate(
    df: DataFrame,
    ranges: DataFrame | RangeLookup,
    ip_num: str = "ip_num",
    shift: int = DEFAULT_SHIFT,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    with_hit: bool = False,
) -> DataFrame:
    """Add ``province`` of the range holding ``ip_num``; every row is kept once.

    ``ranges`` is the library (``start_num, end_num, province``) or a
    :class:`RangeLookup` prepared from it. ``province`` is NULL when
    ``ip_num`` is NULL, no range holds it, or the winning range has no
    province. With ``with_hit``, a boolean ``range_hit`` tells whether any
    range held the address.
    """
    lookup = ranges if isinstance(ranges, RangeLookup) else prepare_lookup(ranges, shift, broadcast_limit_bytes)
    shift = lookup.shift
    # The join key and the bound check are never NULL: a missing address gets
    # -1, which lies in no bucket. Nullable join columns would let the
    # optimizer infer an IS NOT NULL filter and push the whole address
    # parsing into the scan, where it is evaluated again for every line.
    address = F.coalesce(F.col(ip_num), F.lit(-1))
    if lookup.broadcast:
        left = df.withColumn("_eb", F.shiftright(address, shift))
        right = F.broadcast(lookup.table)
    else:
        # Rows without an address never match; spread them over many
        # negative keys so that they do not all land in one shuffle partition.
        spread = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(_NULL_SPREAD))
        left = df.withColumn("_eb", F.coalesce(F.shiftright(F.col(ip_num), shift), spread))
        # Measured too large to broadcast: keep the optimizer's size estimate
        # from broadcasting it anyway; a sort-merge join lets adaptive
        # execution split a hot bucket.
        right = lookup.table.hint("shuffle_merge")
    cond = (F.col("_eb") == F.col("_rb")) & address.between(F.col("_lo"), F.col("_hi"))
    joined = left.join(right, cond, "left")
    out = [F.col(c) for c in df.columns] + [F.col("_province").alias("province")]
    if with_hit:
        out.append(F.col("_lo").isNotNull().alias("range_hit"))
    return joined.select(*out)
