"""Reader of the pipe-separated IP range library.

Fields 2 and 3 are the inclusive bounds as unsigned 32-bit numbers and field
6 the province. Lines with fewer than seven fields, non-numeric bounds or
``start > end`` are dropped; repeated lines count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import digits_to_long, field, n_fields, null_if_empty

MAX_IPV4 = 4294967295


def parse_ip_range_lines(lines: DataFrame) -> DataFrame:
    """Distinct ``start_num, end_num, province`` of the valid lines of ``line``.

    Overlaps are not checked here; see :func:`check_no_overlaps`.
    """
    # Eight pieces at most: fields 0-6 exactly, the rest unsplit.
    parts = F.split(F.col("line"), r"\|", 8)
    staged = lines.select(parts.alias("_p"))
    p = F.col("_p")
    start = digits_to_long(field(p, 2), 10)
    end = digits_to_long(field(p, 3), 10)
    ranges = staged.select(
        start.alias("start_num"),
        end.alias("end_num"),
        null_if_empty(field(p, 6)).alias("province"),
        (n_fields(p) >= 7).alias("_wide"),
    )
    valid = (
        F.col("_wide")
        & F.col("start_num").isNotNull()
        & F.col("end_num").isNotNull()
        & (F.col("start_num") <= F.col("end_num"))
        & (F.col("end_num") <= MAX_IPV4)
    )
    return ranges.where(valid).drop("_wide").distinct()


def _less(a: str, b: str) -> F.Column:
    """Row ``a`` before row ``b`` in (start, end, province) order, NULL province first."""
    def s(side: str, c: str) -> F.Column:
        return F.col(f"{side}.{c}")

    pa, pb = s(a, "province"), s(b, "province")
    province_less = (pa.isNull() & pb.isNotNull()) | (pa < pb)
    return (s(a, "start_num") < s(b, "start_num")) | (
        (s(a, "start_num") == s(b, "start_num"))
        & (
            (s(a, "end_num") < s(b, "end_num"))
            | ((s(a, "end_num") == s(b, "end_num")) & F.coalesce(province_less, F.lit(False)))
        )
    )


def ip_range_overlaps(ranges: DataFrame, bucket_shift: int = 16) -> DataFrame:
    """Every unordered pair of distinct ranges that share at least one address.

    A pair overlaps exactly when the later-starting range starts inside the
    earlier one, so the later range's start is looked up as a point in the
    earlier range's address buckets: an equi-join on the bucket plus bounds,
    each pair found once, with no pairwise comparison of the whole library.
    """
    from clicklens.operators.geo import explode_to_buckets

    a = explode_to_buckets(ranges, "start_num", "end_num", bucket_shift).alias("a")
    b = ranges.withColumn("bucket", F.shiftright("start_num", bucket_shift)).alias("b")
    cond = (
        (F.col("a.bucket") == F.col("b.bucket"))
        & F.col("b.start_num").between(F.col("a.start_num"), F.col("a.end_num"))
        & _less("a", "b")
    )
    return a.join(b, cond, "inner").select(
        F.col("a.start_num").alias("a_start_num"),
        F.col("a.end_num").alias("a_end_num"),
        F.col("a.province").alias("a_province"),
        F.col("b.start_num").alias("b_start_num"),
        F.col("b.end_num").alias("b_end_num"),
        F.col("b.province").alias("b_province"),
    )


def check_no_overlaps(ranges: DataFrame, bucket_shift: int = 16) -> DataFrame:
    """Return ``ranges`` unchanged, failing first if two of them overlap."""
    first = ip_range_overlaps(ranges, bucket_shift).limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(
            "overlapping IP ranges: "
            f"[{r.a_start_num}, {r.a_end_num}] {r.a_province!r} and "
            f"[{r.b_start_num}, {r.b_end_num}] {r.b_province!r}"
        )
    return ranges
