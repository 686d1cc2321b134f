"""Stand-in shop events drawn from web requests, for load tests and demos.

Each draw is a hash of the seed, the draw's name and the request's
``(file, line_no)``, so the output is the same for any partitioning,
retry or rerun with the same seed, and needs no driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.activity import BUY_LABEL, VIEW_LABEL

# Events lie 9 to 33 hours before ``now_ms``: a 9-hour offset plus one day.
OFFSET_MS = 32_400_000
SECONDS_SPAN = 86_400


def _draw(seed: int, name: str, n: int) -> Column:
    """Uniform integer in ``0..n-1`` from a 64-bit hash of seed, name and line."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), F.col("file"), F.col("line_no"))
    return F.pmod(h, F.lit(n))


def synthesize_events(
    requests: DataFrame,
    seed: int,
    now_ms: int,
    products: Sequence[str],
    n_users: int = 100,
) -> DataFrame:
    """One event per request (``file, line_no, ip``).

    product is uniform over ``products``; action is a purchase with
    probability 1/6 and a view otherwise; user_id is uniform in
    1..n_users as text; ts_ms is ``now_ms - 9h - k`` seconds, k uniform
    in 0..86,399.
    """
    names = F.array(*[F.lit(p) for p in products])
    product = F.element_at(names, (_draw(seed, "product", len(products)) + 1).cast("int"))
    action = F.when(_draw(seed, "action", 6) == 0, F.lit(BUY_LABEL)).otherwise(F.lit(VIEW_LABEL))
    user = (_draw(seed, "user", n_users) + 1).cast("string")
    ts = F.lit(int(now_ms)) - F.lit(OFFSET_MS) - F.lit(1000) * _draw(seed, "second", SECONDS_SPAN)
    return requests.select(
        "file",
        "line_no",
        "ip",
        product.alias("product"),
        action.alias("action"),
        ts.cast("bigint").alias("ts_ms"),
        user.alias("user_id"),
    )


def event_lines(events: DataFrame) -> DataFrame:
    """Tab-separated text lines ``ip, product, action, ts_ms, user_id``."""
    return events.select(
        F.concat_ws(
            "\t",
            F.coalesce("ip", F.lit("")),
            "product",
            "action",
            F.col("ts_ms").cast("string"),
            "user_id",
        ).alias("value")
    )
