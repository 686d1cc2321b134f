"""What users do in order of time: visits, and the way to each purchase.

Neither needs all events of a user in one task. Events are first put together by spans
of time, which Spark does before the shuffle, and only the spans are looked at in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.clock import MS_PER_DAY
from clicklens.operators.activity import is_buy

IDLE_MS = 1_800_000


def sessions(events: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """``user_id, start_ms, end_ms, buys, views, products``, a row for each visit.

    ``events`` has ``user_id, product, action, ts_ms``. A visit ends when the user's
    next event comes more than ``idle_ms`` later. ``products`` counts different names.

    Events in one slot of ``idle_ms`` always share a visit, so visits only need each
    slot's first and last moment.
    """
    buy = is_buy().cast("bigint")
    parts = events.groupBy("user_id", F.floor(F.col("ts_ms") / idle_ms).alias("slot"), "product").agg(
        F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"),
        F.sum(buy).alias("buys"), F.sum(1 - buy).alias("views"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    begins = F.when(pause.isNull() | (pause > idle_ms), F.col("first"))
    slots = (
        parts.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("user_id", "slot", begins.alias("begins"))
        .select("user_id", "slot", F.max("begins").over(in_order).alias("start_ms"))
    )
    return parts.join(slots, ["user_id", "slot"]).groupBy("user_id", "start_ms").agg(
        F.max("last").alias("end_ms"), F.sum("buys").alias("buys"), F.sum("views").alias("views"),
        F.count_distinct("product").alias("products"),
    )


def purchase_paths(events: DataFrame, span_ms: int = MS_PER_DAY) -> DataFrame:
    """How often, and since when, a user had looked at a product before each purchase of it.

    ``events`` has ``file, line_no, user_id, product, action, ts_ms``. Returns a row for
    each purchase with ``views_before``, the views since the user's last purchase of the
    product, and ``first_view_ms``, the earliest of them. At one moment views come before
    purchases, and these follow ``file``, then ``line_no``.

    Every event gets the number of purchases before it: those of earlier spans of
    ``span_ms``, summed up by span, and those before it in its own. Views and the
    purchase that follows them share that number.
    """
    key = ["user_id", "product"]
    events = events.select(
        "file", "line_no", *key, "ts_ms", is_buy().alias("buy"), F.floor(F.col("ts_ms") / span_ms).alias("span")
    )
    before = Window.unboundedPreceding, -1
    spans = events.groupBy(*key, "span").agg(F.count_if("buy").alias("buys")).select(
        *key, "span", F.sum("buys").over(Window.partitionBy(*key).orderBy("span").rowsBetween(*before)).alias("past")
    )
    own = Window.partitionBy(*key, "span").orderBy("ts_ms", "buy", "file", "line_no").rowsBetween(*before)
    number = F.coalesce("past", F.lit(0)) + F.coalesce(F.count_if("buy").over(own), F.lit(0))
    bought = F.max(F.when(F.col("buy"), F.struct("file", "line_no", "ts_ms")))
    return (
        events.join(spans, [*key, "span"])
        .withColumn("number", number)
        .groupBy(*key, "number")
        .agg(
            bought.alias("bought"), F.count_if(~F.col("buy")).alias("views_before"),
            F.min(F.when(~F.col("buy"), F.col("ts_ms"))).alias("first_view_ms"),
        )
        .where("bought is not null")
        .select("bought.file", "bought.line_no", *key, "bought.ts_ms", "views_before", "first_view_ms")
    )
