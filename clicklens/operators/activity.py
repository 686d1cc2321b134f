"""Purchase and view counts of shop events, by any grouping.

An event is a purchase when its action equals the buy label exactly (no
trimming, case matters); every other event, unknown or empty actions
included, is a view. All counts are built-in aggregates, so Spark combines
them map-side before the shuffle and a hot product or user costs no more
than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.clock import hour_of_day, utc_date

# The purchase action written by the shop: "buy" in Chinese.
BUY_LABEL = "购买"
# The view action written by the shop: "browse" in Chinese.
VIEW_LABEL = "浏览"


def is_buy(action: str = "action", buy_label: str = BUY_LABEL) -> Column:
    return F.coalesce(F.col(action) == F.lit(buy_label), F.lit(False))


def action_counts(
    events: DataFrame, keys: Sequence[str], buy_label: str = BUY_LABEL
) -> DataFrame:
    """``keys`` plus ``buys`` and ``views``; one row per key with an event."""
    buy = is_buy("action", buy_label)
    return events.groupBy(*keys).agg(
        F.sum(buy.cast("bigint")).alias("buys"),
        F.sum((~buy).cast("bigint")).alias("views"),
    )


def product_province_stats(located: DataFrame, buy_label: str = BUY_LABEL) -> DataFrame:
    """Counts per (product, province) of events located in a province."""
    return action_counts(located.where(F.col("province").isNotNull()), ["product", "province"], buy_label)


def product_hour_stats(events: DataFrame, buy_label: str = BUY_LABEL, tz: str = "UTC") -> DataFrame:
    """Counts per (product, hour of day in ``tz``); all dates fall together."""
    return action_counts(
        events.withColumn("hour", hour_of_day("ts_ms", tz)), ["product", "hour"], buy_label
    )


def user_product_stats(events: DataFrame, buy_label: str = BUY_LABEL) -> DataFrame:
    """Counts per (user_id, product) over all events, located or not."""
    return action_counts(events, ["user_id", "product"], buy_label)


def daily_product_stats(events: DataFrame, buy_label: str = BUY_LABEL) -> DataFrame:
    """Counts per (UTC event date, product); late events count on their own date."""
    return action_counts(
        events.withColumn("event_date", utc_date("ts_ms")), ["event_date", "product"], buy_label
    )


def with_conversion(stats: DataFrame) -> DataFrame:
    """Add ``conversion = buys / (buys + views)`` as a double."""
    total = F.col("buys") + F.col("views")
    return stats.withColumn("conversion", F.col("buys").cast("double") / total.cast("double"))


def distinct_keys(located: DataFrame) -> DataFrame:
    """Distinct products and provinces of located events, as ``kind, value``.

    One pass: each event emits its product and its province, then one
    ``distinct``, so the events are read once.
    """
    keys = F.explode(
        F.array(
            F.struct(F.lit("product").alias("kind"), F.col("product").alias("value")),
            F.struct(F.lit("province").alias("kind"), F.col("province").alias("value")),
        )
    )
    with_province = located.where(F.col("province").isNotNull())
    return with_province.select(keys.alias("k")).select("k.kind", "k.value").distinct()
