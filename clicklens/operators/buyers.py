"""How buyers come back: cohorts by first purchase, recency and frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.clock import MS_PER_DAY, MS_PER_HOUR
from clicklens.operators.activity import is_buy
from clicklens.workspace import stored

MS_PER_WEEK = 7 * MS_PER_DAY
_FIRST_MONDAY = 4 * MS_PER_DAY  # the epoch began on a Thursday


def week_start_ms(ts_ms: Column | str) -> Column:
    """Epoch milliseconds of the Monday, 00:00 UTC, that begins the week of ``ts_ms``."""
    ms = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return ms - F.pmod(ms - _FIRST_MONDAY, F.lit(MS_PER_WEEK))


def weekly_retention(events: DataFrame) -> DataFrame:
    """``cohort_start_ms, weeks_after, buyers, cohort_size`` of ``events`` (``user_id, action, ts_ms``).

    A cohort is all users whose first purchase was in one week; ``buyers`` of them
    bought ``weeks_after`` weeks later. Weeks in which none did have no row.
    """
    weeks = events.where(is_buy()).select("user_id", week_start_ms("ts_ms").alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counts = (
        weeks.withColumn("cohort_start_ms", cohort)
        .groupBy("cohort_start_ms", ((F.col("week") - F.col("cohort_start_ms")) / MS_PER_WEEK).cast("bigint").alias("weeks_after"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    # Everybody of a cohort bought in its first week, so that is the largest number.
    return counts.withColumn("cohort_size", F.max("buyers").over(Window.partitionBy("cohort_start_ms")))


def _bounds(values: DataFrame, groups: int, span: int) -> Column:
    """The smallest value of each score from 2 to ``groups``, null if no row has it, as a subquery.

    ``values`` has one column, ``value``. Rows are counted by value and the values
    numbered span by span, so a task holds at most ``span`` different ones.
    """
    before = Window.unboundedPreceding, -1
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("span", F.floor(F.col("value") / span))
    in_order = Window.orderBy("span")
    spans = counts.groupBy("span").agg(F.sum("rows").alias("rows")).select(
        "span",
        F.coalesce(F.sum("rows").over(in_order.rowsBetween(*before)), F.lit(0)).alias("below"),
        F.sum("rows").over(Window.partitionBy()).alias("all"),
    )
    own = F.sum("rows").over(Window.partitionBy("span").orderBy("value").rowsBetween(*before))
    lower = counts.withColumn("own", F.coalesce(own, F.lit(0))).join(spans, "span").withColumn(
        "lower", F.col("below") + F.col("own")
    )
    return lower.agg(
        F.array(*[F.min(F.when(groups * F.col("lower") >= n * F.col("all"), F.col("value"))) for n in range(1, groups)])
    ).scalar()


def buyer_scores(events: DataFrame, groups: int = 5) -> DataFrame:
    """``user_id, buys, last_buy_ms, recency, frequency`` of everybody who bought something.

    ``events`` has ``user_id, action, ts_ms``. Both scores go from 1 to ``groups``, the
    best: 1 plus the whole number of ``groups``-ths of all buyers who have a smaller
    value. Equal values have equal scores.
    """
    bought = stored(
        events.where(is_buy()).groupBy("user_id").agg(
            F.count(F.lit(1)).alias("buys"), F.max("ts_ms").alias("last_buy_ms")
        ),
        "buyer_scores",
    )

    bounds = {name: _bounds(bought.select(F.col(name).alias("value")), groups, MS_PER_HOUR) for name in ("last_buy_ms", "buys")}

    def score(name: str) -> Column:
        return (1 + F.size(F.filter(f"{name}_bounds", lambda bound: bound <= F.col(name)))).cast("int")

    return bought.select("*", *[found.alias(f"{name}_bounds") for name, found in bounds.items()]).select(
        "user_id", "buys", "last_buy_ms", score("last_buy_ms").alias("recency"), score("buys").alias("frequency")
    )
