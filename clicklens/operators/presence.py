"""Where users are: provinces carried over from earlier events, and active users of each province."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.clock import MS_PER_DAY, MS_PER_HOUR


def fill_provinces(located: DataFrame, span_ms: int = MS_PER_HOUR) -> DataFrame:
    """``file, line_no, user_id, ts_ms, province, filled``: events without a province get the user's last one.

    ``located`` has all but ``filled``, and is read twice. A user's events follow each
    other by ``ts_ms``, then ``file``, then ``line_no``. ``filled`` tells that the
    province comes from an earlier event.

    The last province of every span of time is passed on to later spans first, so the
    events of a user are put in order only within a span.
    """
    before = Window.unboundedPreceding, -1
    located = located.select(
        "file", "line_no", "user_id", "ts_ms", "province", F.floor(F.col("ts_ms") / span_ms).alias("span")
    )
    place = F.when(F.col("province").isNotNull(), F.struct("ts_ms", "file", "line_no", "province"))
    earlier = Window.partitionBy("user_id").orderBy("span").rowsBetween(*before)
    spans = located.groupBy("user_id", "span").agg(F.max(place)["province"].alias("last")).select(
        "user_id", "span", F.last("last", ignorenulls=True).over(earlier).alias("carried")
    )
    own = Window.partitionBy("user_id", "span").orderBy("ts_ms", "file", "line_no").rowsBetween(*before)
    seen = F.coalesce(F.last("province", ignorenulls=True).over(own), "carried")
    return (
        located.join(spans, ["user_id", "span"])
        .withColumn("seen", seen)
        .select(
            "file", "line_no", "user_id", "ts_ms", F.coalesce("province", "seen").alias("province"),
            (F.col("province").isNull() & F.col("seen").isNotNull()).alias("filled"),
        )
    )


def rolling_active_users(located: DataFrame, days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """``province, day_start_ms`` and, for each of ``days``, the different users active in so many days up to it.

    ``located`` has ``province, user_id, ts_ms``; events without a province don't count.
    Days are those of UTC. A province has a row for each day on which it has an event.

    A user begins to count on an active day and ends after the given number of days, or
    when the next active day takes over. Adding up these changes counts every user once,
    without a copy of an event for each day on which it counts.
    """
    day = F.floor(F.col("ts_ms") / MS_PER_DAY)
    active = located.where("province is not null").select("province", "user_id", day.alias("day")).distinct()
    next_day = F.lead("day").over(Window.partitionBy("province", "user_id").orderBy("day"))
    names = [f"users_{n}d" for n in days]
    none = {name: F.lit(0) for name in names}

    def change(at, **counts):
        return F.struct(at.alias("day"), *[value.alias(name) for name, value in (none | counts).items()])

    begins = change(F.col("day"), **{name: F.lit(1) for name in names})
    ends = [change(F.least(F.col("day") + n, "next"), **{name: F.lit(-1)}) for n, name in zip(days, names)]
    changes = active.withColumn("next", next_day).select(
        "province", F.posexplode(F.array(begins, *ends)).alias("place", "change")
    )
    daily = changes.groupBy("province", "change.day").agg(
        F.max(F.col("place") == 0).alias("has_events"), *[F.sum(f"change.{name}").alias(name) for name in names]
    )
    so_far = Window.partitionBy("province").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.select("province", "day", "has_events", *[F.sum(name).over(so_far).alias(name) for name in names])
        .where("has_events")
        .select("province", (F.col("day") * MS_PER_DAY).alias("day_start_ms"), *names)
    )
