"""Daily per-province request counts kept as a history table.

The history has ``chengshi`` (province; the source system calls the column
"city"), ``shuliang`` (count) and ``time`` (load date). Earlier runs
appended blindly, so a rerun left a second row for the same day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_history(history: DataFrame) -> DataFrame:
    """One row per (chengshi, time) with the largest stored count."""
    return history.groupBy("chengshi", "time").agg(
        F.max(F.col("shuliang").cast("bigint")).alias("shuliang")
    )


def merge_day(history: DataFrame, day_counts: DataFrame, load_date) -> DataFrame:
    """Merge one day's ``chengshi, shuliang`` into the history.

    The new counts replace every stored row of that province and day; a
    province stored on that day but absent from the new counts keeps its
    collapsed row; other days are collapsed to their largest count. Running
    the merge again with the same counts gives the same table.
    """
    day = F.lit(load_date).cast("date")
    fresh = day_counts.select(
        "chengshi", F.col("shuliang").cast("bigint").alias("shuliang"), day.alias("time")
    )
    kept = dedup_history(history).join(
        fresh.select("chengshi", "time"), ["chengshi", "time"], "left_anti"
    )
    return kept.select("chengshi", "shuliang", "time").unionByName(fresh)
