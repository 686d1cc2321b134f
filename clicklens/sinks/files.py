"""File outputs: ranked text reports, keyed layouts, partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_line(key: str, dim: str) -> F.Column:
    """``(key,(dim,buys,views))``: the report line format."""
    return F.format_string(
        "(%s,(%s,%d,%d))", F.col(key), F.col(dim), F.col("buys"), F.col("views")
    )


def write_ranked_text(ranked: DataFrame, path: str, key: str, dim: str) -> None:
    """Write one ``key=value`` folder per key of lines ``(key,(dim,buys,views))``.

    Lines are in rank order within each folder. The rows of one key go to
    one task, which writes them sorted by rank; keys are spread over tasks
    by hash, so no single task holds the whole report. Fails when ``path``
    exists.
    """
    lines = ranked.select(key, "rank", report_line(key, dim).alias("value"))
    (
        lines.repartition(key)
        .sortWithinPartitions(key, "rank")
        .drop("rank")
        .write.mode("errorifexists")
        .partitionBy(key)
        .text(path)
    )


def write_pair_lines(pairs: DataFrame, path: str, left: str = "user_id", right: str = "product") -> None:
    """Write unordered text lines ``(left,right)``; fails when ``path`` exists."""
    lines = pairs.select(F.format_string("(%s,%s)", F.col(left), F.col(right)).alias("value"))
    lines.write.mode("errorifexists").text(path)


def write_by_key(df: DataFrame, path: str, key: str, format: str = "parquet") -> None:
    """Lay ``df`` out with one ``key=value`` folder per key; fails when ``path`` exists.

    Rows are first hash-partitioned on the key so that each folder is
    written by one task, as one file.
    """
    df.repartition(key).write.mode("errorifexists").partitionBy(key).format(format).save(path)


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions present.

    Dynamic partition overwrite: a rerun for the same dates replaces them
    instead of appending; other dates already stored are left alone. Rows are
    rebalanced by the partition value: values with few rows share a task, and a
    value with many is split over as many tasks as its size asks for.
    """
    (
        df.hint("rebalance", F.col(partition))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
