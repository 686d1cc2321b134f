"""Appending daily counts to a SQL table through Spark's JDBC writer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_snapshot_jdbc(
    counts: DataFrame,
    url: str,
    table: str,
    load_date: dt.date | str,
    columns: tuple[str, str, str] = ("chengshi", "shuliang", "time"),
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 1000,
) -> DataFrame:
    """Append ``province, hits`` rows with ``load_date`` to ``table``.

    ``columns`` names the province, count and date columns of the target.
    Rows are written in batches over at most ``num_partitions``
    connections. Every run appends again, so rerunning a day duplicates
    its rows; see :func:`clicklens.operators.history.merge_day` for the
    idempotent merge. Returns the rows as written.
    """
    province, count, day = columns
    rows = counts.select(
        F.col("province").alias(province),
        F.col("hits").alias(count),
        F.lit(load_date).cast("date").alias(day),
    )
    props = {"batchsize": str(batch_size), "numPartitions": str(num_partitions)}
    props.update(properties or {})
    rows.coalesce(num_partitions).write.jdbc(url, table, mode="append", properties=props)
    return rows
