"""Loading the stored inputs of a log warehouse folder.

A warehouse folder holds one Parquet table per input, ``<folder>/<name>.parquet``.
The raw logs keep one stored line per row with the file it came from and its
1-based line number, so copies of a redelivered line share ``(file, line_no)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw log tables: (file, line_no, line), copies share (file, line_no).
LOG_TABLES = ("shop_log", "access_log", "url_log", "traffic_log")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the warehouse folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw log table as ``file, line_no, line``."""
    return read_table(spark, base_dir, name).select("file", "line_no", "line")


def stream_source(base_dir: str, name: str) -> str:
    """Path for a file stream over table ``name``.

    A brace glob (``{name.parquet}``) lets Spark's file stream source read
    the table whether it is one Parquet file or a folder of arriving files.
    """
    return os.path.join(base_dir, "{" + f"{name}.parquet" + "}")
