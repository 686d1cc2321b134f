"""Small reusable aggregates and column functions of the warehouse SQL layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Constant suffix of the warehouse tagging function: "hahaha" in Chinese.
TAG_SUFFIX = "哈哈哈"


def append_suffix(df: DataFrame, column: str, suffix: str = TAG_SUFFIX, out: str | None = None) -> DataFrame:
    """Add ``out`` (default ``<column>_tagged``): the text with ``suffix`` appended.

    A NULL value is written as the text ``null`` before the suffix.
    """
    tagged = F.concat(F.coalesce(F.col(column).cast("string"), F.lit("null")), F.lit(suffix))
    return df.withColumn(out or f"{column}_tagged", tagged)


def register_suffix_function(spark: SparkSession, name: str = "append_suffix", suffix: str = TAG_SUFFIX) -> None:
    """Register ``name(text)`` as a temporary SQL function for SQL users."""
    literal = suffix.replace("'", "''")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        f"RETURN concat(coalesce(s, 'null'), '{literal}')"
    )


def sum_or_zero(df: DataFrame, keys: Sequence[str], column: str, out: str = "total") -> DataFrame:
    """Per group: the sum of non-NULL ``column`` as a double, 0.0 when there is none."""
    total = F.coalesce(F.sum(F.col(column).cast("double")), F.lit(0.0))
    return df.groupBy(*keys).agg(total.alias(out))


def approx_distinct(
    df: DataFrame, keys: Sequence[str], column: str, out: str, rsd: float = 0.01
) -> DataFrame:
    """Per group: HyperLogLog++ estimate of distinct ``column`` values, as double.

    The sketch is merged map-side, so a hot group costs one small register
    array per task. With ``rsd=0.01`` the estimate is exact below a few
    hundred values and within a few percent above.
    """
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias(out)
    )
