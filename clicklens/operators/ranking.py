"""Ranking within groups and top-k.

Ranks are 1-based row numbers with a full tie-break, so they have no gaps
or ties and do not depend on input order. A ``k`` filter on the rank lets
Spark cut each group early (``WindowGroupLimit``) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank`` (int) within ``partition`` by ``order``; keep ranks <= k."""
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def by_activity(item: str) -> list[Column]:
    """Buys descending, views descending, then ``item`` ascending."""
    return [F.col("buys").desc(), F.col("views").desc(), F.col(item).asc()]


def rank_provinces_by_product(stats: DataFrame, k: int | None = None) -> DataFrame:
    """Report 1: each product's provinces by buys, then views, then name."""
    return rank_within(stats, ["product"], by_activity("province"), k).select(
        "product", "province", "buys", "views", "rank"
    )


def rank_products_by_province(stats: DataFrame, k: int | None = None) -> DataFrame:
    """Report 2: each province's products by buys, then views, then name."""
    return rank_within(stats, ["province"], by_activity("product"), k).select(
        "province", "product", "buys", "views", "rank"
    )


def rank_hours_by_product(stats: DataFrame, k: int | None = None) -> DataFrame:
    """Report 3: each product's hours of day by buys, then views, then hour."""
    return rank_within(stats, ["product"], by_activity("hour"), k).select(
        "product", "hour", "buys", "views", "rank"
    )


def top_k_global(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, never a full sort.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))
