"""Comparing keyed item lists taken at two times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_set(items: Column) -> Column:
    """Order- and repeat-free form of a list: distinct elements, sorted.

    ``array_sort`` puts NULL elements last, so equal sets compare equal.
    """
    return F.array_sort(F.array_distinct(items))


def changed_arrays(
    snapshots: DataFrame,
    key: str = "basket_id",
    side: str = "taken",
    items: str = "item_ids",
    before: str = "before",
    after: str = "after",
    as_set: bool = False,
) -> DataFrame:
    """``key, before_items, after_items`` for keys whose lists differ.

    Exact repeated rows count once; every distinct before row meets every
    distinct after row of its key. ``<=>`` compares lists by value with
    NULL equal to NULL, for whole lists and for elements.
    """
    distinct = snapshots.select(key, side, items).distinct()
    b = distinct.where(F.col(side) == before).select(key, F.col(items).alias("before_items"))
    a = distinct.where(F.col(side) == after).select(key, F.col(items).alias("after_items"))
    pairs = b.join(a, key)
    left, right = F.col("before_items"), F.col("after_items")
    if as_set:
        left, right = _as_set(left), _as_set(right)
    return pairs.where(~left.eqNullSafe(right)).select(key, "before_items", "after_items")
