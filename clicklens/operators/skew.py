"""Joining per-key results back to rows when one key may hold much of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that an ordinary join may leave to one task.
HEAVY = 5_000_000


def join_per_key(
    rows: DataFrame, per_key: DataFrame, key: str, count: str, heavy: int = HEAVY
) -> DataFrame:
    """Inner join of ``rows`` to ``per_key``, which has one row for each ``key``.

    ``count`` is the column of ``per_key`` that says how many rows the key has. Keys
    with more than ``heavy`` go to every task, so their rows are not shuffled; there
    are at most as many of them as ``heavy`` fits into the number of rows.
    """
    hot = F.broadcast(per_key.where(F.col(count) > heavy))
    usual = rows.join(hot.select(key), key, "left_anti").join(per_key.where(F.col(count) <= heavy), key)
    return usual.unionByName(rows.join(hot, key))
