"""Nearest neighbours by inner product, with collision-counting hashing.

Vectors get one more coordinate that makes them equally long, so the largest inner
product is the smallest distance. A block of vectors is projected on random lines, and
each projection is a sorted array. A query opens a window around its own place in
every array and widens all windows step by step; each step is a coarser virtual hash
of the same arrays. Vectors that fall into enough of the windows are verified by their
exact inner product, until enough have been.

Blocks of vectors meet blocks of queries, each pair in a task of bounded size. The
shares of the work are even whatever the vectors look like, equal ones included.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 192  # projections
COLLISIONS = 120  # windows that a vector must fall into
OPEN, WIDEN = 1.0, 1.15  # half the first window, for vectors of length 1, and its growth
VERIFY = 600  # vectors of a block that must collide before the windows stop


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_block(
    vectors: np.ndarray, queries: np.ndarray, longest: float, seed: int = 7
) -> list[np.ndarray]:
    """For each of ``queries``, the rows of ``vectors`` that collide with it often enough.

    ``longest`` is the largest squared length of any vector of the whole table.
    """
    lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, LINES))
    rest = np.sqrt(np.maximum(0, longest - (vectors**2).sum(axis=1)))
    places = (vectors @ lines[:-1] + np.outer(rest, lines[-1])) / np.sqrt(longest)
    # A vector lies in a window if its rank in the sorted array is between the ends.
    ranks = np.empty(places.shape, np.uint16)
    np.put_along_axis(
        ranks, np.argsort(places, axis=0), np.arange(len(vectors), dtype=np.uint16)[:, None], axis=0
    )
    ranks = np.ascontiguousarray(ranks.T)
    places = np.sort(places, axis=0).T
    centres = queries @ lines[:-1] / np.sqrt((queries**2).sum(axis=1))[:, None]
    enough = min(VERIFY, len(vectors))
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
    waiting, half = np.arange(len(queries)), OPEN
    while len(waiting):
        edges = [
            (np.searchsorted(row, centre - half), np.searchsorted(row, centre + half, "right"))
            for row, centre in zip(places, centres[waiting].T)
        ]
        still = []
        for start in range(0, len(waiting), 16):
            some = waiting[start : start + 16]
            hits = np.zeros((len(some), len(vectors)), np.uint8)
            for rank, (left, right) in zip(ranks, edges):
                left, right = left[start : start + 16, None], right[start : start + 16, None]
                # below the left end the difference wraps around to a large number
                inside = rank - left.astype(np.uint16) < (right - left).astype(np.uint16)
                hits += inside.view(np.uint8)
            for query, row in zip(some.tolist(), hits):
                found[query] = np.flatnonzero(row >= COLLISIONS)
                if len(found[query]) < enough:
                    still.append(query)
        waiting = np.array(still, np.int64)
        half *= WIDEN
    return found


def nearest(
    vectors: DataFrame, is_query: Column, *, k: int = 20, block: int = 5_000, query_block: int = 1_000
) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries by
    the same columns. Returns ``query_id, rank, vec_id, score``, ranks from 1, ties
    to the smaller id; fewer rows if there are fewer vectors. Rows without an id, and
    vectors that are null, zero or not finite, or of another length than most, take
    no part. Other columns are not used. An empty table gives no rows.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    length = F.size("embedding")
    facts = (
        rows.groupBy(length.alias("length"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("is_query").cast("long")).alias("queries"),
             F.max(squared).alias("longest"))
        .orderBy(F.desc("rows"), "length")
        .first()
    )
    if facts is None:
        return rows.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    rows = rows.where(length == facts["length"])
    blocks = -(-facts["rows"] // block)
    query_blocks = max(1, -(-facts["queries"] // query_block))
    own = F.xxhash64("vec_id")

    def spread(frame: DataFrame, mine: str, count: int, other: str, others: int) -> DataFrame:
        return frame.select(
            F.pmod(own, F.lit(count)).alias(mine),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
            "vec_id", "embedding",
        )

    stored = spread(rows, "block", blocks, "query_block", query_blocks)
    asked = spread(rows.where("is_query"), "query_block", query_blocks, "block", blocks)
    longest = facts["longest"]

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(queries):
            points = points.sort_values("vec_id", kind="stable")
            ids, data = points["vec_id"].to_numpy(), np.stack(points["embedding"])
            wanted = np.stack(queries["embedding"])
            for query_id, query, close in zip(
                queries["vec_id"], wanted, search_block(data, wanted, longest)
            ):
                close = close[ids[close] != query_id]
                scores = (data[close] * query).sum(axis=1)
                best = np.argsort(-scores, kind="stable")[:k]  # ids rise, so ties are in order
                found.append(
                    pd.DataFrame({"query_id": query_id, "vec_id": ids[close[best]], "score": scores[best]})
                )
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        stored.groupBy("block", "query_block")
        .cogroup(asked.groupBy("block", "query_block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
