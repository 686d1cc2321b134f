"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to repeat or leave out
documents that meet the target, entropy balancing picks the one that changes the
corpus least: document ``i`` of source ``g`` is taken at the rate
``min(limit, exp(dual_g * size_i))``. The dual value of each source solves a convex
problem in one unknown; Newton steps find it from the source's counts of documents
per size, which are complete and yet small, so sources are solved side by side.

Rates become whole copies from the largest document of a block down, carrying the
rounding error along: small documents at the end make good what large ones left.
A block is a hashed share of one source, so a source of any size is spread out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DOCS = 2_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], budget: float, limit: float
) -> DataFrame:
    """Words each source should give, from ``source, size`` rows.

    Sources in the order of their names' code points, null last, take the
    ``weights`` in turn and share ``budget`` times all words. No source gives more
    than ``limit`` times its own words; what it can't give goes to the others by
    weight. Returns ``source, source_size, docs, target``, one row per source.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double")
    most = limit * F.col("source_size")
    # Sources fill up in the order of most / weight. With all before it full, the
    # rest share at this level; the true level is the highest of these.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = (
        budget * F.sum("source_size").over(everything)
        - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("share", share)
        .withColumn("level", F.max("share").over(everything))
        .select(
            "source", "source_size", "docs",
            F.least("most", F.col("weight") * F.col("level")).alias("target"),
        )
    )


def solve_dual(size: np.ndarray, docs: np.ndarray, target: float, limit: float) -> float:
    """The dual value at which documents taken at ``min(limit, exp(dual * size))`` meet ``target``.

    ``docs`` counts the documents of each ``size``. Newton steps, halving the
    bracket wherever a step would leave it.
    """
    mass = size * docs
    if target <= 0 or not mass.sum():
        return -np.inf
    top = np.log(limit) / size[size > 0].min()  # from here on all documents are at the limit
    if target >= limit * mass.sum():
        return top
    low, high, dual = -1.0, top, 0.0
    while (mass * np.exp(np.minimum(low * size, 0))).sum() > target:
        low *= 2
    for _ in range(200):
        rate = np.exp(np.minimum(dual * size, np.log(limit)))
        gap = (mass * rate).sum() - target
        if abs(gap) <= 1e-9 * target:
            break
        low, high = (low, dual) if gap > 0 else (dual, high)
        slope = (mass * size * rate)[rate < limit].sum()
        dual = dual - gap / slope if slope > 0 else low
        if not low < dual < high:
            dual = (low + high) / 2
    return float(dual)


def mix(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    limit: int = 2,
) -> DataFrame:
    """How often to take each document of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns a row per row of ``docs``: ``doc_id, source, size, source_size, target,
    copies``, with ``copies`` from 0 to ``limit``. A null text has no words; a
    document without words is taken once. Null is a source like any other. Equal
    inputs give equal results in any order and partitioning. An empty table gives
    no rows; other columns are not used.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = source_targets(sizes, weights, budget, limit)
    counts = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("same_size"))
    named = targets.withColumnRenamed("source", "target_source")
    same_source = F.col("source").eqNullSafe(F.col("target_source"))

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        dual = solve_dual(
            group["size"].to_numpy(float), group["same_size"].to_numpy(float), first.target, limit
        )
        return pd.DataFrame(
            {"target_source": [first.source], "source_size": [first.source_size],
             "docs": [first.docs], "target": [first.target], "dual": [dual]}
        )

    duals = (
        counts.join(named, same_source)
        .groupBy("source")
        .applyInPandas(
            solve, "target_source string, source_size long, docs long, target double, dual double"
        )
    )
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / BLOCK_DOCS))
    rate = F.least(F.lit(float(limit)), F.exp(F.col("dual") * F.col("size")))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return (
        sizes.join(duals, same_source)
        .select(*columns, block.alias("block"), rate.alias("rate"))
        .repartition("source", "block")
        .sortWithinPartitions("source", "block", F.desc("size"), F.xxhash64("doc_id"), "doc_id")
        .mapInPandas(
            lambda frames: _round_rates(frames, columns, limit),
            "doc_id long, source string, size long, source_size long, target double, copies int",
        )
    )


def _round_rates(
    frames: Iterator[pd.DataFrame], columns: list[str], limit: int
) -> Iterator[pd.DataFrame]:
    """Whole copies for rows sorted by block; each block's rounding error is carried on."""
    here, owed = None, 0.0
    for frame in frames:
        copies = []
        for source, block, size, rate in zip(
            frame["source"], frame["block"], frame["size"], frame["rate"]
        ):
            if here != (source, block):
                here, owed = (source, block), 0.0
            if size:
                owed += rate * size
                times = min(limit, max(0, round(owed / size)))
                owed -= times * size
            else:
                times = 1
            copies.append(times)
        yield frame[columns].assign(copies=copies)


def take(docs: DataFrame, **how) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as :func:`mix` says.

    All columns are kept. Rows that agree in id, source and size are taken
    equally often.
    """
    plan = (
        mix(docs, **how)
        .groupBy("doc_id", "source", "size")
        .agg(F.max("copies").alias("copies"))
    )
    rows = docs.alias("d").join(
        plan.alias("p"),
        F.col("d.doc_id").eqNullSafe(F.col("p.doc_id"))
        & F.col("d.source").eqNullSafe(F.col("p.source"))
        & (word_count(F.col("d.text")) == F.col("p.size")),
    )
    again = F.explode(F.array_repeat(F.lit(True), F.col("p.copies")))
    return rows.select(F.struct("d.*").alias("row"), again).select("row.*")
