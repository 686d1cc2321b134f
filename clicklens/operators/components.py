"""Groups of nodes that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.skew import HEAVY, join_per_key
from clicklens.workspace import stored


def connected_components(links: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """The component of every linked node, from ``a, b`` rows in any order.

    Returns ``node, component``, a component being named by its smallest node.
    Links are rewired in turns until every node hangs on the smallest of its
    component: first a node's larger neighbours move to its smallest neighbour,
    then its smaller ones do. The number of turns grows with the logarithm of the
    longest chain, and no task ever holds the neighbours of a node. Nodes with more
    than ``heavy`` links are joined apart, without a shuffle. Links with a null end are
    ignored, and so are links of a node to itself.
    """

    def with_lowest(links: DataFrame, lowest: DataFrame, count: int) -> DataFrame:
        if count > heavy:  # else no node can have so many links
            return join_per_key(links, lowest, "node", "links", heavy).drop("links")
        return links.join(lowest.drop("links"), "node")

    lowest_of = [F.min("to").alias("low"), F.count(F.lit(1)).alias("links")]
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct(),
        "components",
    )
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")))
        now = tuple(now.first())
        if now == before or not now[0]:
            return edges.select("node", F.col("to").alias("component")).unionByName(
                edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            )
        before = now
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(*lowest_of)
        up = (
            with_lowest(both.where("to > node"), lowest, 2 * now[0])
            .select(F.col("to").alias("node"), F.least("node", "low").alias("to"))
            .distinct()
        )
        lowest = up.groupBy("node").agg(*lowest_of)
        down = (
            with_lowest(up, lowest, 2 * now[0])
            .where("to <> low")
            .select(F.col("to").alias("node"), F.col("low").alias("to"))
        )
        edges = stored(
            down.unionByName(lowest.select("node", F.col("low").alias("to"))).distinct(),
            "components",
        )
