"""A content-addressed manifest of a dataset, and proofs that a document belongs to it.

Every document is a leaf, known by the digest of its fields. Runs of leaves of a source
have a digest of their own, runs of those have one, too, up to the source's root, and
the sources' roots hang on the root of the dataset in the same way. The manifest keeps
one record for each inner node: its digest and those of its children.

To prove a leaf, one needs the other children of every node above it. Requests descend
from the root: the digits of a leaf's rank say which child to follow, and the children
not taken are collected. Requests that take the same way so far travel as one row, so
the root is looked up once, however many leaves are asked for, and the last digit is
taken for a whole run of leaves at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.workspace import stored

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of texts put together, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def leaf(**changed: Column) -> Column:
    """The digest of a document's ``FIELDS``, with the ``changed`` ones in place of its own.

    A field counts as its length in bytes, a colon and its text; a null one is ``-``.
    """
    fields = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(
        *(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in fields)
    )


def fold(start: Column, path: Column) -> Column:
    """The root that follows from the leaf ``start`` and the siblings on its ``path``."""
    return F.aggregate(F.reverse(path), start, lambda own, at: digest(at["left"], own, at["right"]))


def proof(path: Column) -> Column:
    """The siblings on a ``path``, from those of the leaf up to those below the root."""
    return F.array_join(F.transform(F.reverse(path), lambda at: F.concat(at["left"], at["right"])), "")


@dataclass
class Forest:
    """Trees by name. ``records[h]`` has the nodes whose longest way down has h + 1 steps."""

    leaves: DataFrame  # tree, rank, size, leaf and what else is carried
    records: list[DataFrame]  # tree, rank, size, digest, children
    roots: DataFrame  # tree, height, digest


@dataclass
class Manifest:
    root: str | None  # None for a dataset without documents
    sources: Forest
    top: Forest


def _numbered(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """``rows`` with their ``rank`` in their ``tree`` and its ``size``, and the largest size.

    Rows are laid out by ranges of tree and order, so a tree with a large share of all
    rows takes up many partitions; only counts of partitions are summed up in order.
    """
    placed = stored(
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", 33)),
        "manifest",
    )
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(
        placed.groupBy("tree", "part")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
        .select(
            "tree", "part",
            (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("rows").over(tree).alias("size"),
        ),
        "manifest",
    )
    ranked = placed.join(parts, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift"))
    return ranked.drop("place", "part", "shift"), parts.agg(F.max("size")).first()[0] or 0


def _grow(leaves: DataFrame, largest: int) -> Forest:
    level = leaves.select("tree", "rank", "size", F.col("leaf").alias("digest"))
    records, roots = [], [level.where("size = 1").select("tree", F.lit(0).alias("height"), "digest")]
    while largest > 1:
        largest = -(-largest // FAN_OUT)
        run = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        level = stored(
            level.where("size > 1")
            .groupBy("tree", "size", F.expr(f"rank div {FAN_OUT}").alias("rank"))
            .agg(run["digest"].alias("children"))
            .select(
                "tree", "rank", F.ceil(F.col("size") / FAN_OUT).alias("size"),
                digest(F.array_join("children", "")).alias("digest"), "children",
            ),
            "manifest",
        )
        records.append(level)
        roots.append(level.where("size = 1").select("tree", F.lit(len(records)).alias("height"), "digest"))
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return Forest(leaves, records, every)


def build(docs: DataFrame, carried: Sequence[str] = ("doc_id",)) -> Manifest:
    """The manifest of ``docs``, which has the columns ``FIELDS``.

    The leaves of a source are in the order of their ids, those without an id first,
    those with equal ids by digest. Documents without a source form a source of their
    own, the first. Repeated rows are leaves of their own. ``carried`` names columns
    to keep beside each leaf; all others are not used.
    """
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").alias("order"), leaf().alias("leaf"), F.struct(*carried).alias("row"),
    )
    leaves, largest = _numbered(rows, ["order", "leaf"])
    sources = _grow(leaves.drop("order"), largest)
    subroots = sources.roots.select(
        F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("digest").alias("leaf"),
        F.struct(F.col("tree").alias("source")).alias("row"),
    )
    leaves, largest = _numbered(subroots, ["order"])
    top = _grow(leaves.drop("order"), largest)
    root = top.roots.first()
    return Manifest(root.digest if root else None, sources, top)


def _descend(forest: Forest, requests: DataFrame, above: DataFrame) -> DataFrame:
    """``tree, leaf, root, row, path`` of every one of ``requests``, some of the leaves.

    ``above`` has the path that leads to each tree. A path lists the siblings to the
    left and to the right of each node on the way, from the top.
    """
    runs = requests.groupBy("tree", F.expr(f"rank div {FAN_OUT}").alias("at")).agg(
        F.collect_list(F.struct(F.expr(f"int(rank % {FAN_OUT})").alias("digit"), "leaf", "row")).alias("asked")
    )
    starts = forest.roots.join(above, "tree").select(
        "height", "tree", F.lit(0).cast("long").alias("at"), F.col("digest").alias("root"), "digest", "path"
    )

    def left_out(children: Column, digit: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(children, F.lit(1), digit), "").alias("left"),
            F.array_join(F.slice(children, digit + 2, F.lit(FAN_OUT)), "").alias("right"),
        )

    reached = None
    for height in range(len(forest.records), 0, -1):
        nodes = starts.where(F.col("height") == height).drop("height")
        if reached is not None:
            asked = runs.select("tree", F.expr(f"`at` div {FAN_OUT ** (height - 1)}").alias("at")).distinct()
            nodes = nodes.unionByName(reached.join(asked, ["tree", "at"], "left_semi"))
        # Equal nodes have one digest, so one record serves all of them.
        records = forest.records[height - 1].groupBy("digest").agg(F.any_value("children").alias("children"))
        opened = nodes.join(records, "digest")
        if height > 1:
            reached = opened.select(
                "tree", "at", "root", "path", "children", F.posexplode("children").alias("digit", "digest")
            ).select(
                "tree", (F.col("at") * FAN_OUT + F.col("digit")).alias("at"), "root", "digest",
                F.concat("path", F.array(left_out(F.col("children"), F.col("digit")))).alias("path"),
            )
        else:
            reached = opened.select("tree", "at", "root", "path", "children")
    alone = starts.where("height = 0").select(
        "tree", "at", "root", "path", F.lit(None).cast("array<string>").alias("children")
    )
    last = alone if reached is None else reached.unionByName(alone)
    own = F.when(F.col("children").isNull(), F.array().cast(_PATH)).otherwise(
        F.array(left_out(F.col("children"), F.col("asked.digit")))
    )
    return (
        last.join(runs, ["tree", "at"])
        .select("tree", "root", "path", "children", F.explode("asked").alias("asked"))
        .select("tree", "asked.leaf", "root", "asked.row", F.concat("path", own).alias("path"))
    )


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The way from the root to leaves: the carried columns, ``leaf``, ``subroot`` and ``path``.

    ``requests`` is a part of ``manifest.sources.leaves``, all of them by default. The
    ``path`` holds what :func:`proof` lists and :func:`fold` turns into the root again.
    A dataset without documents gives no rows.
    """
    leaves = manifest.sources.leaves if requests is None else requests
    sources = manifest.top.leaves.join(
        leaves.select(F.col("tree").alias("asked")).distinct(), F.col("row.source") == F.col("asked"), "left_semi"
    )
    start = manifest.top.roots.select("tree", F.array().cast(_PATH).alias("path"))
    above = _descend(manifest.top, sources, start).select(F.col("row.source").alias("tree"), "path")
    return _descend(manifest.sources, leaves, above).select("row.*", "leaf", F.col("root").alias("subroot"), "path")
