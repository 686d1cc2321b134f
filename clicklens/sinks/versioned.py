"""Tables replaced atomically by writing whole new versions.

A versioned table is a folder of ``v=<number>_<token>`` sub-folders, each a
complete Parquet copy of the table (optionally with side tables next to
it). A version counts once its ``_COMMITTED`` marker exists; the marker is
written last, so readers see either the old or the new table, never a
half-written one, and a failed run can simply be rerun: its partial folder
has its own token and is never read. Old versions are kept until their writer removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(number, folder name)`` of committed versions, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        number = name[2:].split("_", 1)[0]
        if name.startswith("v=") and number.isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)
            if fs.exists(marker):
                out.append((int(number), name))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(
    spark: SparkSession, root: str, part: str = "table", schema: str | None = None, before: int | None = None
) -> DataFrame | None:
    """The newest committed copy of ``part``, or ``schema``-typed empty / None.

    With ``before``, versions from that number on are left aside.
    """
    versions = [v for v in committed_versions(spark, root) if before is None or v[0] < before]
    if not versions:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(os.path.join(root, versions[-1][1], part))


def remove_version(spark: SparkSession, root: str, folder: str) -> None:
    """Remove a version that this run committed; its marker goes first."""
    for path in (os.path.join(root, folder, _MARKER), os.path.join(root, folder)):
        fs, hpath = _fs(spark, path)
        fs.delete(hpath, True)


def commit_version(
    spark: SparkSession, root: str, parts: dict[str, DataFrame], number: int | None = None
) -> tuple[int, str]:
    """Write every part as a new version and commit it; return its number and folder name.

    The number is the next one unless given.
    """
    if number is None:
        current = latest_version(spark, root)
        number = 0 if current is None else current[0] + 1
    folder = os.path.join(root, f"v={number}_{uuid.uuid4().hex[:12]}")
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, name))
    fs, marker = _fs(spark, os.path.join(folder, _MARKER))
    fs.create(marker, False).close()
    return number, os.path.basename(folder)
