"""Shared working storage for jobs that write intermediate or final tables.

Jobs put their outputs, quarantines and materialised intermediates under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage that every executor can reach. Each run takes a fresh sub-folder so
that reruns never collide and nothing outside the run's own folder is removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Whether a finished query's shuffle files go at once, not when Spark next collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows that Python functions get at once. Whole texts are long, and each batch is held several times over.
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_ROWS = 1_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a folder of its own, so tests and laptops work; a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs"
            )
        root = tempfile.mkdtemp(prefix="clicklens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "clicklens", job, uuid.uuid4().hex)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Used where several outputs share one expensive input: the written copy
    cuts the lineage, survives executor loss and is read column-pruned.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh run folder of ``job`` and read back.

    The written table replaces the shuffles behind it, so their files are removed. A
    job of many steps then needs disk for its largest step, not for all of them. Python
    functions in ``df`` get rows in small batches, so that long texts need little memory.
    """
    spark = df.sparkSession
    before = {_CLEANUP: spark.conf.get(_CLEANUP, "false"), _BATCH: spark.conf.get(_BATCH, "10000")}
    most = int(before[_BATCH])
    spark.conf.set(_CLEANUP, "true")
    spark.conf.set(_BATCH, str(min(most, _BATCH_ROWS) if most > 0 else _BATCH_ROWS))
    try:
        return materialize(df, os.path.join(new_run_dir(spark, job), "table"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
