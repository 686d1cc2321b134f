"""Exactly-once incremental aggregation of arriving log files.

A log stream reads new Parquet files of raw lines (``file, line_no, line``)
as they arrive. Redelivered lines are dropped by Spark's streaming
deduplication on ``(file, line_no)``, whose state lives in the checkpoint
(RocksDB, so it can exceed memory). Every micro-batch is then handled by a
plain batch function that writes its outputs under the batch id:

* the result table, in which the batch's counts are merged into those stored before;
* any side output (rejects, too-late events), as ``<name>/batch=<id>/attempt=<token>``.

The result table holds one row per key, and each batch commits it as a whole new version
numbered like the batch, so readers see it as before or after a batch. A batch that is
replayed after a failure starts again from the version before it, and of a side output
readers use one attempt per batch: replays and restarts neither lose nor double count.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.sinks import versioned

LOG_SCHEMA = "file string, line_no bigint, line string"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BatchFn = Callable[[DataFrame, int, str], None]


def write_batch_output(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one batch's rows of output ``name`` as a new attempt."""
    path = os.path.join(root, name, f"batch={batch_id}", f"attempt=x{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_output(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All rows of output ``name``, one finished attempt per batch, with ``batch``.

    An attempt is finished once Spark has put its success marker there; what a
    stopped batch left behind is never read.
    """
    path = os.path.join(root, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch int")
    pattern = os.path.join(path, "batch=*", "attempt=*", "_SUCCESS")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    attempts = sorted(file.getPath().getParent().toString() for file in files)
    kept = {os.path.dirname(attempt): attempt for attempt in reversed(attempts)}
    if not kept:
        return spark.createDataFrame([], f"{schema}, batch int")
    rows = spark.read.schema(f"{schema}, batch int, attempt string").option("basePath", path)
    return rows.parquet(*kept.values()).drop("attempt")


class ResultTable:
    """Counts per key, kept up to date by one stream."""

    def __init__(self, root: str, keys: Sequence[str], sums: Sequence[str], schema: str, keep: int = 5):
        """``keep`` versions stay for readers that are not done; earlier ones of this run go."""
        self.root, self.keys, self.sums, self.schema = os.path.join(root, "result"), keys, sums, schema
        self.keep, self.written = keep, []

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The stored table, as it was before batch ``before`` if that is given."""
        return versioned.read_latest(spark, self.root, schema=self.schema, before=before)

    def merged(self, delta: DataFrame, batch_id: int) -> DataFrame:
        """The table before the batch with the counts of ``delta`` added."""
        before = self.read(delta.sparkSession, batch_id)
        both = before.unionByName(delta.select(*before.columns))
        return both.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])

    def commit(self, spark: SparkSession, batch_id: int, table: DataFrame, **parts: DataFrame) -> None:
        """Make ``table`` the stored one, with other ``parts`` of the state beside it."""
        _, folder = versioned.commit_version(spark, self.root, {"table": table, **parts}, number=batch_id)
        self.written.append(folder)
        while len(self.written) > self.keep:
            versioned.remove_version(spark, self.root, self.written.pop(0))

    def add(self, delta: DataFrame, batch_id: int) -> None:
        self.commit(delta.sparkSession, batch_id, self.merged(delta, batch_id))


def run_log_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    out_root: str,
    handle_batch: BatchFn,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Process the files at ``source`` not yet seen by ``checkpoint``.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running until the returned query
    is stopped.
    ``handle_batch(rows, batch_id, out_root)`` gets each deduplicated
    micro-batch as a static DataFrame.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source).dropDuplicates(["file", "line_no"])

    def each_batch(df: DataFrame, batch_id: int) -> None:
        # Outputs of one batch read it once; lost blocks are recomputed from the files.
        df.persist()
        try:
            handle_batch(df, batch_id, out_root)
        finally:
            df.unpersist()

    writer = (
        rows.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"clicklens_{uuid.uuid4().hex[:8]}")
    )
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
