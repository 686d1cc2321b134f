"""Continuously updated shop, request, usage and visit statistics.

Each ``run_*`` function processes the log files at a source folder that its
checkpoint has not seen yet, updates the result kept under ``out_root`` and returns
the streaming query; the matching ``read_*`` function returns the current result. The ``(spark,
base_dir)`` functions run one pass over a warehouse table into a fresh run
folder and return the result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions.clock import (
    MAX_TIMESTAMP_MS,
    MS_PER_HOUR,
    arrival_hour_ms,
    ms_to_timestamp,
    utc_hour_start_ms,
)
from clicklens.functions.ipv4 import ipv4_to_number
from clicklens.operators import activity
from clicklens.operators.geo import geolocate, prepare_lookup
from clicklens.operators.usage import teacher_counts, traffic_totals
from clicklens.plans.common import BUYS_VIEWS, RANGES_CTE, SHOP_EVENTS_CTE, UTC_HOUR_EXPR, located_cte
from clicklens.plans.requests import PROVINCE_HITS_SQL, province_hits
from clicklens.plans.usage import TEACHER_COUNTS_SQL, TRAFFIC_TOTALS_SQL
from clicklens.sources.logs import parse_access_log, parse_traffic_log, parse_url_log, traffic_rejects
from clicklens.sources.ranges import parse_ip_range_lines
from clicklens.sinks import versioned
from clicklens.sources.shop import EVENT_COLUMNS, parse_shop_log, shop_log_rejects
from clicklens.sources.tables import LOG_TABLES, stream_source, table_path
from clicklens.streaming.runner import ResultTable, read_output, run_log_stream, write_batch_output
from clicklens.workspace import materialize, new_run_dir

# Hours after a window's start at which it closes: its hour plus two.
CLOSE_AFTER_HOURS = 3


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return os.path.join(run, "checkpoint"), os.path.join(run, "out")


# Purchases and views per product and province.

PRODUCT_PROVINCE_SCHEMA = "product string, province string, buys bigint, views bigint"


def _product_provinces(out_root: str) -> ResultTable:
    return ResultTable(out_root, ["product", "province"], ["buys", "views"], PRODUCT_PROVINCE_SCHEMA)


def _stored_lookup(spark: SparkSession, range_lines: DataFrame, out_root: str):
    """The range lookup prepared once per run and stored next to the outputs."""
    lookup = prepare_lookup(parse_ip_range_lines(range_lines))
    path = os.path.join(out_root, "lookup", uuid.uuid4().hex)
    lookup.table = materialize(lookup.table, path)
    return lookup


def run_product_province_stream(spark, source, range_lines: DataFrame, checkpoint, out_root, **kw) -> StreamingQuery:
    ranges, result = _stored_lookup(spark, range_lines, out_root), _product_provinces(out_root)

    def handle(rows: DataFrame, batch_id: int, root: str) -> None:
        write_batch_output(shop_log_rejects(rows), root, "rejects", batch_id)
        events = parse_shop_log(rows).withColumn("ip_num", ipv4_to_number("ip"))
        result.add(activity.product_province_stats(geolocate(events, ranges)), batch_id)

    return run_log_stream(spark, source, checkpoint, out_root, handle, **kw)


def read_product_province(spark: SparkSession, out_root: str) -> DataFrame:
    return _product_provinces(out_root).read(spark)


def stream_product_province_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and views per product and province, kept up to date from the shop log."""
    checkpoint, out = _folders(spark, "stream_product_province")
    ranges = spark.read.parquet(table_path(base_dir, "ip_ranges"))
    run_product_province_stream(spark, stream_source(base_dir, "shop_log"), ranges, checkpoint, out)
    return read_product_province(spark, out)


STREAM_PRODUCT_PROVINCE_STATS_SQL = f"""
WITH {SHOP_EVENTS_CTE}, {RANGES_CTE}, {located_cte("events", "located")}
SELECT product, province, {BUYS_VIEWS} FROM located WHERE province IS NOT NULL GROUP BY ALL
"""


# Requests per province.

PROVINCE_HITS_SCHEMA = "province string, hits bigint"


def _province_hits(out_root: str) -> ResultTable:
    return ResultTable(out_root, ["province"], ["hits"], PROVINCE_HITS_SCHEMA)


def run_province_hits_stream(spark, source, range_lines: DataFrame, checkpoint, out_root, **kw) -> StreamingQuery:
    ranges, result = _stored_lookup(spark, range_lines, out_root), _province_hits(out_root)

    def handle(rows: DataFrame, batch_id: int, root: str) -> None:
        requests = parse_access_log(rows).withColumn("ip_num", ipv4_to_number("ip"))
        result.add(province_hits(geolocate(requests, ranges)), batch_id)

    return run_log_stream(spark, source, checkpoint, out_root, handle, **kw)


def read_province_hits(spark: SparkSession, out_root: str) -> DataFrame:
    return _province_hits(out_root).read(spark)


def stream_province_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per province, kept up to date from the access log."""
    checkpoint, out = _folders(spark, "stream_province_hits")
    ranges = spark.read.parquet(table_path(base_dir, "ip_ranges"))
    run_province_hits_stream(spark, stream_source(base_dir, "access_log"), ranges, checkpoint, out)
    return read_province_hits(spark, out)


# Purchases and views per product and UTC hour of day.

PRODUCT_HOUR_SCHEMA = "product string, hour string, buys bigint, views bigint"


def _product_hours(out_root: str) -> ResultTable:
    return ResultTable(out_root, ["product", "hour"], ["buys", "views"], PRODUCT_HOUR_SCHEMA)


def run_product_hour_stream(spark, source, checkpoint, out_root, **kw) -> StreamingQuery:
    result = _product_hours(out_root)

    def handle(rows: DataFrame, batch_id: int, root: str) -> None:
        write_batch_output(shop_log_rejects(rows), root, "rejects", batch_id)
        result.add(activity.product_hour_stats(parse_shop_log(rows)), batch_id)

    return run_log_stream(spark, source, checkpoint, out_root, handle, **kw)


def read_product_hour(spark: SparkSession, out_root: str) -> DataFrame:
    return _product_hours(out_root).read(spark)


def stream_product_hour_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and views per product and hour of day, kept up to date."""
    checkpoint, out = _folders(spark, "stream_product_hour")
    run_product_hour_stream(spark, stream_source(base_dir, "shop_log"), checkpoint, out)
    return read_product_hour(spark, out)


STREAM_PRODUCT_HOUR_STATS_SQL = f"""
WITH {SHOP_EVENTS_CTE}
SELECT product, {UTC_HOUR_EXPR} AS hour, {BUYS_VIEWS} FROM events GROUP BY ALL
"""


# Hourly event-time windows per product, closed two hours after they end.

WINDOW_SCHEMA = "product string, window_start timestamp, buys bigint, views bigint"
UNPLACED_SCHEMA = "file string, line_no bigint, ip string, product string, action string, ts_ms bigint, user_id string"
LATE_SCHEMA = f"{UNPLACED_SCHEMA}, window_start timestamp"


def _open_windows(out_root: str) -> ResultTable:
    """Counts of windows that are still open; closed ones are in the output ``emitted``."""
    return ResultTable(out_root, ["product", "window_start"], ["buys", "views"], WINDOW_SCHEMA)


def window_rows(events: DataFrame) -> DataFrame:
    """Events with ``window_start`` (ms), arrival hour and whether they arrived in time.

    An event counts when the hour named by its file path starts before
    its window's start plus CLOSE_AFTER_HOURS hours. The rule depends only
    on the event and its file, so the result is the same for any batching.
    """
    start = utc_hour_start_ms("ts_ms")
    arrival = arrival_hour_ms("file")
    on_time = F.coalesce(arrival < start + F.lit(CLOSE_AFTER_HOURS * MS_PER_HOUR), F.lit(False))
    return (
        events.withColumn("_start_ms", start)
        .withColumn("_arrival_ms", arrival)
        .withColumn("on_time", on_time)
    )


PROGRESS_SCHEMA = "arrival_ms bigint"
CLOSE_MS = CLOSE_AFTER_HOURS * MS_PER_HOUR


def _merge_windows(
    result: ResultTable, delta: DataFrame, seen: int | None, root: str, batch_id: int
) -> None:
    """Add a batch's counts to the open windows and emit the ones that it closes.

    A window closes when an arrival hour at or after its start plus CLOSE_AFTER_HOURS has
    been seen; ``seen`` is the latest one of the batch. A file read out of order can still
    hold events for a closed window, which is then emitted again with all its counts. Only
    open windows, and closed ones that the batch changes, are read.
    """
    spark = delta.sparkSession
    progress = versioned.read_latest(spark, result.root, "progress", PROGRESS_SCHEMA, before=batch_id)
    prev = progress.agg(F.max("arrival_ms")).first()[0]
    latest = max((v for v in (prev, seen) if v is not None), default=None)
    closes = F.unix_millis(F.col("window_start")) + F.lit(CLOSE_MS)
    closed_before = F.coalesce(closes <= F.lit(prev), F.lit(False))
    merged = result.merged(delta.where(~closed_before), batch_id)
    closing = F.coalesce(closes <= F.lit(latest), F.lit(False))
    emitted = merged.where(closing)
    changed = delta.where(closed_before)
    if not changed.isEmpty():
        earlier = _emitted(spark, root).where(F.col("batch") < batch_id)
        earlier = _last_counts(earlier.join(changed, ["product", "window_start"], "left_semi"))
        again = earlier.unionByName(changed).groupBy("product", "window_start").agg(
            F.sum("buys").alias("buys"), F.sum("views").alias("views")
        )
        emitted = emitted.unionByName(again)
    write_batch_output(emitted, root, "emitted", batch_id)
    result.commit(
        spark, batch_id, merged.where(~closing), progress=spark.createDataFrame([(latest,)], PROGRESS_SCHEMA)
    )


def run_hourly_windows_stream(spark, source, checkpoint, out_root, **kw) -> StreamingQuery:
    result = _open_windows(out_root)

    def handle(rows: DataFrame, batch_id: int, root: str) -> None:
        staged = window_rows(parse_shop_log(rows)).persist()
        try:
            fits = F.col("_start_ms") <= MAX_TIMESTAMP_MS
            placed = staged.where(fits).withColumn("window_start", ms_to_timestamp("_start_ms"))
            unplaced = staged.where(~fits).select(*EVENT_COLUMNS, F.lit("no_timestamp").alias("reason"))
            write_batch_output(unplaced, root, "unplaced", batch_id)
            late = placed.where(~F.col("on_time")).select(*EVENT_COLUMNS, "window_start")
            write_batch_output(late, root, "late", batch_id)
            delta = activity.action_counts(placed.where("on_time"), ["product", "window_start"])
            seen = staged.agg(F.max("_arrival_ms")).first()[0]
            _merge_windows(result, delta, seen, root, batch_id)
        finally:
            staged.unpersist()

    return run_log_stream(spark, source, checkpoint, out_root, handle, **kw)


def read_hourly_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Current counts of every window, open or closed."""
    return _open_windows(out_root).read(spark).unionByName(read_emitted_windows(spark, out_root))


STREAM_HOURLY_PRODUCT_WINDOWS_SQL = f"""
WITH {SHOP_EVENTS_CTE},
w AS (
  SELECT product, action, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS start_ms,
         CAST(epoch(TRY_CAST(regexp_extract(file, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE))
              AS BIGINT) * 1000
           + TRY_CAST(regexp_extract(file, '(^|/)hr=([0-9]{{2}})(/|$)', 2) AS BIGINT) * 3600000 AS arrival_ms
  FROM events
)
SELECT product, make_timestamp(start_ms * 1000) AS window_start, {BUYS_VIEWS}
FROM w WHERE arrival_ms < start_ms + {CLOSE_AFTER_HOURS} * 3600000 GROUP BY ALL
"""


def _emitted(spark: SparkSession, out_root: str) -> DataFrame:
    return read_output(spark, out_root, "emitted", WINDOW_SCHEMA)


def _last_counts(emitted: DataFrame) -> DataFrame:
    last = F.max(F.struct("batch", "buys", "views")).alias("last")
    return (
        emitted.groupBy("product", "window_start").agg(last)
        .select("product", "window_start", "last.buys", "last.views")
    )


def read_emitted_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Closed windows with the counts they were last emitted with."""
    return _last_counts(_emitted(spark, out_root))


def read_unplaced_events(spark: SparkSession, out_root: str) -> DataFrame:
    """Events whose time no timestamp can hold, with the reason."""
    return read_output(spark, out_root, "unplaced", f"{UNPLACED_SCHEMA}, reason string").drop("batch")


def read_late_events(spark: SparkSession, out_root: str) -> DataFrame:
    """Events that arrived after their window closed (the side output)."""
    return read_output(spark, out_root, "late", LATE_SCHEMA).drop("batch")


def stream_hourly_product_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly windows of purchases and views per product; later arrivals set aside."""
    checkpoint, out = _folders(spark, "stream_hourly_windows")
    run_hourly_windows_stream(spark, stream_source(base_dir, "shop_log"), checkpoint, out)
    return read_hourly_windows(spark, out)


# Byte totals per subscriber.

TRAFFIC_SCHEMA = "subscriber string, total_bytes bigint, up_bytes bigint, down_bytes bigint"


def _traffic_totals(out_root: str) -> ResultTable:
    return ResultTable(out_root, ["subscriber"], ["total_bytes", "up_bytes", "down_bytes"], TRAFFIC_SCHEMA)


def run_traffic_stream(spark, source, checkpoint, out_root, **kw) -> StreamingQuery:
    result = _traffic_totals(out_root)

    def handle(rows: DataFrame, batch_id: int, root: str) -> None:
        write_batch_output(traffic_rejects(rows), root, "rejects", batch_id)
        result.add(traffic_totals(parse_traffic_log(rows)), batch_id)

    return run_log_stream(spark, source, checkpoint, out_root, handle, **kw)


def read_traffic_totals(spark: SparkSession, out_root: str) -> DataFrame:
    return _traffic_totals(out_root).read(spark)


def stream_traffic_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte totals per subscriber, kept up to date from the usage records."""
    checkpoint, out = _folders(spark, "stream_traffic")
    run_traffic_stream(spark, stream_source(base_dir, "traffic_log"), checkpoint, out)
    return read_traffic_totals(spark, out)


# Visits per subject and teacher.

TEACHER_SCHEMA = "subject string, teacher string, hits bigint"


def _teacher_counts(out_root: str) -> ResultTable:
    return ResultTable(out_root, ["subject", "teacher"], ["hits"], TEACHER_SCHEMA)


def run_teacher_stream(spark, source, checkpoint, out_root, **kw) -> StreamingQuery:
    result = _teacher_counts(out_root)

    def handle(rows: DataFrame, batch_id: int, root: str) -> None:
        result.add(teacher_counts(parse_url_log(rows)), batch_id)

    return run_log_stream(spark, source, checkpoint, out_root, handle, **kw)


def read_teacher_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return _teacher_counts(out_root).read(spark)


def stream_teacher_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per subject and teacher, kept up to date from the URL log."""
    checkpoint, out = _folders(spark, "stream_teachers")
    run_teacher_stream(spark, stream_source(base_dir, "url_log"), checkpoint, out)
    return read_teacher_counts(spark, out)


def stream_late_window_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that the hourly window stream set aside, with the window that had closed."""
    checkpoint, out = _folders(spark, "stream_late_windows")
    run_hourly_windows_stream(spark, stream_source(base_dir, "shop_log"), checkpoint, out)
    return read_late_events(spark, out)


STREAM_LATE_WINDOW_EVENTS_SQL = f"""
WITH {SHOP_EVENTS_CTE},
w AS (
  SELECT *, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS start_ms,
         CAST(epoch(TRY_CAST(regexp_extract(file, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE))
              AS BIGINT) * 1000
           + TRY_CAST(regexp_extract(file, '(^|/)hr=([0-9]{{2}})(/|$)', 2) AS BIGINT) * 3600000 AS arrival_ms
  FROM events
)
SELECT file, line_no, ip, product, action, ts_ms, user_id, make_timestamp(start_ms * 1000) AS window_start
FROM w WHERE NOT coalesce(arrival_ms < start_ms + {CLOSE_AFTER_HOURS} * 3600000, false)
"""


def run_result_streams(spark: SparkSession, sources: dict[str, str], range_lines: DataFrame, root: str, **kw) -> None:
    """Bring all result tables under ``root`` up to date with the logs at ``sources``.

    ``sources`` names the folders of ``shop_log``, ``access_log``, ``traffic_log`` and
    ``url_log``. Each table has a checkpoint of its own, so that a run goes on where the
    last one stopped, wherever that was.
    """
    shop, access = sources["shop_log"], sources["access_log"]
    folders = {name: (f"{root}/{name}/checkpoint", f"{root}/{name}/out") for name in RESULT_READERS}
    run_product_province_stream(spark, shop, range_lines, *folders["product_provinces"], **kw)
    run_product_hour_stream(spark, shop, *folders["product_hours"], **kw)
    run_province_hits_stream(spark, access, range_lines, *folders["province_hits"], **kw)
    run_traffic_stream(spark, sources["traffic_log"], *folders["traffic_totals"], **kw)
    run_teacher_stream(spark, sources["url_log"], *folders["teacher_counts"], **kw)


# How to read each result table, and what its rows count.
RESULT_READERS = {
    "product_provinces": (read_product_province, "buys + views"),
    "product_hours": (read_product_hour, "buys + views"),
    "province_hits": (read_province_hits, "hits"),
    "traffic_totals": (read_traffic_totals, "total_bytes"),
    "teacher_counts": (read_teacher_counts, "hits"),
}


def summarize_results(spark: SparkSession, root: str) -> DataFrame:
    """``result, stored_rows, total`` of each result table under ``root``."""
    found = None
    for name, (read, total) in RESULT_READERS.items():
        part = read(spark, f"{root}/{name}/out").agg(
            F.lit(name).alias("result"), F.count(F.lit(1)).alias("stored_rows"),
            F.coalesce(F.sum(F.expr(total)), F.lit(0)).alias("total"),
        )
        found = part if found is None else found.unionByName(part)
    return found


def stream_results_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All streams' result tables after the stored logs: how many rows each has, and their sum."""
    root = new_run_dir(spark, "stream_results")
    logs = {name: stream_source(base_dir, name) for name in LOG_TABLES}
    run_result_streams(spark, logs, spark.read.parquet(table_path(base_dir, "ip_ranges")), root)
    return summarize_results(spark, root)


STREAM_RESULTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS result, count(*) AS stored_rows, CAST(coalesce(sum({total}), 0) AS BIGINT) AS total FROM ({sql})"
    for (name, (_, total)), sql in zip(
        RESULT_READERS.items(),
        (STREAM_PRODUCT_PROVINCE_STATS_SQL, STREAM_PRODUCT_HOUR_STATS_SQL, PROVINCE_HITS_SQL, TRAFFIC_TOTALS_SQL,
         TEACHER_COUNTS_SQL),
    )
)
