"""Runnable jobs: each reads its inputs, writes its outputs and reports back.

The ``run_*`` functions take explicit inputs and targets. The ``(spark,
base_dir)`` functions run the same job over a warehouse folder, writing
into a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clock import hour_of_day, utc_date
from clicklens.functions.ipv4 import ipv4_to_number
from clicklens.operators import activity, ranking, recommend
from clicklens.operators.geo import geolocate
from clicklens.operators.history import merge_day
from clicklens.operators.synth import event_lines, synthesize_events
from clicklens.operators.usage import teacher_counts
from clicklens.plans.documents import SEARCH_INDEX, SEARCH_PREFIX, document_fields_of_hits
from clicklens.plans.common import RANGES_CTE, SHOP_EVENTS_CTE, UTC_DATE_EXPR, UTC_HOUR_EXPR, located_cte
from clicklens.plans.recommend import SHOP_RECOMMENDATIONS_SQL
from clicklens.plans.requests import PROVINCE_HITS_SQL, province_hits
from clicklens.plans.shop import (
    SHOP_REPORT_PRODUCT_HOURS_SQL,
    SHOP_REPORT_PRODUCT_PROVINCES_SQL,
    SHOP_REPORT_PROVINCE_PRODUCTS_SQL,
)
from clicklens.sinks import versioned
from clicklens.sinks.documents import read_index, write_documents
from clicklens.sinks.files import replace_partitions, write_by_key, write_pair_lines, write_ranked_text
from clicklens.sinks.jdbc import write_snapshot_jdbc
from clicklens.sources.documents import parse_documents
from clicklens.sources.logs import access_log_rejects, parse_access_log, parse_url_log
from clicklens.sources.ranges import parse_ip_range_lines
from clicklens.sources.shop import classify_shop_lines, events_of, parse_shop_log, rejects_of
from clicklens.sources.tables import read_log, read_table
from clicklens.workspace import materialize, new_run_dir, stored
from clicklens.operators.documents import count_hits

# Load date of the daily province snapshot run over the sample warehouse.
SNAPSHOT_DATE = dt.date(2026, 12, 29)
OUTPUT_NAMES = ("product_provinces", "province_products", "product_hours", "recommendations")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def run_shop_reports(
    spark: SparkSession,
    shop_lines: DataFrame,
    range_lines: DataFrame,
    targets: dict[str, str],
    work_dir: str,
) -> DataFrame:
    """Build the three shop reports and the recommendations in one run.

    ``targets`` maps each name of OUTPUT_NAMES to a folder that must not
    exist. Lines are validated once: rejects go to ``work_dir/rejects`` and
    the valid, located events are written once to ``work_dir/located``,
    which all four outputs read. Returns ``output, lines``.
    """
    missing = set(OUTPUT_NAMES) - set(targets)
    if missing:
        raise ValueError(f"no target for {sorted(missing)}")
    taken = [t for t in targets.values() if _path_exists(spark, t)]
    if taken:
        raise FileExistsError(f"targets exist: {taken}")

    # One pass over the raw lines: validated once, deduplicated once, stored once.
    classified = materialize(classify_shop_lines(shop_lines), os.path.join(work_dir, "classified"))
    rejects_of(classified).write.mode("errorifexists").parquet(os.path.join(work_dir, "rejects"))
    events = events_of(classified).withColumn("ip_num", ipv4_to_number("ip"))
    located = geolocate(events, parse_ip_range_lines(range_lines)).select(
        "product", "action", "user_id", "ts_ms", "province"
    )
    located = materialize(located, os.path.join(work_dir, "located"))

    stats = materialize(activity.product_province_stats(located), os.path.join(work_dir, "province_stats"))
    outputs = {
        "product_provinces": (ranking.rank_provinces_by_product(stats), "product", "province"),
        "province_products": (ranking.rank_products_by_province(stats), "province", "product"),
        "product_hours": (
            ranking.rank_hours_by_product(activity.product_hour_stats(located)),
            "product",
            "hour",
        ),
        "recommendations": (recommend.recommend(activity.user_product_stats(located)), None, None),
    }
    def produce(name: str) -> int:
        # Each result is stored once; the text lines and the count read it.
        df, key, dim = outputs[name]
        kept = materialize(df, os.path.join(work_dir, name))
        if key is None:
            write_pair_lines(kept, targets[name])
        else:
            write_ranked_text(kept, targets[name], key, dim)
        return kept.count()

    # The four outputs are independent Spark jobs; submitting them together
    # lets the scheduler overlap them instead of running them one by one.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = {name: pool.submit(produce, name) for name in outputs}
        counts = {name: future.result() for name, future in futures.items()}
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in OUTPUT_NAMES], "output string, lines bigint"
    )


def shop_reports_main(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shop reports run over a warehouse folder, into a fresh run folder."""
    run = new_run_dir(spark, "shop_reports")
    targets = {name: os.path.join(run, "out", name) for name in OUTPUT_NAMES}
    return run_shop_reports(
        spark,
        read_log(spark, base_dir, "shop_log"),
        read_table(spark, base_dir, "ip_ranges"),
        targets,
        os.path.join(run, "work"),
    )


def province_requests(spark: SparkSession, access_lines: DataFrame, range_lines: DataFrame, load_date) -> DataFrame:
    """``province, hits, load_date``: one day's requests per province."""
    requests = parse_access_log(access_lines).withColumn("ip_num", ipv4_to_number("ip"))
    located = geolocate(requests, parse_ip_range_lines(range_lines))
    return province_hits(located).withColumn("load_date", F.lit(load_date).cast("date"))


def run_province_requests(
    spark: SparkSession,
    access_lines: DataFrame,
    range_lines: DataFrame,
    load_date,
    url: str,
    table: str,
    columns: tuple[str, str, str] = ("chengshi", "shuliang", "time"),
    properties: dict[str, str] | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Count requests per province and append them to a SQL table.

    Lines without a second field go to ``quarantine`` when given.
    """
    if quarantine:
        access_log_rejects(access_lines).write.mode("errorifexists").parquet(quarantine)
    counts = province_requests(spark, access_lines, range_lines, load_date)
    write_snapshot_jdbc(counts, url, table, load_date, columns, properties)
    return counts


def province_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run's requests per province with its load date.

    Appending to a SQL table needs a connection from the caller; see
    :func:`run_province_requests`.
    """
    return province_requests(
        spark,
        read_log(spark, base_dir, "access_log"),
        read_table(spark, base_dir, "ip_ranges"),
        SNAPSHOT_DATE,
    )


PROVINCE_REQUESTS_JOB_SQL = f"""
SELECT province, hits, DATE '{SNAPSHOT_DATE.isoformat()}' AS load_date FROM ({PROVINCE_HITS_SQL})
"""


def run_province_snapshot_upsert(
    spark: SparkSession, history_root: str, day_counts: DataFrame, load_date
) -> DataFrame:
    """Merge a day's ``province, hits`` into the versioned history table.

    The merged table is committed as a new version, so readers switch
    from the old to the new table at once. Returns the new table.
    """
    history = versioned.read_latest(
        spark, history_root, schema="chengshi string, shuliang bigint, time date"
    )
    fresh = day_counts.select(F.col("province").alias("chengshi"), F.col("hits").alias("shuliang"))
    versioned.commit_version(spark, history_root, {"table": merge_day(history, fresh, load_date)})
    return versioned.read_latest(spark, history_root)


def province_snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the snapshot day into a copy of the stored province history."""
    root = os.path.join(new_run_dir(spark, "province_history"), "history")
    stored = read_table(spark, base_dir, "province_counts").select(
        "chengshi", F.col("shuliang").cast("bigint").alias("shuliang"), "time"
    )
    versioned.commit_version(spark, root, {"table": stored})
    day = province_requests_job(spark, base_dir)
    return run_province_snapshot_upsert(spark, root, day, SNAPSHOT_DATE)


PROVINCE_SNAPSHOT_UPSERT_SQL = f"""
WITH fresh AS (
  SELECT province AS chengshi, hits AS shuliang, DATE '{SNAPSHOT_DATE.isoformat()}' AS time
  FROM ({PROVINCE_HITS_SQL})
),
hist AS (SELECT chengshi, time, CAST(max(shuliang) AS BIGINT) AS shuliang FROM province_counts GROUP BY ALL)
SELECT chengshi, shuliang, time FROM hist h
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.chengshi = h.chengshi AND f.time = h.time)
UNION ALL
SELECT chengshi, shuliang, time FROM fresh
"""


def teacher_counts_by_subject_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per subject and teacher, laid out with one folder per subject."""
    out = os.path.join(new_run_dir(spark, "teacher_counts"), "by_subject")
    counts = teacher_counts(parse_url_log(read_log(spark, base_dir, "url_log")))
    write_by_key(counts, out, "subject")
    # Explicit types: folder values are text, never inferred as numbers.
    stored = spark.read.schema("teacher string, hits bigint, subject string").parquet(out)
    return stored.select("subject", "teacher", "hits")


def run_document_search(spark: SparkSession, docs: DataFrame, index: str, prefix: str = SEARCH_PREFIX):
    """``(hit count, field rows of the hits)`` for one index."""
    one = docs.where(F.col("index_name") == index)
    n = count_hits(one, prefix).agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    return int(n), document_fields_of_hits(docs, index, prefix)


def document_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of every document of the searched index that matches 'this'."""
    docs = parse_documents(read_table(spark, base_dir, "doc_index"))
    return document_fields_of_hits(docs, SEARCH_INDEX, SEARCH_PREFIX)


WRITE_SOURCE_INDEX = "retail_20261208"
WRITE_TARGET_INDEX = "book"


def document_write_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy one index's documents into a new target index and read it back."""
    store = os.path.join(new_run_dir(spark, "documents"), "store")
    docs = parse_documents(read_table(spark, base_dir, "doc_index"))
    source = docs.where(F.col("index_name") == WRITE_SOURCE_INDEX).select("doc_id", "fields")
    write_documents(source, store, WRITE_TARGET_INDEX)
    return read_index(spark, store, WRITE_TARGET_INDEX)


def scan_table(spark: SparkSession, name: str, limit: int | None = None) -> DataFrame:
    """All columns of catalog table ``name``, optionally a preview of ``limit`` rows."""
    table = spark.table(name)
    return table.limit(limit) if limit is not None else table


def warehouse_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 20-row preview of the province history, read through the catalog."""
    read_table(spark, base_dir, "province_counts").createOrReplaceTempView("province_counts")
    return scan_table(spark, "province_counts", 20)


def clean_events(events: DataFrame, range_lines: DataFrame) -> DataFrame:
    """Typed, located events with UTC event date and hour.

    ``events`` are deduplicated shop events (``parse_shop_log``).
    """
    events = events.withColumn("ip_num", ipv4_to_number("ip"))
    located = geolocate(events, parse_ip_range_lines(range_lines))
    return located.withColumn("event_date", utc_date("ts_ms")).withColumn("hour", hour_of_day("ts_ms"))


def run_clean_events(shop_lines: DataFrame, range_lines: DataFrame, table_path: str, quarantine: str) -> None:
    """Publish the clean event table partitioned by event date.

    A rerun replaces the dates it covers; each run's rejects go to a folder of
    their own in ``quarantine``.
    """
    classified = stored(classify_shop_lines(shop_lines), "clean_events")
    rejects_of(classified).write.parquet(os.path.join(quarantine, f"run={uuid.uuid4().hex}"))
    located = clean_events(events_of(classified), range_lines)
    replace_partitions(located, table_path, "event_date")


def clean_shop_events_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the clean event table into a run folder and read it back."""
    run = new_run_dir(spark, "clean_events")
    table = os.path.join(run, "events")
    run_clean_events(
        read_log(spark, base_dir, "shop_log"),
        read_table(spark, base_dir, "ip_ranges"),
        table,
        os.path.join(run, "rejects"),
    )
    schema = (
        "file string, line_no bigint, ip string, product string, action string, ts_ms bigint, "
        "user_id string, ip_num bigint, province string, hour string, event_date date"
    )
    cols = ["file", "line_no", "ip", "product", "action", "ts_ms", "user_id", "ip_num", "province", "event_date", "hour"]
    return spark.read.schema(schema).parquet(table).select(*cols)


CLEAN_SHOP_EVENTS_TABLE_SQL = f"""
WITH {SHOP_EVENTS_CTE}, {RANGES_CTE}, {located_cte("events", "located")}
SELECT file, line_no, ip, product, action, ts_ms, user_id, ip_num, province,
       {UTC_DATE_EXPR} AS event_date, {UTC_HOUR_EXPR} AS hour
FROM located
"""

SHOP_REPORTS_MAIN_SQL = f"""
SELECT 'product_provinces' AS output, CAST(count(*) AS BIGINT) AS lines
FROM ({SHOP_REPORT_PRODUCT_PROVINCES_SQL})
UNION ALL
SELECT 'province_products', CAST(count(*) AS BIGINT) FROM ({SHOP_REPORT_PROVINCE_PRODUCTS_SQL})
UNION ALL
SELECT 'product_hours', CAST(count(*) AS BIGINT) FROM ({SHOP_REPORT_PRODUCT_HOURS_SQL})
UNION ALL
SELECT 'recommendations', CAST(count(*) AS BIGINT) FROM ({SHOP_RECOMMENDATIONS_SQL})
"""

# Products, seed and clock of the synthetic event run over the sample warehouse.
SYNTH_PRODUCTS = (
    "kettle", "toaster", "desk lamp", "bookshelf", "rain coat", "tent", "茶壶", "雨伞", "书包", "台灯",
)
SYNTH_SEED = 20261229
SYNTH_NOW_MS = 1798502400000


def run_synthesize_events(access_lines: DataFrame, out: str, seed: int, now_ms: int) -> DataFrame:
    """Write one stand-in event line per request to ``out``; return the events."""
    events = synthesize_events(parse_access_log(access_lines), seed, now_ms, SYNTH_PRODUCTS)
    event_lines(events).write.mode("errorifexists").text(out)
    return events


def synthesize_shop_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in shop events from the access log, also written as text lines."""
    out = os.path.join(new_run_dir(spark, "synth_events"), "events")
    return run_synthesize_events(read_log(spark, base_dir, "access_log"), out, SYNTH_SEED, SYNTH_NOW_MS)


DAILY_STATS_SCHEMA = "event_date date, product string, buys bigint, views bigint"


def lines_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The ``lines`` whose ``file`` is in ``files`` (``file``).

    The first and last name also go to the scan as a filter. File names start with
    their arrival hour, so that stored lines of older files are skipped unread.
    """
    first, last = files.agg(F.min("file"), F.max("file")).first()
    near = lines.where(F.col("file").between(first, last) | F.col("file").isNull())
    return near.join(files, near["file"].eqNullSafe(files["file"]), "left_semi")


def run_incremental_daily_stats(spark: SparkSession, shop_lines: DataFrame, state_root: str) -> DataFrame:
    """Merge the events of not yet processed files into the daily stats table.

    The table and the list of processed files are committed together as
    one version, so a failed or stopped run leaves the previous version in
    place and can be rerun without double counting. New files are found from
    the ``file`` column alone. Returns the table.
    """
    done = versioned.read_latest(spark, state_root, "files", schema="file string")
    table = versioned.read_latest(spark, state_root, "table", schema=DAILY_STATS_SCHEMA)
    names = shop_lines.select("file").distinct()
    new_files = stored(
        names.join(done, names["file"].eqNullSafe(done["file"]), "left_anti"), "daily_stats"
    )
    new_lines = lines_of_files(shop_lines, new_files)
    delta = activity.daily_product_stats(parse_shop_log(new_lines)).select(
        "event_date", "product", "buys", "views"
    )
    merged = (
        table.unionByName(delta)
        .groupBy("event_date", "product")
        .agg(F.sum("buys").alias("buys"), F.sum("views").alias("views"))
    )
    versioned.commit_version(
        spark, state_root, {"table": merged, "files": done.unionByName(new_files)}
    )
    return versioned.read_latest(spark, state_root, "table")


def incremental_daily_product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incremental daily stats job run once over every file of the shop log."""
    root = os.path.join(new_run_dir(spark, "daily_stats"), "state")
    return run_incremental_daily_stats(spark, read_log(spark, base_dir, "shop_log"), root)
