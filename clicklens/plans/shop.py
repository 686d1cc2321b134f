"""Shop event queries: parsing, locating, activity reports and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clock import (
    MS_PER_HOUR,
    arrival_date,
    arrival_hour_ms,
    hour_of_day,
    ms_to_timestamp,
    utc_hour_start_ms,
)
from clicklens.functions.ipv4 import ipv4_to_number
from clicklens.operators import activity, ranking
from clicklens.operators.aggregates import approx_distinct
from clicklens.plans.common import (
    BUYS_VIEWS,
    RANGES_CTE,
    SHOP_EVENTS_CTE,
    UTC_DATE_EXPR,
    UTC_HOUR_EXPR,
    IP_NUM_EXPR,
    located_cte,
    located_shop_events,
    shop_events,
)
from clicklens.sources.shop import shop_log_rejects as _shop_rejects
from clicklens.sources.tables import read_log


def parse_shop_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed shop events of valid lines, one per distinct (file, line_no)."""
    return shop_events(spark, base_dir)


PARSE_SHOP_LOG_SQL = f"WITH {SHOP_EVENTS_CTE} SELECT * FROM events"


def shop_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop log lines that are not events, with reason 'short' or 'bad_ts'."""
    return _shop_rejects(read_log(spark, base_dir, "shop_log"))


SHOP_LOG_REJECTS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT file, line_no, line,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM shop_log
)
SELECT file, line_no, line,
       CASE WHEN len(f) < 5 THEN 'short' ELSE 'bad_ts' END AS reason
FROM lines
WHERE len(f) < 5 OR NOT regexp_full_match(f[4], '[0-9]{1,18}')
"""


def ip_to_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with the big-endian number of its IPv4 address."""
    events = shop_events(spark, base_dir, ("ip",))
    return events.select("file", "line_no", "ip", ipv4_to_number("ip").alias("ip_num"))


IP_TO_NUMBER_SQL = f"WITH {SHOP_EVENTS_CTE} SELECT file, line_no, ip, {IP_NUM_EXPR} AS ip_num FROM events"


def event_hour_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event's hour of day in UTC and in China Standard Time."""
    return shop_events(spark, base_dir, ("ts_ms",)).select(
        "file",
        "line_no",
        "ts_ms",
        hour_of_day("ts_ms", "UTC").alias("hour_utc"),
        hour_of_day("ts_ms", "Asia/Shanghai").alias("hour_local"),
    )


EVENT_HOUR_OF_DAY_SQL = f"""
WITH {SHOP_EVENTS_CTE}
SELECT file, line_no, ts_ms, {UTC_HOUR_EXPR} AS hour_utc,
       lpad(CAST((((ts_ms + 28800000) % 86400000) + 86400000) % 86400000 // 3600000 AS VARCHAR), 2, '0')
         AS hour_local
FROM events
"""


def geolocate_shop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with ip_num and the province of the range holding it."""
    return located_shop_events(spark, base_dir)


GEOLOCATE_SHOP_EVENTS_SQL = f"""
WITH {SHOP_EVENTS_CTE}, {RANGES_CTE}, {located_cte("events", "located")}
SELECT file, line_no, ip, product, action, ts_ms, user_id, ip_num, province FROM located
"""


def _report_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    located = located_shop_events(spark, base_dir, fields=("ip", "product", "action"))
    return activity.product_province_stats(located)


def shop_report_product_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 1: each product's provinces ranked by buys, then views."""
    return ranking.rank_provinces_by_product(_report_stats(spark, base_dir))


_PRODUCT_PROVINCE_STATS = f"""
WITH {SHOP_EVENTS_CTE}, {RANGES_CTE}, {located_cte("events", "located")},
stats AS (
  SELECT product, province, {BUYS_VIEWS}
  FROM located WHERE province IS NOT NULL GROUP BY product, province
)"""

SHOP_REPORT_PRODUCT_PROVINCES_SQL = f"""{_PRODUCT_PROVINCE_STATS}
SELECT product, province, buys, views,
       CAST(row_number() OVER (PARTITION BY product ORDER BY buys DESC, views DESC, province) AS INTEGER) AS rank
FROM stats
"""


def shop_report_province_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 2: each province's products ranked by buys, then views."""
    return ranking.rank_products_by_province(_report_stats(spark, base_dir))


SHOP_REPORT_PROVINCE_PRODUCTS_SQL = f"""{_PRODUCT_PROVINCE_STATS}
SELECT province, product, buys, views,
       CAST(row_number() OVER (PARTITION BY province ORDER BY buys DESC, views DESC, product) AS INTEGER) AS rank
FROM stats
"""


def top_products_per_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best-selling products of each province."""
    return ranking.rank_products_by_province(_report_stats(spark, base_dir), k=3)


TOP_PRODUCTS_PER_PROVINCE_SQL = f"SELECT * FROM ({SHOP_REPORT_PROVINCE_PRODUCTS_SQL}) WHERE rank <= 3"


def product_conversion_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 1 counts with the share of purchases among all events."""
    return activity.with_conversion(_report_stats(spark, base_dir)).select(
        "product", "province", "buys", "views", "conversion"
    )


PRODUCT_CONVERSION_BY_PROVINCE_SQL = f"""{_PRODUCT_PROVINCE_STATS}
SELECT product, province, buys, views, CAST(buys AS DOUBLE) / (buys + views) AS conversion FROM stats
"""


def distinct_report_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products and provinces the located reports are laid out by."""
    return activity.distinct_keys(located_shop_events(spark, base_dir, fields=("ip", "product")))


DISTINCT_REPORT_KEYS_SQL = f"""
WITH {SHOP_EVENTS_CTE}, {RANGES_CTE}, {located_cte("events", "located")}
SELECT DISTINCT 'product' AS kind, product AS value FROM located WHERE province IS NOT NULL
UNION
SELECT DISTINCT 'province' AS kind, province AS value FROM located WHERE province IS NOT NULL
"""


def _hour_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.product_hour_stats(shop_events(spark, base_dir, ("product", "action", "ts_ms")))


def shop_report_product_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 3: each product's UTC hours of day ranked by buys, then views."""
    return ranking.rank_hours_by_product(_hour_stats(spark, base_dir))


_PRODUCT_HOUR_STATS = f"""
WITH {SHOP_EVENTS_CTE},
stats AS (
  SELECT product, {UTC_HOUR_EXPR} AS hour, {BUYS_VIEWS} FROM events GROUP BY ALL
)"""

SHOP_REPORT_PRODUCT_HOURS_SQL = f"""{_PRODUCT_HOUR_STATS}
SELECT product, hour, buys, views,
       CAST(row_number() OVER (PARTITION BY product ORDER BY buys DESC, views DESC, hour) AS INTEGER) AS rank
FROM stats
"""


def product_hour_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 3 counts with the share of purchases among all events."""
    return activity.with_conversion(_hour_stats(spark, base_dir)).select(
        "product", "hour", "buys", "views", "conversion"
    )


PRODUCT_HOUR_CONVERSION_SQL = f"""{_PRODUCT_HOUR_STATS}
SELECT product, hour, buys, views, CAST(buys AS DOUBLE) / (buys + views) AS conversion FROM stats
"""


def daily_product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buys and views per product and UTC calendar day of the event time."""
    events = shop_events(spark, base_dir, ("product", "action", "ts_ms"))
    return activity.daily_product_stats(events).select(
        "event_date", "product", "buys", "views"
    )


DAILY_PRODUCT_STATS_SQL = f"""
WITH {SHOP_EVENTS_CTE}
SELECT {UTC_DATE_EXPR} AS event_date, product, {BUYS_VIEWS} FROM events GROUP BY ALL
"""


def late_arrivals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: events, late events (2+ hours after their hour), max lateness."""
    events = shop_events(spark, base_dir, ("ts_ms",))
    late_hours = F.floor(
        (arrival_hour_ms("file") - utc_hour_start_ms("ts_ms")) / MS_PER_HOUR
    ).cast("bigint")
    staged = events.select(arrival_date("file").alias("arrival_date"), late_hours.alias("late_hours"))
    is_late = F.col("late_hours") >= 2
    return (
        staged.where(F.col("arrival_date").isNotNull())
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_late).alias("late_events"),
            F.max(F.when(is_late, F.col("late_hours"))).alias("max_late_hours"),
        )
    )


LATE_ARRIVALS_REPORT_SQL = f"""
WITH {SHOP_EVENTS_CTE},
staged AS (
  SELECT CAST(regexp_extract(file, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE) AS arrival_date,
         CAST(regexp_extract(file, '(^|/)hr=([0-9]{{2}})(/|$)', 2) AS BIGINT) AS hr,
         ts_ms
  FROM events
),
hours AS (
  SELECT arrival_date,
         ((epoch(arrival_date)::BIGINT * 1000 + hr * 3600000) - (ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000))
           // 3600000 AS late_hours
  FROM staged
)
SELECT arrival_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(late_hours >= 2) AS BIGINT) AS late_events,
       CAST(max(CASE WHEN late_hours >= 2 THEN late_hours END) AS BIGINT) AS max_late_hours
FROM hours GROUP BY arrival_date
"""


def approx_distinct_users_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per product (HyperLogLog++)."""
    events = shop_events(spark, base_dir, ("product", "user_id"))
    return approx_distinct(events, ["product"], "user_id", "users_est")


def late_window_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop events that arrived after their hourly window closed.

    The batch form of the late side output of the hourly window stream: an
    event is too late when the hour named by its file starts three or more
    hours after the start of the UTC hour holding its time.
    """
    from clicklens.streaming.jobs import window_rows

    staged = window_rows(shop_events(spark, base_dir))
    return staged.where(~F.col("on_time")).select(
        "file", "line_no", "product", "action", "ts_ms", "user_id"
    )


LATE_WINDOW_EVENTS_SQL = f"""
WITH {SHOP_EVENTS_CTE},
w AS (
  SELECT *, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS start_ms,
         CAST(epoch(TRY_CAST(regexp_extract(file, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE))
              AS BIGINT) * 1000
           + TRY_CAST(regexp_extract(file, '(^|/)hr=([0-9]{{2}})(/|$)', 2) AS BIGINT) * 3600000 AS arrival_ms
  FROM events
)
SELECT file, line_no, product, action, ts_ms, user_id FROM w
WHERE NOT coalesce(arrival_ms < start_ms + 3 * 3600000, false)
"""


# 2026-12-15 00:00 UTC: windows that had closed by then are final.
CLOSED_AT_MS = 1_797_292_800_000


def hourly_product_windows_closed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and views per product and hour, for windows closed by an arrival hour.

    Files that arrive in that hour or later change none of them.
    """
    from clicklens.streaming.jobs import CLOSE_MS, window_rows

    staged = window_rows(shop_events(spark, base_dir, ("product", "action", "ts_ms")))
    closed = staged.where(F.col("on_time") & (F.col("_start_ms") <= CLOSED_AT_MS - CLOSE_MS))
    return activity.action_counts(
        closed.withColumn("window_start", ms_to_timestamp("_start_ms")), ["product", "window_start"]
    )


HOURLY_PRODUCT_WINDOWS_CLOSED_SQL = f"""
WITH {SHOP_EVENTS_CTE},
w AS (
  SELECT *, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS start_ms,
         CAST(epoch(TRY_CAST(regexp_extract(file, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE))
              AS BIGINT) * 1000
           + TRY_CAST(regexp_extract(file, '(^|/)hr=([0-9]{{2}})(/|$)', 2) AS BIGINT) * 3600000 AS arrival_ms
  FROM events
)
SELECT product, make_timestamp(start_ms * 1000) AS window_start, {BUYS_VIEWS} FROM w
WHERE arrival_ms < start_ms + 3 * 3600000 AND start_ms + 3 * 3600000 <= {CLOSED_AT_MS} GROUP BY ALL
"""
