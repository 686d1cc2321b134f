"""Shared inputs of the query layer, read from a warehouse folder.

Every query function takes ``(spark, base_dir)``, where ``base_dir`` holds
the tables as ``<name>.parquet``. The SQL constants are reference
definitions of the same results in DuckDB's dialect, over views named like
the tables; the tests compare each query with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.functions.ipv4 import ipv4_to_number
from clicklens.operators.geo import geolocate
from clicklens.sources.logs import parse_access_log
from clicklens.sources.ranges import parse_ip_range_lines
from clicklens.sources.shop import EVENT_FIELDS, parse_shop_log
from clicklens.sources.tables import read_log, read_table


def shop_events(spark: SparkSession, base_dir: str, fields=EVENT_FIELDS) -> DataFrame:
    """Deduplicated shop events with only ``fields`` besides ``file, line_no``."""
    return parse_shop_log(read_log(spark, base_dir, "shop_log"), fields)


def range_library(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_ip_range_lines(read_table(spark, base_dir, "ip_ranges"))


def located_shop_events(
    spark: SparkSession, base_dir: str, with_hit: bool = False, fields=EVENT_FIELDS
) -> DataFrame:
    events = shop_events(spark, base_dir, fields).withColumn("ip_num", ipv4_to_number("ip"))
    return geolocate(events, range_library(spark, base_dir), with_hit=with_hit)


def located_requests(spark: SparkSession, base_dir: str, with_hit: bool = False) -> DataFrame:
    requests = parse_access_log(read_log(spark, base_dir, "access_log"))
    requests = requests.withColumn("ip_num", ipv4_to_number("ip"))
    return geolocate(requests, range_library(spark, base_dir), with_hit=with_hit)


# --- Reference SQL fragments (DuckDB), used inside WITH clauses. ---

# Valid shop events, one per distinct (file, line_no).
SHOP_EVENTS_CTE = r"""
shop_split AS (
  SELECT DISTINCT file, line_no,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM shop_log
),
events AS (
  SELECT file, line_no, f[1] AS ip, f[2] AS product, f[3] AS action,
         TRY_CAST(f[4] AS BIGINT) AS ts_ms, f[5] AS user_id
  FROM shop_split
  WHERE len(f) >= 5 AND regexp_full_match(f[4], '[0-9]{1,18}')
)"""

# Big-endian number of a dotted IPv4 text in column ip of table {src}.
IP_NUM_EXPR = r"""CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
       AND TRY_CAST(string_split(ip, '.')[1] AS BIGINT) <= 255
       AND TRY_CAST(string_split(ip, '.')[2] AS BIGINT) <= 255
       AND TRY_CAST(string_split(ip, '.')[3] AS BIGINT) <= 255
       AND TRY_CAST(string_split(ip, '.')[4] AS BIGINT) <= 255
  THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216
     + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
     + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256
     + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END"""

# Valid, distinct ranges of the library.
RANGES_CTE = r"""
range_split AS (SELECT string_split(line, '|') AS f FROM ip_ranges),
ranges AS (
  SELECT DISTINCT TRY_CAST(f[3] AS BIGINT) AS start_num, TRY_CAST(f[4] AS BIGINT) AS end_num,
         NULLIF(f[7], '') AS province
  FROM range_split
  WHERE len(f) >= 7 AND regexp_full_match(f[3], '[0-9]{1,10}')
    AND regexp_full_match(f[4], '[0-9]{1,10}')
    AND TRY_CAST(f[3] AS BIGINT) <= TRY_CAST(f[4] AS BIGINT)
    AND TRY_CAST(f[4] AS BIGINT) <= 4294967295
)"""


def located_cte(source: str, name: str) -> str:
    """CTE ``name`` adding ip_num, province and hit to the rows of ``source``."""
    return f"""
{name}_num AS (SELECT *, {IP_NUM_EXPR} AS ip_num FROM {source}),
{name}_match AS (
  SELECT file, line_no, province FROM (
    SELECT e.file, e.line_no, r.province,
           row_number() OVER (PARTITION BY e.file, e.line_no
                              ORDER BY r.start_num DESC, r.end_num, r.province NULLS FIRST) AS rn
    FROM {name}_num e JOIN ranges r ON e.ip_num BETWEEN r.start_num AND r.end_num
  ) WHERE rn = 1
),
{name} AS (
  SELECT e.*, m.province, m.file IS NOT NULL AS hit
  FROM {name}_num e LEFT JOIN {name}_match m ON e.file = m.file AND e.line_no = m.line_no
)"""


# Client address of every access-log line with a second field.
REQUESTS_CTE = r"""
access_split AS (SELECT DISTINCT file, line_no, string_split(line, '|') AS f FROM access_log),
requests AS (
  SELECT file, line_no, f[2] AS ip,
         CASE WHEN regexp_full_match(substr(f[1], 1, 8), '[0-9]{8}')
              THEN CAST(try_strptime(substr(f[1], 1, 8), '%Y%m%d') AS DATE) END AS day
  FROM access_split WHERE len(f) >= 2
)"""

# UTC hour of day and date of an epoch-millisecond column ts_ms.
UTC_HOUR_EXPR = "lpad(CAST(((ts_ms % 86400000) + 86400000) % 86400000 // 3600000 AS VARCHAR), 2, '0')"
UTC_DATE_EXPR = "(DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER))"
# Purchases and views of a group of events.
BUYS_VIEWS = (
    "CAST(count_if(action = '购买') AS BIGINT) AS buys, "
    "CAST(count(*) - count_if(action = '购买') AS BIGINT) AS views"
)
