"""Access-log and range-library queries, and the province count history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.ipv4 import ipv4_to_number
from clicklens.operators.aggregates import append_suffix as _append_suffix
from clicklens.operators.aggregates import approx_distinct
from clicklens.operators.geo import geolocate
from clicklens.operators.history import dedup_history
from clicklens.plans.common import (
    RANGES_CTE,
    REQUESTS_CTE,
    SHOP_EVENTS_CTE,
    located_cte,
    located_requests,
    located_shop_events,
    range_library,
)
from clicklens.sources.logs import parse_access_log as _parse_access
from clicklens.sources.logs import access_log_rejects as _access_rejects
from clicklens.sources.logs import parse_access_requests
from clicklens.sources.ranges import check_no_overlaps
from clicklens.sources.ranges import ip_range_overlaps as _overlaps
from clicklens.sources.tables import read_log, read_table


def parse_ip_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid ranges of the library; fails when two of them overlap."""
    return check_no_overlaps(range_library(spark, base_dir))


PARSE_IP_RANGES_SQL = f"WITH {RANGES_CTE} SELECT * FROM ranges"


def ip_range_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of distinct library ranges that share an address."""
    return _overlaps(range_library(spark, base_dir))


IP_RANGE_OVERLAPS_SQL = f"""
WITH {RANGES_CTE}
SELECT a.start_num AS a_start_num, a.end_num AS a_end_num, a.province AS a_province,
       b.start_num AS b_start_num, b.end_num AS b_end_num, b.province AS b_province
FROM ranges a JOIN ranges b
  ON b.start_num BETWEEN a.start_num AND a.end_num
 AND (a.start_num < b.start_num
      OR (a.start_num = b.start_num AND (a.end_num < b.end_num
          OR (a.end_num = b.end_num AND ((a.province IS NULL AND b.province IS NOT NULL)
                                         OR a.province < b.province)))))
"""


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client address of every request line, repeated requests kept."""
    return _parse_access(read_log(spark, base_dir, "access_log"))


PARSE_ACCESS_LOG_SQL = f"WITH {REQUESTS_CTE} SELECT file, line_no, ip FROM requests"


def access_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access-log lines without a client-address field, for quarantine."""
    return _access_rejects(read_log(spark, base_dir, "access_log"))


ACCESS_LOG_REJECTS_SQL = """
SELECT DISTINCT file, line_no, line, 'short' AS reason FROM access_log WHERE strpos(line, '|') = 0
"""


def geolocate_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with ip_num and the province of its client address."""
    return located_requests(spark, base_dir)


GEOLOCATE_ACCESS_LOG_SQL = f"""
WITH {REQUESTS_CTE}, {RANGES_CTE}, {located_cte("requests", "located")}
SELECT file, line_no, ip, ip_num, province FROM located
"""


def unlocated_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop events and requests without a province, counted by source and cause."""

    def reasons(located: DataFrame, source: str) -> DataFrame:
        reason = (
            F.when(F.col("ip_num").isNull(), F.lit("bad_ip"))
            .when(~F.col("range_hit"), F.lit("no_range"))
            .otherwise(F.lit("no_province"))
        )
        return located.where(F.col("province").isNull()).select(
            F.lit(source).alias("source"), reason.alias("reason")
        )

    shop = reasons(located_shop_events(spark, base_dir, with_hit=True, fields=("ip",)), "shop_log")
    web = reasons(located_requests(spark, base_dir, with_hit=True), "access_log")
    return shop.unionByName(web).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


UNLOCATED_REQUESTS_SQL = f"""
WITH {SHOP_EVENTS_CTE}, {REQUESTS_CTE}, {RANGES_CTE},
{located_cte("events", "located_shop")}, {located_cte("requests", "located_web")},
unlocated AS (
  SELECT 'shop_log' AS source, ip_num, hit FROM located_shop WHERE province IS NULL
  UNION ALL
  SELECT 'access_log' AS source, ip_num, hit FROM located_web WHERE province IS NULL
)
SELECT source,
       CASE WHEN ip_num IS NULL THEN 'bad_ip' WHEN NOT hit THEN 'no_range' ELSE 'no_province' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM unlocated GROUP BY ALL
"""


def _located_days(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = parse_access_requests(read_log(spark, base_dir, "access_log"))
    requests = requests.withColumn("ip_num", ipv4_to_number("ip"))
    return geolocate(requests, range_library(spark, base_dir))


def province_requests_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per province and request day (UTC)."""
    located = _located_days(spark, base_dir)
    return (
        located.where(F.col("province").isNotNull() & F.col("day").isNotNull())
        .groupBy("province", "day")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


PROVINCE_REQUESTS_BY_DAY_SQL = f"""
WITH {REQUESTS_CTE}, {RANGES_CTE}, {located_cte("requests", "located")}
SELECT province, day, CAST(count(*) AS BIGINT) AS hits
FROM located WHERE province IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""


def province_hits(located: DataFrame) -> DataFrame:
    """Requests (not distinct addresses) per province of located requests."""
    return (
        located.where(F.col("province").isNotNull())
        .groupBy("province")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


PROVINCE_HITS_SQL = f"""
WITH {REQUESTS_CTE}, {RANGES_CTE}, {located_cte("requests", "located")}
SELECT province, CAST(count(*) AS BIGINT) AS hits FROM located WHERE province IS NOT NULL GROUP BY ALL
"""


def approx_distinct_ips_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct client addresses per province (HyperLogLog++)."""
    located = located_requests(spark, base_dir).where(F.col("province").isNotNull())
    return approx_distinct(located, ["province"], "ip_num", "ips_est")


def province_history_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The province count history with one row per province and day."""
    return dedup_history(read_table(spark, base_dir, "province_counts")).select(
        "chengshi", "time", "shuliang"
    )


PROVINCE_HISTORY_DEDUP_SQL = """
SELECT chengshi, time, CAST(max(shuliang) AS BIGINT) AS shuliang FROM province_counts GROUP BY ALL
"""


def append_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The province count history with the tagged province text."""
    return _append_suffix(read_table(spark, base_dir, "province_counts"), "chengshi")


APPEND_SUFFIX_SQL = """
SELECT chengshi, shuliang, time, coalesce(chengshi, 'null') || '哈哈哈' AS chengshi_tagged FROM province_counts
"""
