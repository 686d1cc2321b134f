"""Customers over time: visits, ways to a purchase, accounts that belong together, retention."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.ipv4 import ipv4_to_number
from clicklens.operators import accounts, bundles, buyers, personal, presence, visits
from clicklens.plans.common import RANGES_CTE, SHOP_EVENTS_CTE, located_cte, located_shop_events, shop_events
from clicklens.plans.recommend import user_purchased_products
from clicklens.workspace import materialize, new_run_dir, stored

# 2026-12-22 00:00 UTC: recommendations learn from events before it and are judged by those after.
CUTOFF_MS = 1_797_897_600_000


def linked_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of accounts that used the same client addresses, directly or through others."""
    events = shop_events(spark, base_dir, ("ip", "user_id"))
    return accounts.linked_accounts(events.select("user_id", ipv4_to_number("ip").alias("ip_num")))


def shop_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's visits, more than 30 idle minutes apart, with what they did."""
    return visits.sessions(shop_events(spark, base_dir, ("user_id", "product", "action", "ts_ms")))


SHOP_SESSIONS_SQL = f"""
WITH {SHOP_EVENTS_CTE},
gaps AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS gap FROM events
),
numbered AS (
  SELECT *, count_if(gap IS NULL OR gap > 1800000) OVER (PARTITION BY user_id ORDER BY ts_ms) AS n FROM gaps
)
SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       CAST(count_if(action = '购买') AS BIGINT) AS buys, CAST(count_if(action <> '购买') AS BIGINT) AS views,
       count(DISTINCT product) AS products
FROM numbered GROUP BY user_id, n
"""


def purchase_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every purchase, the views of the product since the user last bought it."""
    return visits.purchase_paths(shop_events(spark, base_dir, ("user_id", "product", "action", "ts_ms")))


PURCHASE_PATHS_SQL = f"""
WITH {SHOP_EVENTS_CTE},
buys AS (
  SELECT *, lag(ts_ms) OVER w AS last_ms FROM events WHERE action = '购买'
  WINDOW w AS (PARTITION BY user_id, product ORDER BY ts_ms, file, line_no)
)
SELECT b.file, b.line_no, b.user_id, b.product, b.ts_ms,
       count(v.ts_ms) AS views_before, min(v.ts_ms) AS first_view_ms
FROM buys b LEFT JOIN events v
  ON v.user_id = b.user_id AND v.product = b.product AND v.action <> '购买' AND v.ts_ms <= b.ts_ms
 AND (b.last_ms IS NULL OR v.ts_ms > b.last_ms)
GROUP BY ALL
"""


def weekly_buyer_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the buyers won in each week, how many bought again in each later week."""
    return buyers.weekly_retention(shop_events(spark, base_dir, ("user_id", "action", "ts_ms")))


WEEKLY_BUYER_RETENTION_SQL = f"""
WITH {SHOP_EVENTS_CTE},
weeks AS (
  SELECT DISTINCT user_id, epoch_ms(date_trunc('week', make_timestamp(ts_ms * 1000))) AS week
  FROM events WHERE action = '购买'
),
firsts AS (SELECT user_id, min(week) AS cohort FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort AS cohort_start_ms, (week - cohort) // 604800000 AS weeks_after, count(*) AS buyers,
       any_value(cohort_size) AS cohort_size
FROM weeks JOIN firsts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, week
"""


def personal_top_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's ten most promising new products, from a model trained on past events."""
    events = shop_events(spark, base_dir, ("user_id", "product", "action", "ts_ms"))
    model_dir = os.path.join(new_run_dir(spark, "personal_products"), "model")
    personal.train(events.where(F.col("ts_ms") < CUTOFF_MS), model_dir)
    return personal.top_products(spark, model_dir)


def run_recommendation_backtest(events: DataFrame, cutoff_ms: int, out: str) -> DataFrame:
    """Backtest the recommender; store the rows and their hit rate under ``out``, return the rows."""
    rows = materialize(personal.backtest(events, cutoff_ms), os.path.join(out, "recommendations"))
    rows.agg(
        F.count_if(F.col("later_buys") > 0).alias("users_with_later_buys"), personal.hit_rate().alias("hit_rate")
    ).write.json(os.path.join(out, "hit_rate"))
    return rows


def recommendation_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each user was recommended from past events, and whether they bought it later."""
    events = shop_events(spark, base_dir, ("user_id", "product", "action", "ts_ms"))
    return run_recommendation_backtest(events, CUTOFF_MS, new_run_dir(spark, "backtest"))


RECOMMENDATION_BACKTEST_SQL = f"""
WITH {SHOP_EVENTS_CTE},
stats AS (
  SELECT user_id, product, count_if(action = '购买') AS buys, count_if(action <> '购买') AS views
  FROM events WHERE ts_ms < {CUTOFF_MS} GROUP BY ALL
),
bought AS (SELECT * FROM stats WHERE buys > 0),
fav AS (
  SELECT user_id, product AS anchor FROM stats
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY buys DESC, views DESC, product) = 1
),
picks AS (
  SELECT f.user_id, c.product
  FROM fav f JOIN bought p ON p.product = f.anchor AND p.user_id <> f.user_id JOIN bought c ON c.user_id = p.user_id
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.user_id = f.user_id AND o.product = c.product)
  QUALIFY row_number() OVER (PARTITION BY f.user_id ORDER BY c.buys DESC, c.views DESC, c.product) = 1
),
later AS (SELECT user_id, product FROM events WHERE ts_ms >= {CUTOFF_MS} AND action = '购买')
SELECT p.user_id, p.product, count(l.user_id) AS later_buys,
       coalesce(bool_or(l.product = p.product), false) AS bought
FROM picks p LEFT JOIN later l ON l.user_id = p.user_id GROUP BY ALL
"""


def buyer_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every buyer's score from 1 to 5 for how recently and how often they bought."""
    return buyers.buyer_scores(shop_events(spark, base_dir, ("user_id", "action", "ts_ms")))


BUYER_SCORES_SQL = f"""
WITH {SHOP_EVENTS_CTE},
bought AS (
  SELECT user_id, count(*) AS buys, max(ts_ms) AS last_buy_ms FROM events WHERE action = '购买' GROUP BY user_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_buy_ms) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY buys) - 1) // count(*) OVER () AS frequency
FROM bought
"""


def fill_missing_provinces_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All shop events; those without a province get the one where the user was last seen."""
    located = located_shop_events(spark, base_dir, fields=("ip", "user_id", "ts_ms"))
    columns = located.select("file", "line_no", "user_id", "ts_ms", "province")
    return presence.fill_provinces(stored(columns, "fill_provinces"))


FILL_MISSING_PROVINCES_SQL = f"""
WITH {SHOP_EVENTS_CTE}, {RANGES_CTE}, {located_cte("events", "located")},
seen AS (
  SELECT *, last_value(province IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts_ms, file, line_no) AS last_seen
  FROM located
)
SELECT file, line_no, user_id, ts_ms, last_seen AS province,
       province IS NULL AND last_seen IS NOT NULL AS filled
FROM seen
"""


def rolling_active_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different users of each province and day: on that day, in 7 days and in 28 days."""
    return presence.rolling_active_users(located_shop_events(spark, base_dir, fields=("ip", "user_id", "ts_ms")))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {SHOP_EVENTS_CTE}, {RANGES_CTE}, {located_cte("events", "located")},
active AS (
  SELECT DISTINCT province, user_id, CAST(floor(ts_ms / 86400000) AS BIGINT) AS day
  FROM located WHERE province IS NOT NULL
),
days AS (SELECT DISTINCT province, day FROM active)
SELECT d.province, d.day * 86400000 AS day_start_ms,
       count(DISTINCT CASE WHEN a.day = d.day THEN user_id END) AS users_1d,
       count(DISTINCT CASE WHEN a.day > d.day - 7 THEN user_id END) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM days d JOIN active a ON a.province = d.province AND a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.province, d.day
"""


def product_bundle_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of products that many users bought, and how much each product goes with the others."""
    return bundles.bundle_rules(user_purchased_products(spark, base_dir))
