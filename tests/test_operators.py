"""Operators on small hand-made tables: range join, counts, ranks, recommender."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clicklens.operators import activity, ranking
from clicklens.operators.aggregates import append_suffix, register_suffix_function, sum_or_zero
from clicklens.operators.baskets import changed_arrays
from clicklens.operators.geo import geolocate, has_overlaps
from clicklens.operators.history import dedup_history, merge_day

RANGES = "start_num bigint, end_num bigint, province string"


def locate(spark, ips, ranges, **kw):
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "id int, ip_num bigint")
    rng = spark.createDataFrame(ranges, RANGES)
    out = geolocate(df, rng, with_hit=True, **kw).collect()
    return {r.id: (r.province, r.range_hit) for r in out}


def test_geolocate_bounds_gaps_and_buckets(spark):
    ranges = [(100, 200, "a"), (300, 400, None), (65000, 70000, "wide"), (4294967000, 4294967295, "top")]
    ips = [99, 100, 200, 201, 300, 350, 401, 65535, 65536, 69999, None, 4294967295, 0]
    got = locate(spark, ips, ranges)
    assert [got[i] for i in range(len(ips))] == [
        (None, False), ("a", True), ("a", True), (None, False), (None, True), (None, True),
        (None, False), ("wide", True), ("wide", True), ("wide", True), (None, False),
        ("top", True), (None, False),
    ]


def test_geolocate_overlaps_pick_largest_start(spark):
    ranges = [(0, 1000, "outer"), (100, 200, "inner"), (150, 400, "cross"), (150, 300, "short"), (150, 300, "p2")]
    rng = spark.createDataFrame(ranges, RANGES)
    assert has_overlaps(rng)
    ips = [50, 100, 149, 150, 250, 301, 400, 401, 1000, 1001]
    got = locate(spark, ips, ranges)
    assert [got[i][0] for i in range(len(ips))] == [
        "outer", "inner", "inner", "p2", "p2", "cross", "cross", "outer", "outer", None,
    ]


def test_geolocate_equals_plain_between_join(spark):
    rnd = random.Random(7)
    starts = sorted(rnd.sample(range(0, 2**32 - 200_000, 50_000), 300))
    ranges = [(s, s + rnd.randint(0, 140_000), f"p{i % 17}") for i, s in enumerate(starts)]
    ranges = [r for r in ranges if rnd.random() < 0.9]
    ips = [rnd.randrange(0, 2**32) for _ in range(3000)] + [s for s, _, _ in ranges[:50]]
    got = locate(spark, ips, ranges)
    for i, ip in enumerate(ips):
        hits = [p for s, e, p in ranges if s <= ip <= e]
        best = max([(s, -e, p) for s, e, p in ranges if s <= ip <= e], default=None)
        assert got[i] == ((best[2] if best else None), bool(hits))


def test_geolocate_shuffle_path_equals_broadcast(spark):
    ranges = [(100, 200, "a"), (65000, 70000, "b")]
    ips = [150, 65535, 65536, None, 5, None]
    assert locate(spark, ips, ranges, broadcast_limit_bytes=0) == locate(spark, ips, ranges)


def test_geolocate_plan_has_no_nested_loop(spark):
    df = spark.createDataFrame([(1, 5)], "id int, ip_num bigint")
    rng = spark.createDataFrame([(0, 10, "a")], RANGES)
    plan = geolocate(df, rng)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "BroadcastHashJoin" in plan


EVENTS = "user_id string, product string, action string"


def stats_of(spark, rows):
    return activity.user_product_stats(spark.createDataFrame(rows, EVENTS))


def expand(profile):
    """Events for (user, product, buys, views) tuples."""
    out = []
    for user, product, buys, views in profile:
        out += [(user, product, activity.BUY_LABEL)] * buys + [(user, product, activity.VIEW_LABEL)] * views
    return out


def test_action_counts_unknown_and_null_actions(spark):
    rows = [("u", "p", "购买"), ("u", "p", "购买 "), ("u", "p", "BUY"), ("u", "p", None), ("u", "p", ""), ("u", "p\x01q", "购买")]
    got = {(r.product): (r.buys, r.views) for r in stats_of(spark, rows).collect()}
    assert got == {"p": (1, 4), "p\x01q": (1, 0)}


RECOMMENDER_PROFILE = [
    ("u1", "A", 2, 0), ("u1", "B", 0, 3),
    ("u2", "A", 1, 0), ("u2", "B", 3, 1), ("u2", "C", 1, 5),
    ("u3", "C", 0, 2),
    ("u4", "D", 0, 1),
    ("u5", "A", 1, 1), ("u5", "C", 1, 1),
]


def brute_force(profile):
    """Literal recommender over Python dicts: peers, candidates, pick."""
    stats = {(u, p): (b, v) for u, p, b, v in profile}
    users = sorted({u for u, _, _, _ in profile})
    fav = {u: min((p for (uu, p) in stats if uu == u), key=lambda p: (-stats[u, p][0], -stats[u, p][1], p)) for u in users}
    cands, picks = set(), {}
    for u in users:
        peers = [w for w in users if w != u and stats.get((w, fav[u]), (0, 0))[0] > 0]
        scores = {}
        for w in peers:
            for (ww, p), (b, v) in stats.items():
                if ww == w and b > 0 and stats.get((u, p), (0, 0))[0] == 0:
                    scores[p] = max(scores.get(p, (-1, -1)), (b, v))
        cands |= {(u, p) for p in scores}
        if scores:
            picks[u] = min(scores, key=lambda p: (-scores[p][0], -scores[p][1], p))
    return fav, cands, picks


def test_rank_ties_break_by_name(spark):
    stats = spark.createDataFrame(
        [("p", "b", 2, 2), ("p", "a", 2, 2), ("p", "c", 2, 3), ("p", "d", 0, 9)],
        "product string, province string, buys bigint, views bigint",
    )
    got = [(r.province, r.rank) for r in ranking.rank_provinces_by_product(stats).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3), ("d", 4)]
    assert len(ranking.rank_provinces_by_product(stats, k=3).collect()) == 3


def test_suffix_and_sum_or_zero(spark):
    df = spark.createDataFrame([("a", 1.5), (None, None), ("a", -1.5), ("b", None)], "k string, v double")
    assert [r.k_tagged for r in append_suffix(df, "k").collect()] == ["a哈哈哈", "null哈哈哈", "a哈哈哈", "b哈哈哈"]
    assert dict(sum_or_zero(df, ["k"], "v").collect()) == {"a": 0.0, None: 0.0, "b": 0.0}
    register_suffix_function(spark)
    assert spark.sql("SELECT append_suffix(NULL) s").first().s == "null哈哈哈"


def test_changed_baskets(spark):
    rows = [
        (1, "before", [1, 2, 3]), (1, "after", [3, 2, 1]),
        (2, "before", [4, 5, 6]), (2, "after", [4, 5, 6]),
        (3, "before", [1, 2, 3]), (3, "after", [9, 7, 8]),
        (4, "before", None), (4, "after", None),
        (5, "before", None), (5, "after", []),
        (6, "before", [1, None]), (6, "after", [None, 1, 1]),
        (7, "before", [1, None]), (7, "after", [1, None]),
        (8, "before", [1]),
        (3, "after", [9, 7, 8]),
    ]
    snaps = spark.createDataFrame(rows, "basket_id bigint, taken string, item_ids array<bigint>")
    ordered = sorted(r.basket_id for r in changed_arrays(snaps).collect())
    as_sets = sorted(r.basket_id for r in changed_arrays(snaps, as_set=True).collect())
    assert ordered == [1, 3, 5, 6]
    assert as_sets == [3, 5]


def test_history_dedup_and_merge_idempotent(spark):
    history = spark.createDataFrame(
        [("a", 5, "2026-11-01"), ("a", 7, "2026-11-01"), ("a", 7, "2026-11-01"), ("b", 1, "2026-12-29"), ("c", 2, "2026-12-29")],
        "chengshi string, shuliang int, time string",
    ).withColumn("time", F.to_date("time"))
    day = spark.createDataFrame([("b", 10), ("d", 4)], "chengshi string, shuliang bigint")
    once = merge_day(history, day, "2026-12-29")
    twice = merge_day(once, day, "2026-12-29")
    want = {("a", "2026-11-01", 7), ("b", "2026-12-29", 10), ("c", "2026-12-29", 2), ("d", "2026-12-29", 4)}
    for table in (once, twice):
        assert {(r.chengshi, str(r.time), r.shuliang) for r in table.collect()} == want
    assert dedup_history(history).count() == 3


def test_geolocate_shuffle_path_on_dirty_tables(spark, odd_dir):
    """Beyond the broadcast limit both sides shuffle on the bucket; same rows."""
    from clicklens.functions.ipv4 import ipv4_to_number
    from clicklens.plans.common import range_library, shop_events

    events = shop_events(spark, odd_dir, ("ip",)).withColumn("ip_num", ipv4_to_number("ip"))
    ranges = range_library(spark, odd_dir)
    shuffled = geolocate(events, ranges, broadcast_limit_bytes=0, with_hit=True)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    broadcast = geolocate(events, ranges, with_hit=True)
    key = str
    assert sorted(map(tuple, shuffled.collect()), key=key) == sorted(map(tuple, broadcast.collect()), key=key)


def test_hours_of_times_beyond_the_calendar(spark):
    from clicklens.functions.clock import hour_of_day

    times = [1796140800123, 253_402_300_800_000, 999_999_999_999_999_999]
    rows = spark.createDataFrame([(t,) for t in times], "t long")
    got = rows.select(hour_of_day("t"), hour_of_day("t", "Asia/Shanghai")).collect()
    want = [f"{t // 3_600_000 % 24:02d}" for t in times]
    later = [f"{(t // 3_600_000 + 8) % 24:02d}" for t in times]
    assert [tuple(r) for r in got] == list(zip(want, later))


def test_equal_ranges_with_and_without_a_province(spark):
    from clicklens.operators.geo import lookup_table

    ranges = spark.createDataFrame(
        [(10, 20, "b"), (10, 20, None), (10, 20, "a")], "start_num long, end_num long, province string"
    )
    assert lookup_table(ranges).count() == 1
