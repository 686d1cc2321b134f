"""Visits, purchase paths, linked accounts, retention and trained recommendations on made-up events."""

from __future__ import annotations

import collections
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from clicklens.operators import accounts, buyers, personal, visits
from clicklens.operators.components import connected_components
from clicklens.plans.customers import run_recommendation_backtest

BUY, VIEW = "购买", "浏览"
EVENTS = "file string, line_no bigint, user_id string, product string, action string, ts_ms bigint"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def made_up():
    """Few users, products and moments, so that ties, repeats and long visits are common."""
    pick = random.Random(11)
    moments = [day * 86_400_000 + step * 600_000 for day in (-1, 0, 1, 30) for step in range(12)]
    return [
        (pick.choice("ab"), n, pick.choice(["u1", "u2", "", "ü"]), pick.choice("xyz"),
         pick.choice([BUY, VIEW, "", None]), pick.choice(moments))
        for n in range(400)
    ]


def test_a_pause_of_exactly_the_limit_continues_a_visit(spark):
    moments = [0, 1_800_000, 3_600_001, 3_600_001]
    events = spark.createDataFrame([("f", n, "u", "p", VIEW, t) for n, t in enumerate(moments)], EVENTS)
    assert rows_of(visits.sessions(events)) == [("u", 0, 1_800_000, 0, 2, 1), ("u", 3_600_001, 3_600_001, 0, 2, 1)]


def test_sessions_equal_a_walk_in_order(spark, made_up):
    want = []
    by_user = sorted(made_up, key=lambda r: (r[2], r[5]))
    for user, events in itertools.groupby(by_user, key=lambda r: r[2]):
        visit = []
        for event in [*events, None]:
            if visit and (event is None or event[5] - visit[-1][5] > 1_500_000):
                buys = sum(e[4] == BUY for e in visit)
                want.append((user, visit[0][5], visit[-1][5], buys, len(visit) - buys, len({e[3] for e in visit})))
                visit = []
            visit.append(event)
    found = visits.sessions(spark.createDataFrame(made_up, EVENTS), idle_ms=1_500_000)
    assert rows_of(found) == sorted(want, key=repr)


@pytest.mark.parametrize("span_ms", [600_000, 86_400_000])
def test_purchase_paths_equal_a_walk_in_order(spark, made_up, span_ms):
    want, views = [], collections.defaultdict(list)
    for event in sorted(made_up, key=lambda r: (r[5], r[4] == BUY, r[0], r[1])):
        file, line, user, product, action, moment = event
        if action == BUY:
            seen = views.pop((user, product), [])
            want.append((file, line, user, product, moment, len(seen), min(seen, default=None)))
        else:
            views[user, product].append(moment)
    found = visits.purchase_paths(spark.createDataFrame(made_up, EVENTS), span_ms)
    assert rows_of(found) == sorted(want, key=repr)


def test_retention_laws(spark, made_up):
    events = spark.createDataFrame(made_up, EVENTS)
    rows = buyers.weekly_retention(events).collect()
    first = [r for r in rows if r.weeks_after == 0]
    assert all(r.buyers == r.cohort_size for r in first)
    assert sum(r.cohort_size for r in first) == events.where(F.col("action") == BUY).select("user_id").distinct().count()
    start = spark.range(1).select(buyers.week_start_ms(F.lit(1796140800123))).first()[0]
    assert start == 1795996800000


def groups(links):
    """Each node's smallest linked node, by relabelling until nothing changes."""
    own = {node: node for link in links for node in link}
    while True:
        before = dict(own)
        for a, b in links:
            own[a] = own[b] = min(own[a], own[b])
        if own == before:
            return own


@pytest.mark.parametrize("heavy", [3, 5_000_000])
def test_linked_accounts(spark, heavy):
    # A chain, an address that a third of the users share, lone users and malformed addresses.
    used = [(f"c{n}", address) for n in range(20) for address in (n, n + 1)]
    used += [(f"h{n:02}", 1000) for n in range(20)] + [("é", 1000), ("Z", 1000)]
    used += [("lone", 2000), ("lone", 2000), ("none", None), ("nowhere", None), ("", 3000), ("other", 3000)]
    first = {}
    for user, address in used:
        if address is not None:
            first.setdefault(address, user)
    links = [(user, first.get(address, user)) for user, address in used]
    own = groups(links)
    size = collections.Counter(own.values())
    found = accounts.linked_accounts(spark.createDataFrame(used, "user_id string, ip_num bigint"), heavy)
    assert rows_of(found) == sorted(((u, g, size[g]) for u, g in own.items()), key=repr)


@pytest.mark.parametrize("heavy", [2, 5_000_000])
def test_components_of_random_links(spark, heavy):
    pick = random.Random(5)
    links = [(pick.randrange(150), pick.randrange(150)) for _ in range(90)] + [(0, n) for n in range(150, 190)]
    own = groups([link for link in links if link[0] != link[1]])
    found = connected_components(spark.createDataFrame(links, "a int, b int"), heavy)
    assert rows_of(found) == sorted(own.items(), key=repr)


def test_top_products_are_new_and_come_from_the_stored_model(spark, tmp_dir):
    pick = random.Random(2)
    products = [f"p{n}" for n in range(14)]
    events = [(f"u{n}", product, BUY) for n in range(40) for product in pick.sample(products[n % 2 :: 2], 4)]
    events += [("all", product, BUY) for product in products] + [("all but one", product, BUY) for product in products[1:]]
    events += [("viewer", "p1", VIEW), ("u1", "never bought", VIEW)]
    path = os.path.join(tmp_dir, "model")
    personal.train(spark.createDataFrame(events, "user_id string, product string, action string"), path, penalty=0.1)
    rows = personal.top_products(spark, path, k=3).collect()
    assert rows_of(personal.top_products(spark, path, k=3)) == sorted(map(tuple, rows), key=repr)
    bought = {(user, product) for user, product, _ in events}
    found = collections.defaultdict(dict)
    for row in rows:
        assert (row.user_id, row.product) not in bought and row.product in products
        found[row.user_id][row["rank"]] = row.product
    assert set(found) == {f"u{n}" for n in range(40)} | {"all but one"}
    assert found.pop("all but one") == {1: "p0"}
    assert all(sorted(own) == [1, 2, 3] and len(set(own.values())) == 3 for own in found.values())
    # Buyers of even products are shown even ones first, and the others odd ones.
    fitting = [int(own[1][1:]) % 2 == int(user[1:]) % 2 for user, own in found.items()]
    assert sum(fitting) >= 0.9 * len(fitting)


def test_training_without_purchases_gives_no_lists(spark, tmp_dir):
    path = os.path.join(tmp_dir, "model")
    personal.train(spark.createDataFrame([("u", "p", VIEW)], "user_id string, product string, action string"), path)
    assert personal.top_products(spark, path).count() == 0


def test_later_events_change_no_recommendation(spark, made_up, tmp_dir):
    events = spark.createDataFrame(made_up, EVENTS).where("action is not null")
    cutoff = 3_000_000
    rows = run_recommendation_backtest(events, cutoff, os.path.join(tmp_dir, "run"))
    past = personal.backtest(events.where(F.col("ts_ms") < cutoff), cutoff)
    assert rows_of(past.select("user_id", "product")) == rows_of(rows.select("user_id", "product"))
    assert past.where("later_buys > 0 or bought").count() == 0
    active = rows.where("later_buys > 0").collect()
    report = spark.read.json(os.path.join(tmp_dir, "run", "hit_rate")).first()
    assert report.users_with_later_buys == len(active)
    if active:
        assert report.hit_rate == pytest.approx(sum(r.bought for r in active) / len(active))
