"""Buyer scores, allowances, provinces, active users, bundles and site searches on made-up rows."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from clicklens.operators.bundles import bundle_rules
from clicklens.operators.buyers import buyer_scores
from clicklens.operators.presence import fill_provinces, rolling_active_users
from clicklens.operators.site_search import search_report
from clicklens.sources.logs import parse_site_searches

DAY = 86_400_000


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_buyer_scores_compare_with_all_other_buyers(spark):
    buys = {"a": 1, "b": 1, "c": 2, "d": 3, "e": 9}
    rows = [(user, "购买", n * DAY * (-1) ** (user == "e")) for user, times in buys.items() for n in range(times)]
    rows += [("viewer", "浏览", 5), ("nameless", None, 5)]
    found = buyer_scores(spark.createDataFrame(rows, "user_id string, action string, ts_ms long"))
    assert [(r.user_id, r.buys, r.frequency) for r in sorted(found.collect())] == [
        ("a", 1, 1), ("b", 1, 1), ("c", 2, 3), ("d", 3, 4), ("e", 9, 5)
    ]
    assert {r.user_id: r.recency for r in found.collect()} == {"a": 1, "b": 1, "e": 1, "c": 4, "d": 5}
    assert buyer_scores(spark.createDataFrame([], "user_id string, action string, ts_ms long")).collect() == []


@pytest.mark.parametrize("span_ms", [1, 7, 1000])
def test_missing_provinces_come_from_the_last_event_before(spark, span_ms):
    pick = random.Random(5)
    rows = [
        (pick.choice("fg"), n, pick.choice(["u", "v", ""]), pick.randrange(-20, 60), pick.choice(["x", "y", None, None]))
        for n in range(300)
    ]
    want, last = [], {}
    for file, line, user, time, own in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        last[user] = own or last.get(user)
        want.append((file, line, user, time, last[user], own is None and last[user] is not None))
    located = spark.createDataFrame(rows, "file string, line_no long, user_id string, ts_ms long, province string")
    assert rows_of(fill_provinces(located, span_ms)) == sorted(want, key=repr)


def test_active_users_are_counted_once_in_each_window(spark):
    pick = random.Random(7)
    rows = [(pick.choice(["x", "y", None]), pick.choice("abcde"), pick.randrange(-5, 60) * DAY + 9) for _ in range(120)]
    active = {(p, u, t // DAY) for p, u, t in rows if p}
    want = [
        (p, day * DAY, *[len({u for q, u, d in active if q == p and day - n < d <= day}) for n in (1, 7, 28)])
        for p, day in {(p, d) for p, _, d in active}
    ]
    found = rolling_active_users(spark.createDataFrame(rows, "province string, user_id string, ts_ms long"))
    assert rows_of(found) == sorted(want, key=repr)


def test_bundles_equal_a_count_of_every_set(spark):
    pick = random.Random(9)
    bought = {f"u{n}": {p for p in "abcdé中" if pick.random() < 0.45} | {f"rare{n}"} for n in range(25)}
    users = {
        items: sum(set(items) <= own for own in bought.values())
        for size in range(1, 7) for items in itertools.combinations(sorted("abcdé中"), size)
    }
    want = []
    for items, n in users.items():
        for product in items if len(items) > 1 and n >= 3 else ():
            others = tuple(item for item in items if item != product)
            want.append((others, product, n, n / users[others], n / users[others] / (users[product,] / 25)))
    rows = [(user, product) for user, own in bought.items() for product in own]
    found = bundle_rules(spark.createDataFrame(rows, "user_id string, product string")).collect()
    assert sorted((tuple(r.others), r.product, r.users) for r in found) == sorted(w[:3] for w in want)
    shares = {(tuple(r.others), r.product): (r.confidence, r.lift) for r in found}
    assert all(shares[w[0], w[1]] == pytest.approx(w[3:]) for w in want)


def test_bundles_of_few_or_no_buyers(spark):
    schema = "user_id string, product string"
    assert bundle_rules(spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "a")], schema)).collect() == []
    assert bundle_rules(spark.createDataFrame([], schema)).collect() == []


def test_site_searches_and_what_they_find(spark):
    paths = [
        "/search?q=Tea%20POT&page=2", "/search?q=tea+tea#top", "/search?q=%E8%8C%B6", "/search?q=a%FFb%41%4",
        "/search?q=", "/find?q=tea", "/search?q=x_100%", "/search?q=%e4tea",
    ]
    lines = [("f", n, f"t|ip|GET|host|{path}|200|1|-|agent") for n, path in enumerate(paths)]
    lines += [("f", 0, lines[0][2]), ("f", 90, "t|ip|GET|host"), ("f", 91, "t|ip|GET|host|/search?q=tea")]
    logs = spark.createDataFrame(lines, "file string, line_no long, line string")
    docs = spark.createDataFrame(
        [({"a": "Teapot, tea", "b": None},), ({"a": "steam", "b": "x-TEA 茶叶"},), ({},), ({"tea": "ab 1000"},)],
        "fields map<string,string>",
    )
    assert rows_of(search_report(parse_site_searches(logs), docs)) == [
        ("100", 1, 1), ("4", 1, 0), ("a", 1, 1), ("ba", 1, 0), ("pot", 1, 0), ("tea", 4, 2), ("x", 1, 1), ("茶", 1, 1)
    ]
