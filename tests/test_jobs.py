"""Jobs and approximate queries, checked by round trips and exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clicklens.operators import activity
from clicklens.operators.synth import synthesize_events
from clicklens.plans import jobs
from clicklens.plans import requests as req_q
from clicklens.plans import shop as shop_q
from clicklens.plans.common import located_requests, shop_events
from clicklens.sinks import versioned
from clicklens.sinks.files import write_ranked_text
from clicklens.sources.logs import parse_access_log
from clicklens.sources.tables import read_log


def test_approx_distinct_users_within_error(spark, odd_dir):
    est = dict(shop_q.approx_distinct_users_by_product(spark, odd_dir).collect())
    events = shop_events(spark, odd_dir, ("product", "user_id"))
    exact = dict(events.groupBy("product").agg(F.countDistinct("user_id")).collect())
    assert set(est) == set(exact)
    for product, n in exact.items():
        assert abs(est[product] - n) <= max(2, 0.05 * n)


def test_approx_distinct_ips_within_error(spark, odd_dir):
    est = dict(req_q.approx_distinct_ips_by_province(spark, odd_dir).collect())
    located = located_requests(spark, odd_dir).where("province IS NOT NULL")
    exact = dict(located.groupBy("province").agg(F.countDistinct("ip_num")).collect())
    assert set(est) == set(exact)
    for province, n in exact.items():
        assert abs(est[province] - n) <= max(2, 0.05 * n)


PRODUCTS = ("pen", "ink", "纸")  # made up for the test


def test_ranked_text_lines_order_and_existing_target(spark, tmp_dir):
    ranked = spark.createDataFrame(
        [("茶壶", "云南", 8, 21, 1), ("茶壶", "海南", 2, 9, 2), ("P 1", "x", 0, 2, 1)],
        "product string, province string, buys bigint, views bigint, rank int",
    )
    out = os.path.join(tmp_dir, "report")
    write_ranked_text(ranked, out, "product", "province")
    lines = spark.read.text(os.path.join(out, "product=茶壶")).collect()
    assert [r.value for r in lines] == ["(茶壶,(云南,8,21))", "(茶壶,(海南,2,9))"]
    with pytest.raises(Exception):
        write_ranked_text(ranked, out, "product", "province")


def test_snapshot_upsert_rerun_changes_nothing(spark, small_dir, tmp_dir):
    root = os.path.join(tmp_dir, "history")
    stored = spark.read.parquet(os.path.join(small_dir, "province_counts.parquet")).select(
        "chengshi", F.col("shuliang").cast("bigint").alias("shuliang"), "time"
    )
    versioned.commit_version(spark, root, {"table": stored})
    day = jobs.province_requests_job(spark, small_dir)
    once = jobs.run_province_snapshot_upsert(spark, root, day, jobs.SNAPSHOT_DATE).collect()
    twice = jobs.run_province_snapshot_upsert(spark, root, day, jobs.SNAPSHOT_DATE).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))
    assert len({(r.chengshi, r.time) for r in once}) == len(once)


def test_clean_events_rerun_replaces_dates(spark, small_dir, tmp_dir):
    logs = read_log(spark, small_dir, "shop_log")
    ranges = spark.read.parquet(os.path.join(small_dir, "ip_ranges.parquet"))
    table = os.path.join(tmp_dir, "events")
    jobs.run_clean_events(logs, ranges, table, os.path.join(tmp_dir, "rejects1"))
    jobs.run_clean_events(logs, ranges, table, os.path.join(tmp_dir, "rejects2"))
    stored = spark.read.parquet(table)
    assert stored.count() == shop_events(spark, small_dir).count()
    assert stored.select("file", "line_no").distinct().count() == stored.count()


def test_synthetic_events_deterministic_with_right_domains(spark, odd_dir):
    requests = parse_access_log(read_log(spark, odd_dir, "access_log"))
    a = synthesize_events(requests, seed=7, now_ms=1_800_000_000_000, products=PRODUCTS)
    b = synthesize_events(requests.repartition(5), seed=7, now_ms=1_800_000_000_000, products=PRODUCTS)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    assert {r.product for r in rows} <= set(PRODUCTS)
    assert {r.action for r in rows} <= {activity.BUY_LABEL, activity.VIEW_LABEL}
    assert {int(r.user_id) for r in rows} <= set(range(1, 101))
    assert all(1_800_000_000_000 - 32_400_000 - 86_399_000 <= r.ts_ms <= 1_800_000_000_000 - 32_400_000 for r in rows)


def test_synthetic_purchase_share(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    requests = parse_access_log(read_log(spark, base, "access_log"))
    events = synthesize_events(requests, seed=11, now_ms=1_800_000_000_000, products=PRODUCTS)
    n, buys = events.agg(F.count(F.lit(1)), F.count_if(F.col("action") == activity.BUY_LABEL)).first()
    assert n >= 10_000 and abs(buys / n - 1 / 6) <= 0.01


def test_synthetic_events_text_round_trip(spark, small_dir, tmp_dir):
    from clicklens.sources.shop import read_shop_events_text

    out = os.path.join(tmp_dir, "events")
    events = jobs.run_synthesize_events(read_log(spark, small_dir, "access_log"), out, 3, 1_800_000_000_000)
    back = read_shop_events_text(spark, out, on_error="error")
    cols = ["ip", "product", "action", "ts_ms", "user_id"]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, events.select(*cols).collect()))


def test_text_readers(spark, tmp_dir):
    from clicklens.sources.delimited import (
        read_access_log_text,
        read_ip_ranges_text,
        read_traffic_log_text,
        read_url_log_text,
    )

    def write(name, lines):
        path = os.path.join(tmp_dir, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        return path

    ranges = write("ranges.txt", ["9.8.0.0|9.8.1.255|151519232|151519743|Here|Land|东岚|Town||net|1|Land|LD|1.5|2.5", "bad"])
    assert [tuple(r) for r in read_ip_ranges_text(spark, ranges).collect()] == [(151519232, 151519743, "东岚")]
    access = write("access.txt", ["t|1.2.3.4|GET", "-", "t|5.6.7.8"])
    assert sorted(r.ip for r in read_access_log_text(spark, access).collect()) == ["1.2.3.4", "5.6.7.8"]
    traffic = write("traffic.txt", ["\t".join(["0", "s1", "m", "i", "h", "c", "1", "1", "10", "20", "200"]), "short\tline"])
    assert [tuple(r) for r in read_traffic_log_text(spark, traffic).collect()] == [("s1", 10, 20)]
    urls = write("urls.txt", ["http://ai.learn.example/laomu", "-"])
    assert sorted((r.subject, r.teacher) for r in read_url_log_text(spark, urls).collect() if r.subject) == [("ai", "laomu")]


def test_warehouse_preview_rows_come_from_the_table(spark, odd_dir):
    preview = jobs.warehouse_preview_job(spark, odd_dir)
    assert preview.columns == ["chengshi", "shuliang", "time"]
    table = spark.read.parquet(os.path.join(odd_dir, "province_counts.parquet"))
    rows = preview.collect()
    assert len(rows) == min(20, table.count())
    stored = {tuple(r) for r in table.collect()}
    assert all(tuple(r) in stored for r in rows)


def test_teacher_counts_laid_out_one_folder_per_subject(spark, small_dir):
    from clicklens.sources.logs import parse_url_log

    counts = jobs.teacher_counts_by_subject_job(spark, small_dir)
    subjects = {r.subject for r in counts.select("subject").distinct().collect()}
    first_file = counts.inputFiles()[0].split(":", 1)[1]
    root = first_file.rsplit("/subject=", 1)[0]
    folders = {name.split("=", 1)[1] for name in os.listdir(root) if name.startswith("subject=")}
    assert folders == subjects
    visits = parse_url_log(read_log(spark, small_dir, "url_log"))
    keyed = visits.where("subject IS NOT NULL AND teacher IS NOT NULL").count()
    assert counts.agg(F.sum("hits")).first()[0] == keyed


def test_clean_events_can_be_run_again(spark, small_dir, tmp_dir):
    from clicklens.sources.tables import read_table

    target = [os.path.join(tmp_dir, name) for name in ("events", "rejects")]
    counts = []
    for _ in range(2):
        jobs.run_clean_events(read_log(spark, small_dir, "shop_log"), read_table(spark, small_dir, "ip_ranges"), *target)
        counts.append(spark.read.parquet(target[0]).count())
    assert counts[0] == counts[1] > 0
