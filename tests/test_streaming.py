"""Incremental jobs: restarts, small batches and redelivered lines change no result."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clicklens.operators import activity
from clicklens.functions.ipv4 import ipv4_to_number
from clicklens.operators.geo import geolocate
from clicklens.plans.jobs import lines_of_files, run_incremental_daily_stats
from clicklens.sources.ranges import parse_ip_range_lines
from clicklens.sources.shop import parse_shop_log
from clicklens.sources.tables import read_log, read_table
from clicklens.streaming import jobs as sj
from clicklens.streaming.runner import ResultTable
from tests.conftest import bag, duck_rows


def stage_files(spark, base_dir, folder, name="shop_log", n_files=6, copies=50):
    """Write the log as ``n_files`` arriving files in file order, then a
    file of redelivered copies of earlier lines. Returns the file paths."""
    rows = read_log(spark, base_dir, name).orderBy("file", "line_no").toPandas()
    files = sorted(rows["file"].unique())
    chunk = -(-len(files) // n_files)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(n_files):
        part = rows[rows["file"].isin(files[i * chunk:(i + 1) * chunk])]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path)
        paths.append(path)
    again = os.path.join(folder, f"part-{n_files:03d}.parquet")
    pq.write_table(pa.Table.from_pandas(rows.head(copies), preserve_index=False), again)
    paths.append(again)
    return paths


def arrive(paths, src, upto):
    """Make the first ``upto`` staged files visible in the source folder."""
    os.makedirs(src, exist_ok=True)
    for path in paths[:upto]:
        target = os.path.join(src, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def test_product_province_stream_restart(spark, small_dir, tmp_dir):
    paths = stage_files(spark, small_dir, os.path.join(tmp_dir, "staged"))
    src, ckpt, out = (os.path.join(tmp_dir, x) for x in ("src", "ckpt", "out"))
    ranges = read_table(spark, small_dir, "ip_ranges")
    arrive(paths, src, 3)
    sj.run_product_province_stream(spark, src, ranges, ckpt, out, max_files_per_trigger=2)
    arrive(paths, src, len(paths))
    sj.run_product_province_stream(spark, src, ranges, ckpt, out, max_files_per_trigger=1)
    # A rerun with nothing new changes nothing.
    sj.run_product_province_stream(spark, src, ranges, ckpt, out)

    events = parse_shop_log(read_log(spark, small_dir, "shop_log")).withColumn("ip_num", ipv4_to_number("ip"))
    want = activity.product_province_stats(geolocate(events, parse_ip_range_lines(ranges)))
    assert bag(sj.read_product_province(spark, out).collect()) == bag(want.collect())
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.select("file", "line_no").distinct().count() > 0


def test_hourly_windows_and_late_side_output(spark, small_dir, tmp_dir):
    paths = stage_files(spark, small_dir, os.path.join(tmp_dir, "staged"), n_files=4)
    src, ckpt, out = (os.path.join(tmp_dir, x) for x in ("src", "ckpt", "out"))
    arrive(paths, src, 2)
    sj.run_hourly_windows_stream(spark, src, ckpt, out, max_files_per_trigger=1)
    arrive(paths, src, len(paths))
    sj.run_hourly_windows_stream(spark, src, ckpt, out, max_files_per_trigger=2)

    staged = sj.window_rows(parse_shop_log(read_log(spark, small_dir, "shop_log")))
    on_time = staged.where("on_time").withColumn("window_start", sj.ms_to_timestamp("_start_ms"))
    want = activity.action_counts(on_time, ["product", "window_start"])
    assert bag(sj.read_hourly_windows(spark, out).collect()) == bag(want.collect())
    late = sj.read_late_events(spark, out)
    assert late.count() == staged.where("not on_time").count() > 0
    # Closed windows are emitted once, with their final counts.
    final = bag(sj.read_hourly_windows(spark, out).collect())
    emitted = sj.read_emitted_windows(spark, out).collect()
    assert len(emitted) > 0 and not (bag(emitted) - final)
    assert len({(r.product, r.window_start) for r in emitted}) == len(emitted)
    last = staged.agg(F.max("_arrival_ms")).first()[0]
    closed = want.where(F.unix_millis("window_start") + sj.CLOSE_MS <= last)
    assert bag(emitted) == bag(closed.collect())


def test_traffic_and_teacher_streams_ignore_redelivery(spark, small_dir, tmp_dir):
    for name, run, read in (
        ("traffic_log", sj.run_traffic_stream, sj.read_traffic_totals),
        ("url_log", sj.run_teacher_stream, sj.read_teacher_counts),
    ):
        paths = stage_files(spark, small_dir, os.path.join(tmp_dir, name, "staged"), name=name, n_files=3)
        src, ckpt, out = (os.path.join(tmp_dir, name, x) for x in ("src", "ckpt", "out"))
        arrive(paths, src, 1)
        run(spark, src, ckpt, out, max_files_per_trigger=1)
        arrive(paths, src, len(paths))
        run(spark, src, ckpt, out, max_files_per_trigger=1)
        once_dir = os.path.join(tmp_dir, name, "once")
        arrive(paths[:-1], once_dir, len(paths) - 1)
        run(spark, once_dir, os.path.join(tmp_dir, name, "ckpt1"), os.path.join(tmp_dir, name, "out1"))
        assert bag(read(spark, out).collect()) == bag(read(spark, os.path.join(tmp_dir, name, "out1")).collect())


def test_incremental_daily_stats_runs(spark, small_dir, tmp_dir):
    logs = read_log(spark, small_dir, "shop_log")
    files = sorted(r.file for r in logs.select("file").distinct().collect())
    state = os.path.join(tmp_dir, "state")
    first = logs.where(logs.file.isin(files[: len(files) // 2]))
    run_incremental_daily_stats(spark, first, state)
    run_incremental_daily_stats(spark, logs, state)
    final = run_incremental_daily_stats(spark, logs, state)  # nothing new: unchanged
    want = activity.daily_product_stats(parse_shop_log(logs)).select("event_date", "product", "buys", "views")
    assert bag(final.collect()) == bag(want.collect())


def test_unfinished_attempts_are_not_read(spark, tmp_dir):
    from clicklens.streaming.runner import read_output, write_batch_output

    write_batch_output(spark.range(3), tmp_dir, "changes", 0)
    # What a batch leaves behind when it is stopped: data without the success marker.
    partial = os.path.join(tmp_dir, "changes", "batch=0", "attempt=a")
    spark.range(1).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert read_output(spark, tmp_dir, "changes", "id long").count() == 3


def test_lines_of_files_filters_the_scan(spark, tmp_dir):
    # Rows made up for the test: one file per day and a line without a file name.
    rows = [(f"shop/dt=2026-12-0{day}/a.log", 1) for day in range(1, 6)] + [(None, 1)]
    path = f"{tmp_dir}/lines"
    spark.createDataFrame(rows, "file string, line_no long").write.parquet(path)
    lines = spark.read.parquet(path)

    def found(*names):
        wanted = spark.createDataFrame([(name,) for name in names], "file string")
        return lines_of_files(lines, wanted)

    new = found(rows[3][0], rows[4][0])
    assert {r.file for r in new.collect()} == {rows[3][0], rows[4][0]}
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThanOrEqual(file,{rows[3][0]})" in plan
    assert [r.file for r in found(None).collect()] == [None]
    assert found().isEmpty()


def test_results_are_one_row_per_key_after_every_batch(spark, small_dir, tmp_dir):
    """All five result tables, over files out of order, with a stop between batches."""
    sources, paths = {}, {}
    for name in ("shop_log", "access_log", "traffic_log", "url_log"):
        paths[name] = stage_files(spark, small_dir, os.path.join(tmp_dir, name, "staged"), name=name, n_files=4)[::-1]
        sources[name] = os.path.join(tmp_dir, name, "src")
        arrive(paths[name], sources[name], 2)
    ranges, root = read_table(spark, small_dir, "ip_ranges"), os.path.join(tmp_dir, "results")
    sj.run_result_streams(spark, sources, ranges, root, max_files_per_trigger=1)
    for name in sources:
        arrive(paths[name], sources[name], 5)
    sj.run_result_streams(spark, sources, ranges, root, max_files_per_trigger=1)
    assert bag(sj.summarize_results(spark, root).collect()) == bag(duck_rows(small_dir, sj.STREAM_RESULTS_SQL))
    for name, keys in (("product_hours", ["product", "hour"]), ("teacher_counts", ["subject", "teacher"])):
        rows = sj.RESULT_READERS[name][0](spark, f"{root}/{name}/out")
        assert rows.groupBy(*keys).count().where("count > 1").isEmpty()


def test_a_replayed_batch_counts_once(spark, tmp_dir):
    result = ResultTable(tmp_dir, ["key"], ["hits"], "key string, hits bigint", keep=2)
    delta = spark.createDataFrame([("a", 1), (None, 2)], "key string, hits bigint")
    for batch_id in (0, 1, 1, 2, 3):
        result.add(delta, batch_id)
        assert bag(result.read(spark).collect()) == bag([("a", batch_id + 1), (None, 2 * batch_id + 2)])
    assert len(os.listdir(os.path.join(tmp_dir, "result"))) == 2


def test_late_files_change_closed_windows_and_odd_times_are_set_aside(spark, tmp_dir):
    # Events made up for the test: the second file arrived before the first but is read after it.
    hour = 3_600_000
    start = 1_796_083_200_000  # 2026-12-01 00:00 UTC

    def arrive_file(number, arrival, events):
        lines = [f"10.0.0.1\tlamp\t浏览\t{ts}\tu" for ts in events]
        rows = [(f"shop/dt=2026-12-01/hr={arrival:02}/n{number}.log", n, line) for n, line in enumerate(lines)]
        table = pa.table(dict(zip(("file", "line_no", "line"), map(list, zip(*rows)))))
        os.makedirs(os.path.join(tmp_dir, "src"), exist_ok=True)
        pq.write_table(table, os.path.join(tmp_dir, "src", f"{number}.parquet"))
        sj.run_hourly_windows_stream(spark, *(os.path.join(tmp_dir, x) for x in ("src", "ckpt", "out")))

    out = os.path.join(tmp_dir, "out")
    windows = lambda rows: {(r.window_start.timestamp() * 1000 - start) / hour: r.views for r in rows.collect()}
    arrive_file(1, 5, [start, start + 4 * hour, 10**17])
    assert windows(sj.read_hourly_windows(spark, out)) == {4: 1} and not windows(sj.read_emitted_windows(spark, out))
    arrive_file(2, 2, [start, start + 1, start + 2 * hour])
    arrive_file(3, 7, [start, start + 6 * hour])
    arrive_file(4, 1, [start])
    assert windows(sj.read_emitted_windows(spark, out)) == {0: 3, 2: 1, 4: 1}
    assert windows(sj.read_hourly_windows(spark, out)) == {0: 3, 2: 1, 4: 1, 6: 1}
    late = sj.read_late_events(spark, out)
    assert [(r.ip, r.ts_ms, r.window_start.timestamp() * 1000) for r in late.where("file like '%n3%'").collect()] == [
        ("10.0.0.1", start, start)
    ]
    assert late.count() == 2
    assert [(r.ts_ms, r.reason) for r in sj.read_unplaced_events(spark, out).collect()] == [(10**17, "no_timestamp")]
