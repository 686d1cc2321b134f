"""Readers and column functions on small hand-made lines, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicklens.functions.clock import hour_of_day, utc_date
from clicklens.functions.ipv4 import ipv4_to_number
from clicklens.functions.urls import url_subject, url_teacher
from clicklens.sources.delimited import parse_delimited
from clicklens.sources.logs import (
    parse_access_log,
    parse_traffic_log,
    traffic_rejects,
    traffic_up_values,
)
from clicklens.sources.ranges import check_no_overlaps, ip_range_overlaps, parse_ip_range_lines
from clicklens.sources.shop import parse_shop_log, shop_log_rejects

LOG = "file string, line_no bigint, line string"


def logs(spark, lines, file="f.log"):
    return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)], LOG)


def test_shop_lines_valid_and_rejected(spark):
    lines = [
        "1.2.3.4\tA\t购买\t1000\t7",          # plain event
        "1.2.3.4\tB \t浏览\t2000\t8\r",        # trailing CR removed, trailing space kept
        "1.2.3.4\tC\t浏览\t3000\t9\textra",    # extra field ignored
        "1.2.3.4\tD\t浏览",                    # short
        "",                                    # empty line is short
        "1.2.3.4\tE\t浏览\tNaN\t1",            # bad time
        "1.2.3.4\tF\t浏览\t17650x\t1",         # bad time
        "-\t\t\t4000\t",                       # empty fields are kept as written
        "1.2.3.4\tG\t浏览\t4000\t1\r\r",       # only one CR removed
    ]
    df = logs(spark, lines).unionByName(logs(spark, lines[:1]))  # a redelivered copy
    events = {r.line_no: r for r in parse_shop_log(df).collect()}
    assert sorted(events) == [1, 2, 3, 8, 9]
    assert events[2].product == "B " and events[2].user_id == "8"
    assert events[8].ip == "-" and events[8].product == "" and events[8].user_id == ""
    assert events[9].user_id == "1\r"
    rejects = {r.line_no: r.reason for r in shop_log_rejects(df).collect()}
    assert rejects == {4: "short", 5: "short", 6: "bad_ts", 7: "bad_ts"}


@pytest.mark.parametrize(
    "ip,expected",
    [
        ("10.1.2.3", 167838211),
        ("010.1.2.3", 167838211),
        ("0.0.0.0", 0),
        ("255.255.255.255", 4294967295),
        ("1.0.1.0", 16777472),
        ("61.235.206.103", 1038863975),
        ("1.2.3", None),
        ("1.2.3.256", None),
        (" 1.2.3.4", None),
        ("a.b.c.d", None),
        ("1.2.3.4.5", None),
        ("1.2.3.0004", None),
        ("", None),
        ("-", None),
        (None, None),
    ],
)
def test_ipv4_to_number(spark, ip, expected):
    got = spark.createDataFrame([(ip,)], "ip string").select(ipv4_to_number("ip")).first()[0]
    assert got == expected


def test_hour_of_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(1796140800123,), (1531845481745,), (-1,)], "ts bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(
            hour_of_day("ts", "UTC"), hour_of_day("ts", "Asia/Shanghai"), utc_date("ts").cast("string")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in rows] == [
        ("16", "00", "2026-12-01"),
        ("16", "00", "2018-07-17"),
        ("23", "07", "1969-12-31"),
    ]


@pytest.mark.parametrize(
    "url,subject,teacher",
    [
        ("http://bigdata.learn.example/laoli", "bigdata", "laoli"),
        ("http://ai.learn.example/laomu?x=1", "ai", "laomu?x=1"),
        ("https://AI.learn.example/laomu#top", "AI", "laomu#top"),
        ("http://php.learn.example", "php", None),
        ("http://php.learn.example/", "php", None),
        ("http://learn.example/", "learn", None),
        ("http://java.learn.example/laozhao/intro", "java", "laozhao"),
        ("-", None, None),
        ("", None, None),
        ("GET /index.html", None, None),
    ],
)
def test_url_keys(spark, url, subject, teacher):
    row = spark.createDataFrame([(url,)], "u string").select(url_subject("u"), url_teacher("u")).first()
    assert tuple(row) == (subject, teacher)


def test_access_lines(spark):
    lines = ["t|1.2.3.4|GET", "t|", "-", "", "# comment", "t|unknown|x"]
    got = {r.line_no: r.ip for r in parse_access_log(logs(spark, lines)).collect()}
    assert got == {1: "1.2.3.4", 2: "", 6: "unknown"}


def test_traffic_lines_and_reasons(spark):
    def rec(up, down, n=11):
        fields = ["1796253754303", "10000000082", "mac", "ip", "host", "cat", "1", "1", up, down, "200"]
        return "\t".join(fields[:n])

    lines = [
        rec("280", "1871"),
        rec("3000000000", "3000000000"),  # above 2^31
        rec("-", "5"),
        rec("12a", "5"),
        rec("5", ""),
        rec("3.5", "NaN"),
        rec("1", "2", n=3),
    ]
    good = {r.line_no: (r.up_bytes, r.down_bytes) for r in parse_traffic_log(logs(spark, lines)).collect()}
    assert good == {1: (280, 1871), 2: (3000000000, 3000000000)}
    reasons = {r.line_no: r.reason for r in traffic_rejects(logs(spark, lines)).collect()}
    assert reasons == {3: "bad_up", 4: "bad_up", 5: "bad_down", 6: "bad_up", 7: "short"}
    values = sorted(
        (v.value for v in traffic_up_values(logs(spark, lines)).collect()), key=lambda x: (x is None, x)
    )
    assert values == [3.5, 5.0, 280.0, 3000000000.0, None, None]


def range_line(start, end, province):
    return f"a|b|{start}|{end}|亚洲|瀚国|{province}|city||net|1|Hanland|HL|1.0|2.0"


def test_range_lines(spark):
    lines = [
        range_line(16777472, 16778239, "福建"),
        range_line(16777472, 16778239, "福建"),  # repeated line
        range_line("n/a", 5, "x"),
        range_line("", 5, "x"),
        range_line("1.0e7", 5, "x"),
        range_line(9, 5, "x"),  # start above end
        range_line(1, 4294967296, "x"),  # above the IPv4 space
        range_line(100, 200, ""),  # no province
        "1|2|3",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted(tuple(r) for r in parse_ip_range_lines(df).collect())
    assert got == [(100, 200, None), (16777472, 16778239, "福建")]


def test_overlap_pairs_and_check(spark):
    rows = [(0, 99, "a"), (50, 150, "b"), (50, 150, None), (200, 300, "c"), (250, 250, "d"), (65530, 65600, "e"), (65536, 65536, "f")]
    ranges = spark.createDataFrame(rows, "start_num bigint, end_num bigint, province string")
    got = sorted((tuple(r) for r in ip_range_overlaps(ranges).collect()), key=str)
    assert got == sorted([
        (0, 99, "a", 50, 150, None),
        (0, 99, "a", 50, 150, "b"),
        (50, 150, None, 50, 150, "b"),
        (200, 300, "c", 250, 250, "d"),
        (65530, 65600, "e", 65536, 65536, "f"),
    ], key=str)
    with pytest.raises(ValueError, match="overlapping"):
        check_no_overlaps(ranges)
    clean = ranges.where(F.col("province").isin("a", "c"))
    assert check_no_overlaps(clean) is clean


def test_delimited_reader_modes(spark):
    lines = spark.createDataFrame([("a,1",), ("b,x",), ("c",)], "line string")
    fields = [("name", 0, "string"), ("n", 1, "digits")]
    assert [tuple(r) for r in parse_delimited(lines, ",", fields, on_error="drop").collect()] == [("a", 1)]
    assert len(parse_delimited(lines, ",", fields, on_error="null").collect()) == 3
    with pytest.raises(Exception, match="unreadable line"):
        parse_delimited(lines, ",", fields, on_error="error").collect()
