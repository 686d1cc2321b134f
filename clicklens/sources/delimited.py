"""Generic reader of delimited text lines: split, pick fields by position, type.

There is no quoting and no header. A field spec is ``(name, index, kind)``
where kind is ``'string'`` (kept as written), ``'digits'`` (1 to 18 ASCII
digits to ``bigint``) or any Spark type name, read with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.text import (
    field,
    is_ascii_digits,
    n_fields,
    split_fields,
    strip_trailing_cr,
)

FieldSpec = tuple[str, int, str]


def _typed(raw: Column, kind: str) -> tuple[Column, Column]:
    """(value, valid) of one raw field."""
    if kind == "string":
        return raw, raw.isNotNull()
    if kind == "digits":
        ok = is_ascii_digits(raw, 18)
        return F.when(ok, raw.cast("bigint")), ok
    value = raw.try_cast(kind)
    return value, value.isNotNull()


def parse_delimited(
    lines: DataFrame,
    sep: str,
    fields: Sequence[FieldSpec],
    on_error: str = "error",
    line_col: str = "line",
    keep: Sequence[str] = (),
    strip_cr: bool = False,
) -> DataFrame:
    """Split ``line_col`` on ``sep`` and return the typed fields.

    ``on_error``: ``'error'`` fails the job on a short line or bad value,
    ``'drop'`` leaves such lines out and ``'null'`` keeps them with NULLs.
    Columns named in ``keep`` are passed through.
    """
    if on_error not in ("error", "drop", "null"):
        raise ValueError("on_error must be 'error', 'drop' or 'null'")
    line = F.col(line_col)
    if strip_cr:
        line = strip_trailing_cr(line)
    parts = split_fields(line, sep)
    need = max(i for _, i, _ in fields) + 1
    staged = lines.select(*keep, F.col(line_col).alias("_line"), parts.alias("_parts"))
    values, checks = [], [n_fields("_parts") >= need]
    for name, index, kind in fields:
        v, ok = _typed(field("_parts", index), kind)
        values.append(v.alias(name))
        checks.append(ok)
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    if on_error == "drop":
        staged = staged.where(valid)
    elif on_error == "error":
        # A filter that fails on the first bad line; a filter is never pruned.
        failure = F.raise_error(F.concat(F.lit("unreadable line: "), "_line"))
        staged = staged.where(F.when(valid, F.lit(True)).otherwise(failure.cast("boolean")))
    return staged.select(*keep, *values)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    fields: Sequence[FieldSpec],
    on_error: str = "error",
    strip_cr: bool = False,
) -> DataFrame:
    """Read delimited text files at ``path`` into typed columns."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_delimited(lines, sep, fields, on_error=on_error, strip_cr=strip_cr)


def read_ip_ranges_text(spark: SparkSession, path: str) -> DataFrame:
    """The IP range library from pipe-separated text files (see ``parse_ip_range_lines``)."""
    from clicklens.sources.ranges import parse_ip_range_lines

    return parse_ip_range_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def read_access_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Client addresses (field 1) of access-log text files; lines without it are skipped."""
    return read_delimited(spark, path, "|", [("ip", 1, "string")], on_error="drop")


def read_traffic_log_text(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """``subscriber, up_bytes, down_bytes`` of tab-separated usage text files."""
    fields = [("subscriber", 1, "string"), ("up_bytes", 8, "digits"), ("down_bytes", 9, "digits")]
    return read_delimited(spark, path, "\t", fields, on_error=on_error)


def read_url_log_text(spark: SparkSession, path: str) -> DataFrame:
    """``url, subject, teacher`` of URL visit text files, one URL per line."""
    from clicklens.functions.urls import url_subject, url_teacher

    lines = spark.read.text(path).withColumnRenamed("value", "url")
    return lines.select("url", url_subject("url").alias("subject"), url_teacher("url").alias("teacher"))
