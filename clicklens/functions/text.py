"""Column expressions for reading raw delimited log lines.

Every helper returns a JVM-side ``Column`` so that parsing stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove exactly one carriage return at the very end of a line."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator, keeping empty fields.

    An empty line gives one empty field, like a plain string split.
    """
    return F.split(_col(line), re.escape(sep), -1)


def field(parts: Column | str, index: int) -> Column:
    """Zero-based field of a split line, NULL when the line is too short."""
    return F.get(_col(parts), F.lit(index))


def n_fields(parts: Column | str) -> Column:
    return F.size(_col(parts))


def is_ascii_digits(value: Column | str, max_len: int = 18) -> Column:
    """True when the whole value is 1 to ``max_len`` ASCII digits.

    ``\\A`` and ``\\z`` anchor at the absolute ends, so a trailing newline
    does not pass as it would with ``$``. NULL input gives false.
    """
    pattern = r"\A[0-9]{1,%d}\z" % max_len
    return F.coalesce(_col(value).rlike(pattern), F.lit(False))


def digits_to_long(value: Column | str, max_len: int = 18) -> Column:
    """Number of a 1 to ``max_len`` digit text, NULL otherwise."""
    return F.when(is_ascii_digits(value, max_len), _col(value).cast("bigint"))


def null_if_empty(value: Column | str) -> Column:
    return F.nullif(_col(value), F.lit(""))
