"""Keys of a teaching-site visit URL: subject and teacher."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_subject(url: Column | str) -> Column:
    """First label of the host: the third '/' piece up to its first '.'.

    Case is kept. NULL when the piece is missing or empty.
    """
    host = F.get(F.split(_col(url), "/", 4), F.lit(2))
    label = F.get(F.split(host, r"\.", 2), F.lit(0))
    return F.nullif(label, F.lit(""))


def url_teacher(url: Column | str) -> Column:
    """First path segment (the fourth '/' piece), query string or fragment kept."""
    # Five pieces at most: the fourth is exact, the rest of a long URL stays unsplit.
    return F.nullif(F.get(F.split(_col(url), "/", 5), F.lit(3)), F.lit(""))
