"""Readers of the access, traffic and URL visit logs.

Each reader takes the raw log (``file, line_no, line``) and returns one row
per distinct ``(file, line_no)``, so a line delivered twice is read once.
Readers with a validity rule also give the rejected lines with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import digits_to_long, field
from clicklens.functions.urls import url_subject, url_teacher


# Access log: time|ip|method|host|path|status|bytes|referrer|agent


def _access_parts(line: F.Column) -> F.Column:
    # Fields 0 and 1 exactly; the rest (a user agent may be huge) unsplit.
    return F.split(line, r"\|", 3)


def parse_access_log(logs: DataFrame) -> DataFrame:
    """Client address (field 1, as written) of every request line.

    Lines without a second '|'-separated field are left out (see
    :func:`access_log_rejects`); repeated requests from one address stay.
    """
    return (
        logs.where(F.col("line").contains("|"))
        .select("file", "line_no", field(_access_parts(F.col("line")), 1).alias("ip"))
        .distinct()
    )


def access_log_rejects(logs: DataFrame) -> DataFrame:
    """Access-log lines without a second field, for quarantine."""
    return (
        logs.where(~F.col("line").contains("|"))
        .select("file", "line_no", "line", F.lit("short").alias("reason"))
        .distinct()
    )


def parse_access_requests(logs: DataFrame) -> DataFrame:
    """Requests with client address and request day (UTC, from field 0).

    ``day`` is the date in the first 8 characters of field 0
    (``YYYYMMDD``), NULL when they are not a valid date.
    """
    parts = _access_parts(F.col("line"))
    head = F.substring(field(parts, 0), 1, 8)
    day = F.when(head.rlike(r"\A[0-9]{8}\z"), F.try_to_date(head, "yyyyMMdd"))
    return (
        logs.where(F.col("line").contains("|"))
        .select("file", "line_no", field(parts, 1).alias("ip"), day.alias("day"))
        .distinct()
    )


def parse_site_searches(logs: DataFrame) -> DataFrame:
    """The ``query`` of every request for the site's search page, still percent-encoded.

    It is what follows ``/search?q=`` in field 4, up to the first ``&`` or ``#``.
    """
    path = field(F.split(F.col("line"), r"\|", 6), 4)
    query = F.regexp_extract(path, r"(?s)\A/search\?q=([^&#]*+)", 1)
    return (
        logs.where(path.startswith("/search?q=")).select("file", "line_no", query.alias("query")).distinct()
    )


# A request with all its fields: status and size are digits, and seven fields come before the
# user agent. Possessive quantifiers keep the scan linear.
_NINE_FIELDS = r"\A(?:[^|]*+\|){8}"
_STATUS_OK = r"\A(?:[^|]*+\|){5}[0-9]{3}\|"
_SIZE_OK = r"\A(?:[^|]*+\|){6}[0-9]{1,18}\|"


def classify_web_requests(logs: DataFrame) -> DataFrame:
    """Every distinct access-log line once, with ``day, host, client, status, bytes`` or a ``reason``.

    The reason is ``'short'``, ``'bad_day'``, ``'bad_status'`` or ``'bad_bytes'``, NULL for
    a readable request. ``line`` is kept for rejects only.
    """
    # The user agent, field 8, may be huge and stays in one piece with the referrer.
    parts = F.split(F.col("line"), r"\|", 8)
    head = F.substring(field(parts, 0), 1, 8)
    day = F.when(head.rlike(r"\A[0-9]{8}\z"), F.try_to_date(head, "yyyyMMdd"))
    reason = (
        F.when(~_matches(_NINE_FIELDS), F.lit("short"))
        .when(day.isNull(), F.lit("bad_day"))
        .when(~_matches(_STATUS_OK), F.lit("bad_status"))
        .when(~_matches(_SIZE_OK), F.lit("bad_bytes"))
    )
    fields = {
        "day": day, "host": field(parts, 3), "client": field(parts, 1),
        "status": field(parts, 5).try_cast("int"), "bytes": field(parts, 6).try_cast("bigint"),
    }
    return logs.select(
        "file", "line_no", reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"),
        *[F.when(reason.isNull(), value).alias(name) for name, value in fields.items()],
    ).distinct()


# Traffic log: 0 time ms, 1 subscriber, ..., 8 up bytes, 9 down bytes, 10 status.
# Possessive quantifiers keep these anchored scans linear.
_TEN_FIELDS = r"\A(?:[^\t]*+\t){9}"
_UP_OK = r"\A(?:[^\t]*+\t){8}[0-9]{1,18}\t"
_VALID_TRAFFIC = r"\A(?:[^\t]*+\t){8}[0-9]{1,18}\t[0-9]{1,18}(?:\t|\z)"


def _matches(pattern: str) -> F.Column:
    return F.coalesce(F.col("line").rlike(pattern), F.lit(False))


def traffic_reason(with_time: bool = False) -> F.Column:
    """``'short'``, ``'bad_up'``, ``'bad_down'`` or NULL for a readable record.

    With ``with_time``, a record without a readable time is ``'bad_time'``.
    """
    reason = (
        F.when(~_matches(_TEN_FIELDS), F.lit("short"))
        .when(~_matches(_UP_OK), F.lit("bad_up"))
        .when(~_matches(_VALID_TRAFFIC), F.lit("bad_down"))
    )
    return reason.when(~_matches(r"\A[0-9]{1,18}\t"), F.lit("bad_time")) if with_time else reason


def parse_traffic_log(logs: DataFrame, with_time: bool = False) -> DataFrame:
    """Usage records: ``subscriber`` (field 1 as written), up and down bytes.

    With ``with_time``, ``record_ms`` is field 0 when it is 1 to 18 digits.
    """
    p = F.split(F.col("line"), "\t", 11)
    cols = [
        "file",
        "line_no",
        field(p, 1).alias("subscriber"),
        field(p, 8).cast("bigint").alias("up_bytes"),
        field(p, 9).cast("bigint").alias("down_bytes"),
    ]
    if with_time:
        cols.append(digits_to_long(field(p, 0)).alias("record_ms"))
    return logs.where(_matches(_VALID_TRAFFIC)).select(*cols).distinct()


def traffic_rejects(logs: DataFrame, with_time: bool = False) -> DataFrame:
    """Usage lines that cannot be read, unchanged, with reason for quarantine."""
    return (
        logs.select("file", "line_no", "line", traffic_reason(with_time).alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


# Signed decimal: optional sign, digits, optional fraction.
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def traffic_up_values(logs: DataFrame) -> DataFrame:
    """``subscriber, value`` of every record with at least 10 fields.

    ``value`` is field 8 read as a signed decimal number (``3.5`` counts,
    ``12a``, ``-`` and empty give NULL).
    """
    p = F.split(F.col("line"), "\t", 11)
    raw = field(p, 8)
    value = F.when(F.coalesce(raw.rlike(_DECIMAL), F.lit(False)), raw.try_cast("double"))
    return (
        logs.where(_matches(_TEN_FIELDS))
        .select("file", "line_no", field(p, 1).alias("subscriber"), value.alias("value"))
        .distinct()
        .select("subscriber", "value")
    )


# URL log: http://<subject>.<domain>/<teacher>


def parse_url_log(logs: DataFrame) -> DataFrame:
    """``subject`` (first host label) and ``teacher`` (first path segment).

    Both as written, NULL when missing or empty.
    """
    return logs.select(
        "file",
        "line_no",
        url_subject("line").alias("subject"),
        url_teacher("line").alias("teacher"),
    ).distinct()
