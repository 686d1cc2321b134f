"""Reader of the tab-separated shop event log.

A line is ``ip TAB product TAB action TAB ts_ms TAB user_id``; extra fields
are ignored and one trailing carriage return is removed. A line is an event
when it has at least five fields and field 3 is 1 to 18 ASCII digits; every
other line is a reject with reason ``'short'`` or ``'bad_ts'``. A line stored
twice under the same ``(file, line_no)`` is read once.

Validity is decided by one anchored regular expression over the first five
fields, and the line is split once with a field limit, so a very long
trailing field is never cut into pieces. Copies of a line are identical, so
deduplication is a hash ``distinct`` over ``(file, line_no)`` and only the
fields the caller asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import field, strip_trailing_cr

EVENT_FIELDS = ("ip", "product", "action", "ts_ms", "user_id")
EVENT_COLUMNS = ("file", "line_no", *EVENT_FIELDS)
REJECT_COLUMNS = ("file", "line_no", "line", "reason")

# At least five tab-separated fields (four tabs). Possessive quantifiers keep
# the scan linear however long a field is.
_FIVE_FIELDS = r"\A(?:[^\t]*+\t){4}"
# ... and field 3 is 1 to 18 ASCII digits.
_VALID = r"\A(?:[^\t]*+\t){3}[0-9]{1,18}\t"


def is_event_line(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(line.rlike(_VALID), F.lit(False))


def reject_reason(line: Column | str = "line") -> Column:
    """``'short'``, ``'bad_ts'`` or NULL for an event line."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(~F.coalesce(line.rlike(_FIVE_FIELDS), F.lit(False)), F.lit("short")).when(
        ~is_event_line(line), F.lit("bad_ts")
    )


def _event_fields(line: Column) -> dict[str, Column]:
    # Six pieces at most: fields 0-4 exactly, the rest of the line in piece 5.
    parts = F.split(line, "\t", 6)
    last = F.size(parts) == 5
    user = field(parts, 4)
    return {
        "ip": field(parts, 0),
        "product": field(parts, 1),
        "action": field(parts, 2),
        "ts_ms": field(parts, 3).cast("bigint"),
        # Field 4 holds the line's trailing carriage return only when it is last.
        "user_id": F.when(last, strip_trailing_cr(user)).otherwise(user),
    }


def parse_shop_log(logs: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Typed shop events, one row per distinct ``(file, line_no)`` of a valid line.

    ``logs`` has ``file, line_no, line``. Text fields stay exactly as
    written: no trimming, case and Unicode kept, possibly empty. ``fields``
    limits the event columns kept (and shuffled for deduplication).
    """
    exprs = _event_fields(F.col("line"))
    return (
        logs.where(is_event_line("line"))
        .select("file", "line_no", *[exprs[f].alias(f) for f in fields])
        .distinct()
    )


def shop_log_rejects(logs: DataFrame) -> DataFrame:
    """Lines that are not events, unchanged, with the reason, for quarantine."""
    return (
        logs.select("file", "line_no", "line", reject_reason("line").alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def classify_shop_lines(logs: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Every distinct line once, validated once: events and rejects together.

    Columns: ``file, line_no, reason`` (NULL for an event), ``line`` (kept
    only for rejects, so the long raw text of valid lines is dropped before
    the shuffle) and the event ``fields`` (NULL for rejects). Split it with
    :func:`events_of` and :func:`rejects_of` after storing it once.
    """
    exprs = _event_fields(F.col("line"))
    reason = reject_reason("line")
    ok = reason.isNull()
    return logs.select(
        "file",
        "line_no",
        reason.alias("reason"),
        F.when(~ok, F.col("line")).alias("line"),
        *[F.when(ok, exprs[f]).alias(f) for f in fields],
    ).distinct()


def events_of(classified: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("file", "line_no", *fields)


def rejects_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def read_shop_events_text(spark, path: str, on_error: str = "drop") -> DataFrame:
    """Shop events from tab-separated text files, without line identities.

    Each input line is one event; ``on_error`` is ``'drop'`` to skip lines
    that are not events, or ``'error'`` to fail on the first one.
    """
    from clicklens.sources.delimited import read_delimited

    return read_delimited(
        spark,
        path,
        "\t",
        [
            ("ip", 0, "string"),
            ("product", 1, "string"),
            ("action", 2, "string"),
            ("ts_ms", 3, "digits"),
            ("user_id", 4, "string"),
        ],
        on_error=on_error,
        strip_cr=True,
    )
