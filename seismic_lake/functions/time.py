"""Event time handling that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_utc_text(ms: Column | str) -> Column:
    """Epoch milliseconds to ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction dropped.

    The arithmetic runs on a TIMESTAMP_NTZ value, which carries no zone, so the
    result is UTC in every session.  Dropping the fraction after adding keeps
    negative values on the earlier second (-1 gives 23:59:59).
    """
    ts = F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH_NTZ))
    return F.substring(ts.cast("string"), 1, 19)


def event_date(time_text: Column | str = "time") -> Column:
    """Calendar date of the first ten characters of UTC time text; NULL on junk."""
    return F.try_to_date(F.substring(_col(time_text), 1, 10), "yyyy-MM-dd")


def utc_text_to_seconds(text: Column) -> Column:
    """Seconds since 1970 of ``yyyy-MM-dd HH:mm:ss`` text in UTC; null for any other text.

    No timestamp with a zone is involved: an hour that the session's zone skips
    in spring exists in UTC.
    """
    day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    clock = [F.substring(text, at, 2).try_cast("int") for at in (12, 15, 18)]
    valid = text.rlike(r"^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z")
    return F.when(valid, day * 86400 + clock[0] * 3600 + clock[1] * 60 + clock[2])
