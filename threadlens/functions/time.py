"""Time parts of the text epoch field ``created_utc``, as native expressions.

Every expression is plain arithmetic on epoch seconds or works on
``TIMESTAMP_NTZ`` values, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Epoch seconds that a timestamp of 64-bit microseconds can hold, either side of 1970.
_MAX_EPOCH = 9_223_372_036_854


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(text: str | Column = "created_utc") -> Column:
    """Integer value of text that is an optional '-' then ASCII digits only, else null.

    Empty text, a trailing '.0', spaces or an out-of-range number give null.
    """
    t = _col(text)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("long"))


def utc_timestamp(epoch: str | Column) -> Column:
    """UTC wall-clock time ``epoch`` seconds after 1970-01-01 00:00:00, as TIMESTAMP_NTZ.

    Epochs written in milliseconds by mistake give a year far in the future, not null.
    """
    e = _col(epoch)
    start = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.when(F.abs(e) <= _MAX_EPOCH, F.timestamp_add("SECOND", e, start))


def utc_hour(epoch: str | Column) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.floor(F.pmod(_col(epoch), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def iso_weekday(epoch: str | Column) -> Column:
    """ISO weekday of the UTC date, Monday 1 to Sunday 7 (1970-01-01 was a Thursday)."""
    days = F.floor(_col(epoch) / SECONDS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def utc_year(ts: str | Column) -> Column:
    return F.year(_col(ts))


def year_month(ts: str | Column) -> Column:
    """'yyyy-MM' label of a TIMESTAMP_NTZ value."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))


def quarter_of_month(month: str | Column) -> Column:
    """Quarter 1 to 4 of a month 1 to 12."""
    return F.floor((_col(month) + 2) / 3).cast("long")


def year_quarter_key(year_text: str | Column, quarter: str | Column) -> Column:
    """The year's digits followed by the quarter's digit, as an integer: 2019, 4 give 20194."""
    return F.concat(_col(year_text).cast("string"), _col(quarter).cast("string")).try_cast("long")
