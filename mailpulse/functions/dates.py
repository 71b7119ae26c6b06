"""Creation-day rules for timestamp, date and text creation columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

from mailpulse.functions.email import WHITESPACE

# Text creation times that carry a readable calendar day: YYYY-MM-DD,
# optionally followed by a space or T, HH:MM:SS, a fraction and a Z or
# +-HH:MM offset. The offset is not applied: the written day is the day.
_ISO_DAY = r"\A\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"


def parse_text_day(text: Column) -> Column:
    """Calendar day written in a text creation time, NULL when unreadable.

    Day-first dates, ``0000-00-00``, impossible dates (``2025-02-30``, month
    13), words and empty text give NULL rather than an error.
    """
    t = F.btrim(text.cast("string"), F.lit(WHITESPACE))
    head = F.substring(t, 1, 10)
    readable = t.rlike(_ISO_DAY) & (F.substring(t, 1, 4) != F.lit("0000"))
    return F.when(readable, F.try_to_date(head, "yyyy-MM-dd"))


def day_of(column: Column, data_type: DataType) -> Column:
    """Calendar day of a creation column of the given Spark type."""
    if isinstance(data_type, (TimestampNTZType, TimestampType, DateType)):
        return F.to_date(column)
    if isinstance(data_type, StringType):
        return parse_text_day(column)
    return column.try_cast("date")


def wall_clock(value: dt.datetime | dt.date, type_name: str = "timestamp_ntz") -> Column:
    """A timestamp literal of the given wall-clock time.

    Built from ISO text, so it does not depend on the Python process's time
    zone (a naive ``datetime`` literal would be read in that zone and then
    shown in the session's). For ``timestamp`` columns the text is read in
    the session time zone, like the column's own days.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast(type_name)
