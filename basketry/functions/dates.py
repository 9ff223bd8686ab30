"""Parsing the mixed-format order_date text.

Two layouts are accepted, tried in order:

- ``ymd_hms``: ``yyyy-M-d H:m:s`` (four-digit year, one or two digits elsewhere)
- ``dmy``: ``d-M-yyyy``, read as midnight of that day

Anything else, including impossible calendar dates, gives null. The text is
matched with a strict pattern before it is cast to a timestamp without zone, so
no parser leniency and no time zone can change the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD_HMS_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"
DMY_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4})\z"

FORMAT_YMD_HMS = "ymd_hms"
FORMAT_DMY = "dmy"


def _ymd_hms(text: Column) -> Column:
    return F.when(text.rlike(YMD_HMS_PATTERN), text.try_cast("timestamp_ntz"))


def _dmy(text: Column) -> Column:
    year_first = F.regexp_replace(text, DMY_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(DMY_PATTERN), year_first.try_cast("timestamp_ntz"))


def order_timestamp(text: Column | None = None) -> Column:
    """TIMESTAMP_NTZ of the raw order_date text, or null."""
    text = F.col("order_date") if text is None else text
    return F.coalesce(_ymd_hms(text), _dmy(text))


def parsed_format(text: Column | None = None) -> Column:
    """'ymd_hms', 'dmy' or null: which layout produced the timestamp."""
    text = F.col("order_date") if text is None else text
    return (F.when(_ymd_hms(text).isNotNull(), F.lit(FORMAT_YMD_HMS))
            .when(_dmy(text).isNotNull(), F.lit(FORMAT_DMY)))


def twelve_months_before(as_of: str) -> str:
    """First day of as_of's month twelve months earlier, plus as_of's day - 1.

    Returns 'yyyy-MM-dd 00:00:00'. 2026-01-01 gives 2025-01-01, and 2024-02-29
    gives 2023-03-01 (the day offset rolls over a short month).
    """
    import datetime as dt
    day = dt.datetime.fromisoformat(as_of)
    year, month = day.year - 1, day.month
    cutoff = dt.date(year, month, 1) + dt.timedelta(days=day.day - 1)
    return cutoff.isoformat() + " 00:00:00"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without zone.

    Built from the calendar fields, so no session time zone (and no daylight
    saving gap) can change a difference between two values.
    """
    days = F.unix_date(ts.cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)
    return (days * F.lit(86_400_000_000) + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000) + seconds.cast("long"))


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds (timestamps without zone)."""
    return epoch_micros(end) - epoch_micros(start)
