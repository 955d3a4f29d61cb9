"""Time expressions: HTTP dates, UTC wall clocks, export formats, the game-day clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.util import as_col

# English month abbreviations of HTTP dates, January first.
_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def http_date_wall_clock(c, zone: str = "America/New_York") -> Column:
    """``Tue, 05 Mar 2024 19:00:00 GMT`` read as UTC and given as ``zone`` wall-clock time.

    The text is rebuilt as ISO and cast, so a malformed header gives null
    instead of failing the job.
    """
    col = as_col(c)
    pattern = r"^\w{3}, (\d{1,2}) (\w{3}) (\d{4}) (\d{2}:\d{2}:\d{2}) GMT\z"
    month_no = F.create_map(*[x for i, mon in enumerate(_MONTHS) for x in (F.lit(mon), F.lit(f"{i + 1:02d}"))])
    iso = F.concat(
        F.regexp_extract(col, pattern, 3),
        F.lit("-"),
        F.try_element_at(month_no, F.regexp_extract(col, pattern, 2)),
        F.lit("-"),
        F.lpad(F.regexp_extract(col, pattern, 1), 2, "0"),
        F.lit(" "),
        F.regexp_extract(col, pattern, 4),
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), iso.try_cast("timestamp_ntz"))


def utc_wall_clock(c) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock time, whatever the session zone."""
    col = as_col(c)
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def iso_micros(c, zoned: bool) -> Column:
    """ISO text with microseconds; an instant is written in UTC with ``+0000``."""
    col = as_col(c)
    if zoned:
        return F.concat(F.date_format(utc_wall_clock(col), ISO_MICROS), F.lit("+0000"))
    return F.date_format(col, ISO_MICROS)


def us_12_hour(c, zoned: bool) -> Column:
    """US style ``MM/dd/yyyy, hh:mm AM``."""
    col = utc_wall_clock(c) if zoned else as_col(c)
    return F.date_format(col, "MM/dd/yyyy, hh:mm a")


def clock_time(c) -> Column:
    """``7:00 PM``: hour without leading zero, two-digit minutes, AM or PM."""
    return F.date_format(as_col(c), "h:mm a")


def weekday_name(c) -> Column:
    return F.date_format(as_col(c), "EEEE")


def plus_minutes(c, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), as_col(c))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds for ISO texts; null unless both parse."""
    s = as_col(start).try_cast("timestamp")
    e = as_col(end).try_cast("timestamp")
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000.0)


def day_window(c, start_date: str, end_date: str) -> Column:
    """Whole-day window: at or after ``start_date`` 00:00 and before ``end_date`` + 1 day."""
    col = as_col(c)
    lo = F.lit(start_date).cast("timestamp_ntz")
    hi = F.timestamp_add("DAY", F.lit(1), F.lit(end_date).cast("timestamp_ntz"))
    return (col >= lo) & (col < hi)
