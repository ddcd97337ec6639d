"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``timestamp_diff`` and ``date_format`` convert these values through the session
time zone, which shifts any that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterspan.functions.columns import ColumnOrName, as_column

# Every timestamp is at or after the origin, so truncating toward zero always rounds down.
ORIGIN_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def max_timestamp() -> Column:
    """Return a sentinel later than any stored timestamp, for open-ended intervals."""
    return F.expr("TIMESTAMP_NTZ '+20000-01-01 00:00:00'")


def interval_lit(duration: timedelta) -> Column:
    """Create a day-time interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def start_of_day(day: date | ColumnOrName) -> Column:
    """Return midnight at the start of a date."""
    if isinstance(day, date):
        return timestamp_ntz_lit(datetime(day.year, day.month, day.day))
    return as_column(day).cast("timestamp_ntz")


def date_of(ts: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(ts).cast("date")


def seconds_between(begin: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``begin`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(begin)).cast("long")


def grid_index(ts: ColumnOrName, step: timedelta) -> Column:
    """Return the index of the ``step``-sized time bucket containing ``ts``. The origin is a Monday at midnight."""
    return F.call_function(
        "div", seconds_between(F.expr(ORIGIN_SQL), ts), F.lit(step // SECOND)
    )


def grid_timestamp(index: ColumnOrName, step: timedelta) -> Column:
    """Return the start timestamp of time bucket ``index``."""
    return F.expr(ORIGIN_SQL) + (as_column(index) * (step // SECOND)).cast(
        "interval second"
    )


def truncate_to_second(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    origin = F.expr(ORIGIN_SQL)
    return origin + seconds_between(origin, ts).cast("interval second")


def previous_timestamp(ts: ColumnOrName) -> Column:
    """Subtract one microsecond, giving the last timestamp in an interval with exclusive end ``ts``."""
    return as_column(ts) - interval_lit(timedelta.resolution)


def next_timestamp(ts: ColumnOrName) -> Column:
    """Add one microsecond, giving the exclusive end of an interval whose last timestamp is ``ts``."""
    return as_column(ts) + interval_lit(timedelta.resolution)


def descending_time_key(ts: ColumnOrName) -> Column:
    """Return a sort key that reverses the order of ``ts``, for mixed sort directions within one struct."""
    return F.expr(ORIGIN_SQL) - as_column(ts)


def to_exclusive_end(end: ColumnOrName) -> Column:
    """Convert an end time at minute 59, such as 23:59, to an exclusive end by adding one minute."""
    end = as_column(end)
    return F.when(F.minute(end) == 59, end + interval_lit(MINUTE)).otherwise(end)


def to_display_end(end: ColumnOrName) -> Column:
    """Convert an end time at minute 0 to the inclusive end shown to planners by subtracting one minute."""
    end = as_column(end)
    return F.when(F.minute(end) == 0, end - interval_lit(MINUTE)).otherwise(end)


def to_local(ts: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time using each row's time zone."""
    return F.convert_timezone(F.lit("UTC"), as_column(timezone), ts)


def to_utc(ts: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Convert local time to UTC using each row's time zone. Ambiguous times resolve to the earlier instant."""
    return F.convert_timezone(as_column(timezone), F.lit("UTC"), ts)
