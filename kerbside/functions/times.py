"""Timestamp arithmetic and the agency's time-of-day periods and day types."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000

# The hours of each period of the day.
PERIOD_HOURS = {
    "am_peak": (6, 7, 8, 9),
    "midday": (10, 11, 12, 13, 14),
    "pm_peak": (15, 16, 17, 18),
    "off_peak": (19, 20, 21, 22, 23, 0, 1, 2, 3, 4, 5),
}
PEAK_PERIODS = ("am_peak", "pm_peak")


def to_datetime(moment: date | datetime) -> datetime:
    """Convert a date to a datetime at midnight; return a datetime unchanged."""
    return (
        moment if isinstance(moment, datetime) else datetime.combine(moment, time.min)
    )


def wall_clock(moment: date | datetime) -> Column:
    """Return a timestamp literal for a wall-clock time as UTC, ignoring the system time zone."""
    return F.lit(to_datetime(moment).replace(tzinfo=UTC))


def from_epoch(seconds: int = 0, micros: int = 0) -> datetime:
    """Convert a Unix epoch offset to a naive datetime, ignoring the system time zone."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds, microseconds=micros)


def get_time_range(
    df: DataFrame, column: str
) -> tuple[datetime | None, datetime | None]:
    """Return a column's min and max timestamps, or (None, None) if it has no non-null values."""
    micros = F.unix_micros(column)
    earliest, latest = df.agg(F.min(micros), F.max(micros)).first()
    return (
        (None, None)
        if earliest is None
        else (from_epoch(micros=earliest), from_epoch(micros=latest))
    )


def get_lookback_start(as_of: date, days: int) -> datetime:
    """Return midnight at the start of the last ``days`` calendar days, including ``as_of``."""
    if days < 1:
        raise ValueError("days must be at least 1")
    return to_datetime(as_of) - timedelta(days=days - 1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole seconds."""
    return F.timestamp_diff("SECOND", start, end)


def add_seconds(moment: ColumnOrName, seconds: Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(moment) + seconds.cast("long") * MICROS_PER_SECOND
    )


def time_bucket(moment: ColumnOrName, seconds: int) -> Column:
    """Return the index of a timestamp's epoch-aligned bucket of width ``seconds``."""
    return F.floor(F.unix_seconds(moment) / seconds)


def bucket_start(moment: ColumnOrName, seconds: int) -> Column:
    """Return the start of a timestamp's epoch-aligned bucket."""
    return F.timestamp_seconds(time_bucket(moment, seconds) * seconds)


def is_weekend(moment: ColumnOrName) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(moment) >= 5


def day_type(moment: ColumnOrName) -> Column:
    """Classify a timestamp as 'weekend' or 'weekday'."""
    return F.when(is_weekend(moment), "weekend").otherwise("weekday")


def period_of_day(moment: ColumnOrName) -> Column:
    """Map a timestamp to its period name in ``PERIOD_HOURS``."""
    period_by_hour = {
        hour: period for period, hours in PERIOD_HOURS.items() for hour in hours
    }
    return F.get(F.lit([period_by_hour[hour] for hour in range(24)]), F.hour(moment))
