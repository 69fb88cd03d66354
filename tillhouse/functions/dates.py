"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_date,
    dayofmonth,
    explode,
    extract,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    sequence,
    trunc,
    unix_date,
    weekofyear,
    year,
)

MINUTES_PER_DAY = 24 * 60


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The period ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def explode_date_range(start_date: date | Column, end_date: date | Column) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))


def as_date(timestamp: str | Column = "date_time") -> Column:
    return _column(timestamp).cast("date")


def date_literals(days: Iterable[date]) -> list[Column]:
    """Build sorted literals for dates read from data. ``F.lit`` alone rejects or shifts pre-Gregorian dates."""
    return [lit(day.isoformat()).cast("date") for day in sorted(days)]


def as_timestamp(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def run_timestamp(run_date: date | None = None) -> Column:
    """Return midnight on the run date, which defaults to today."""
    return as_timestamp(run_date) if run_date else current_date().cast("timestamp_ntz")


def week_start(timestamp: str | Column = "date_time") -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(as_date(timestamp), "week")


def month_start(timestamp: str | Column = "date_time") -> Column:
    return trunc(as_date(timestamp), "month")


def hour_start(timestamp: str | Column = "date_time") -> Column:
    return as_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def iso_week(timestamp: str | Column) -> Column:
    return weekofyear(as_date(timestamp))


def iso_year(timestamp: str | Column) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year around New Year."""
    return extract(lit("YEAROFWEEK"), as_date(timestamp))


def date_key(day: str | Column) -> Column:
    """Return the calendar dimension key: the date as a yyyyMMdd integer."""
    return year(day).cast("bigint") * 10000 + month(day) * 100 + dayofmonth(day)


def minutes(count: int) -> Column:
    return make_dt_interval(mins=lit(count))


def time_bucket(timestamp: str | Column, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    epoch_day = unix_date(as_date(timestamp)).cast("bigint")
    return floor(
        (epoch_day * MINUTES_PER_DAY + hour(timestamp) * 60 + minute(timestamp))
        / bucket_minutes
    )


def is_on_day(day: date, timestamp: str | Column = "date_time") -> Column:
    return in_range(day, day, timestamp)


def in_range(
    start: date | datetime, end: date | datetime, timestamp: str | Column = "date_time"
) -> Column:
    """Check whether the timestamp is within inclusive bounds. A date covers the whole day; a datetime is exact.

    The column is compared without a cast to allow Parquet predicate pushdown.
    """
    timestamp = _column(timestamp)
    if isinstance(end, datetime):
        return timestamp.between(as_timestamp(start), as_timestamp(end))
    return (timestamp >= as_timestamp(start)) & (
        timestamp < as_timestamp(end + timedelta(1))
    )


def _column(column: str | Column) -> Column:
    return col(column) if isinstance(column, str) else column
