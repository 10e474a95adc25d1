"""Date, month and report window expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    date_format,
    date_sub,
    floor,
    lit,
    make_date,
    month,
    pmod,
    sequence,
    to_date,
    trunc,
    when,
    year,
)

from stafftally.period import ReportingPeriod


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal. A plain date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_window(timestamp: Column | str, period: ReportingPeriod) -> Column:
    """Check whether the timestamp's date is in the report window. Null returns false."""
    return coalesce(to_date(timestamp).between(period.start, period.end), lit(False))


def created_or_modified_in_window(period: ReportingPeriod) -> Column:
    """Check whether a record was created or modified in the report window."""
    return in_window("created", period) | in_window("modified", period)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(to_date(timestamp), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar month index, consistent with `ReportingPeriod.index`."""
    date_col = to_date(timestamp)
    return year(date_col) * 12 + month(date_col) - 1


def month_start_from_index(index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), pmod(index, 12) + 1, lit(1))


def month_key(index: Column) -> Column:
    """Format a month index as a key such as '2022-05'."""
    return date_format(month_start_from_index(index), "yyyy-MM")


def month_label(index: Column) -> Column:
    """Format a month index as a label such as 'May-2022'."""
    return date_format(month_start_from_index(index), "MMM-yyyy")


def earliest_report_month(timestamp: Column | str, grace_days: int) -> Column:
    """Return the index of the earliest report month whose window contains the timestamp."""
    return month_index(date_sub(to_date(timestamp), grace_days))


def month_range(start: Column, end: Column) -> Column:
    """Return month indexes from `start` to `end` inclusive; empty for null or reversed bounds."""
    return when(start <= end, sequence(start, end)).otherwise(array())


def report_months(timestamp: Column | str, grace_days: int) -> Column:
    """Return the indexes of all report months whose (overlapping) windows contain the timestamp."""
    return month_range(
        earliest_report_month(timestamp, grace_days), month_index(timestamp)
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two `timestamp_ntz` values, ignoring DST transitions."""
    return (end - start).cast("bigint")
