"""Time-zone-independent date and timestamp arithmetic and formatting.

``date_format``, ``to_timestamp`` and ``timestampdiff`` use the session time zone and shift
timestamps that fall in a daylight-saving gap. The functions here do not.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    datediff,
    floor,
    lit,
    lpad,
    month,
    rpad,
    substring,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1)
# Inclusive upper bounds of the ageing buckets, in days. The last bucket is unbounded.
AGE_BUCKET_DAYS = (30, 90, 365)


def timestamp_literal(value: datetime) -> Column:
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that reverses the ordering of ``timestamp``."""
    return timestamp_literal(EPOCH) - timestamp


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring time of day."""
    return datediff(end.cast("date"), start.cast("date"))


def age_bucket(since: Column, as_of: date) -> Column:
    """Bucket by age in days: ``to_30``, ``to_90``, ``to_365``, ``older`` or ``undated`` (null)."""
    age_days = days_between(since, lit(as_of))
    bucket = when(age_days.isNull(), "undated")
    for max_days in AGE_BUCKET_DAYS:
        bucket = bucket.when(age_days <= max_days, f"to_{max_days}")
    return bucket.otherwise("older")


def format_year(timestamp: Column | str) -> Column:
    return lpad(year(timestamp).cast("string"), 4, "0")


def format_month(timestamp: Column | str) -> Column:
    return lpad(month(timestamp).cast("string"), 2, "0")


def format_year_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return concat(format_year(timestamp), lit("-"), format_month(timestamp))


def months_since(start_month: date, timestamp: Column | str) -> Column:
    """Return the number of calendar months from ``start_month`` to ``timestamp``."""
    return (
        (year(timestamp) - start_month.year) * 12 + month(timestamp) - start_month.month
    )


def month_after(start_month: date, months: Column) -> Column:
    """Add ``months`` to ``start_month`` and format the result as ``yyyy-MM``."""
    return format_year_month(add_months(lit(start_month), months))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = timestamp.cast("string")
    fraction = rpad(substring(text, 21, 6), 6, "0")
    return concat(substring(text, 1, 19), lit("."), fraction)
