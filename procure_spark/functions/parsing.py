"""Strict parsers for string columns. Invalid values become null.

Spark's casts accept far more than the source database stores (``NaN``, ``1.2E5``, a date
without a time, a time zone suffix), so each parser validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from procure_spark.domains import Domain

NUMBER_PATTERN = r" *-?[0-9]{1,12}(\.[0-9]{1,4})? *"
ID_PATTERN = r" *[+-]?[0-9]+ *"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?"


def _read(text: Column | str, pattern: str, data_type: str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def to_number(text: Column | str) -> Column:
    """Parse a plain decimal with up to 12 integer and 4 fractional digits.

    These limits keep the product of two values exact.
    """
    return _read(text, NUMBER_PATTERN, "decimal(16,4)")


def to_id(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, allowing surrounding spaces."""
    return _read(text, ID_PATTERN, "bigint")


def to_time(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits and no time zone."""
    return _read(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def to_declared_type(domain: Domain, name: str) -> Column:
    """Parse the string column ``name`` as the type that the domain declares for it."""
    data_type = domain.type_of(name)
    parsers = {"bigint": to_id, "timestamp_ntz": to_time, "string": col}
    return (
        parsers[data_type](name)
        if data_type in parsers
        else col(name).try_cast(data_type)
    )
