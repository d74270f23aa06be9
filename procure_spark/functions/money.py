"""Exact decimal arithmetic for monetary amounts: sums and products keep full precision."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from procure_spark.domains import Domain
from procure_spark.functions.parsing import to_number

# Result types: sums of numbers, and sums of products of two numbers.
AMOUNT_TYPE = "decimal(38,4)"
PRODUCT_TYPE = "decimal(38,8)"


def decimal_literal(number: float | int | Decimal) -> Column:
    """Create an exact decimal literal, so a value such as 0.8 has no floating-point error."""
    return lit(Decimal(str(number)))


def to_home_currency(amount: Column | str) -> Column:
    """Multiply a string amount by the row's exchange rate; return null unless both are numeric."""
    return to_number(amount) * to_number("exchange_rate")


def line_value(domain: Domain) -> Column:
    """Return a line's value in home currency. Feeds without an exchange rate already use it."""
    amount = domain.column("amount")
    return (
        to_home_currency(amount) if domain.has("exchange_rate") else to_number(amount)
    )


def total(values: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0)).cast(data_type)
