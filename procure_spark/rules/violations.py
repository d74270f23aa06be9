"""Read-only validation of incoming rows against a table's type and key constraints.

An intake batch has ``intake_id`` (the arrival order), followed by the domain's columns as strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    length,
    lit,
    posexplode,
    when,
)

from procure_spark.domains import MAX_TEXT_LENGTH, Domain
from procure_spark.functions.parsing import to_declared_type
from procure_spark.operators.conform import with_declared_types


def type_rule(domain: Domain, col_name: str) -> str:
    if col_name == "id":
        return "bigint"
    return "timestamp" if col_name in domain.time_columns else "length"


def violates_type(domain: Domain, col_name: str) -> Column:
    """Return whether a value violates its column's declared type. Nulls are always valid."""
    if col_name in domain.text_columns:
        return expr(
            f"`{col_name}` IS NOT NULL AND length(`{col_name}`) > {MAX_TEXT_LENGTH}"
        )
    return col(col_name).isNotNull() & to_declared_type(domain, col_name).isNull()


def violates_any_type(domain: Domain, columns: Iterable[str]) -> Column:
    return greatest(*[violates_type(domain, name) for name in columns])


def find_type_violations(intake: DataFrame, domain: Domain) -> DataFrame:
    """Return one row per type violation, with the failed rule and the value's length."""
    columns = list(domain.columns)
    lengths = array(
        *[when(violates_type(domain, name), length(name)) for name in columns]
    )
    exploded = intake.select(
        "intake_id", posexplode(lengths).alias("place", "value_length")
    )
    return exploded.filter("value_length IS NOT NULL").select(
        "intake_id",
        get(lit(columns), "place").alias("column_name"),
        get(lit([type_rule(domain, name) for name in columns]), "place").alias("rule"),
        "value_length",
    )


def count_key_occurrences(
    target: DataFrame, intake: DataFrame, domain: Domain, key_columns: Iterable[str]
) -> DataFrame:
    """Count existing and incoming rows per key, and include each key's first ``intake_id``."""
    key_columns = list(key_columns)
    incoming = with_declared_types(intake, domain).select(*key_columns, "intake_id")
    combined = incoming.unionByName(
        target.select(*key_columns), allowMissingColumns=True
    )
    return combined.groupBy(*key_columns).agg(
        count_if(col("intake_id").isNull()).alias("table_rows"),
        count("intake_id").alias("intake_rows"),
        F.min("intake_id").alias("first_intake_id"),
    )


def primary_key_violations(
    target: DataFrame, intake: DataFrame, domain: Domain
) -> DataFrame:
    """Return a ``'repeated'`` row per duplicate id and one ``'missing'`` row for all null ids.

    Ids are compared numerically, so ``'007'`` equals 7. Unparseable ids count as missing.
    """
    rule = when(col("id").isNull(), "missing").otherwise("repeated")
    return (
        count_key_occurrences(target, intake, domain, ["id"])
        .filter("id IS NULL OR table_rows + intake_rows > 1")
        .select(
            "id", rule.alias("rule"), "table_rows", "intake_rows", "first_intake_id"
        )
    )


def natural_key_violations(
    target: DataFrame, intake: DataFrame, domain: Domain
) -> DataFrame:
    """Find incoming natural keys that are duplicated in the batch or already exist in ``target``.

    As with a SQL unique constraint, keys containing a null never conflict.
    """
    key_counts = count_key_occurrences(target, intake, domain, domain.natural_key)
    duplicates = key_counts.filter("intake_rows > 0 AND table_rows + intake_rows > 1")
    return duplicates.dropna(subset=domain.natural_key)
