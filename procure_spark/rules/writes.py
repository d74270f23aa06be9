"""Inserts and updates that maintain a table's id sequence, key constraints and timestamps.

Every update sets ``last_updated`` so that the next incremental extract picks it up. The functions
return the new table state without modifying their inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    every,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from procure_spark.domains import Domain
from procure_spark.functions.rows import all_not_null
from procure_spark.functions.times import timestamp_literal
from procure_spark.operators.conform import union_all, with_declared_types
from procure_spark.operators.ordered import number_rows
from procure_spark.operators.survivors import greatest_per_key
from procure_spark.rules.violations import violates_any_type, violates_type, type_rule
from procure_spark.session import materialize


class UpsertResult(NamedTuple):
    table: DataFrame
    skipped: DataFrame
    """Incoming rows that failed type validation, unchanged, with their ``reason``."""


class InsertResult(NamedTuple):
    table: DataFrame
    quarantine: DataFrame
    """Rejected rows, unchanged, with their ``verdict``."""
    verdicts: DataFrame
    """Each ``intake_id`` with its ``verdict`` and, if accepted, its ``id`` and ``last_updated``."""


def batch_timestamp(batch_time: datetime | None) -> Column:
    """Return one timestamp literal for the whole batch, defaulting to the current UTC time."""
    return timestamp_literal(
        batch_time or datetime.now(timezone.utc).replace(tzinfo=None)
    )


def get_max_id(*tables: DataFrame) -> int:
    """Return the maximum id across the tables, or 0 if there is none."""
    return (
        union_all(table.select("id") for table in tables).agg(F.max("id")).first()[0]
        or 0
    )


def assign_missing_ids(target: DataFrame, intake: DataFrame) -> DataFrame:
    """Return the incoming rows that lack an id, assigned the next ids in arrival order."""
    return number_rows(
        intake.filter("id IS NULL"), ["intake_id"], "id", get_max_id(target)
    )


def apply_writes(target: DataFrame, writes: DataFrame, domain: Domain) -> DataFrame:
    """Apply ``writes`` to ``target`` in ``write_id`` order. Duplicate writes are applied once.

    A write to an id that exists at that point is an update and sets ``last_updated`` to its
    ``written_at``. Any other write is an insert, which keeps its own timestamp if ``stamp_given``
    and gets the next id if it has none. Writes replace the whole row, so only the latest write
    per id is needed.
    """
    without_id = writes.filter("id IS NULL").distinct()
    with_new_id = number_rows(
        without_id, ["write_id"], "id", get_max_id(target, writes)
    )

    payload = struct(*[name for name in writes.columns if name != "id"])
    latest_writes = (
        writes.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            max_by(payload, "write_id").alias("last"), F.min("write_id").alias("first")
        )
        .join(target.select("id", lit(True).alias("stored")), "id", "left")
        .select(
            "id", "last.*", expr("stored OR first < last.write_id").alias("is_update")
        )
    )

    timestamp = (
        when(col("is_update"), col("written_at"))
        .when(col("stamp_given"), col("last_updated"))
        .otherwise(col("written_at"))
    )
    upserts = latest_writes.unionByName(with_new_id.withColumn("is_update", lit(False)))
    unchanged = target.join(writes.select("id").distinct(), "id", "anti")
    return unchanged.unionByName(
        upserts.withColumn("last_updated", timestamp).select(*domain.columns)
    )


def upsert_by_natural_key(
    target: DataFrame,
    intake: DataFrame,
    domain: Domain,
    batch_time: datetime | None = None,
) -> UpsertResult:
    """Upsert incoming rows by natural key so that redelivered rows do not create duplicates.

    Incoming ``id`` and ``last_updated`` values are ignored, and the latest row per key is kept.
    Keys containing a null never match, so those rows are always inserted.
    """
    key_columns = list(domain.natural_key)
    business_columns = domain.business_columns
    is_invalid = violates_any_type(domain, business_columns)
    incoming = with_declared_types(intake.filter(~is_invalid), domain).select(
        "intake_id", *business_columns
    )

    # Salt keys that contain a null with intake_id so those rows are not deduplicated or matched.
    # This also avoids null-key skew in the join.
    incoming = incoming.withColumn(
        "apart", when(all_not_null(key_columns), 0).otherwise(col("intake_id"))
    )
    latest = greatest_per_key(incoming, [*key_columns, "apart"], ["intake_id"])
    existing = target.select(*key_columns, lit(0).cast("bigint").alias("apart"), "id")
    joined = materialize(
        latest.join(existing, [*key_columns, "apart"], "left").drop("apart")
    )

    updates = joined.filter("id IS NOT NULL")
    upserts = updates.unionByName(assign_missing_ids(target, joined))
    upserts = upserts.withColumn("last_updated", batch_timestamp(batch_time)).select(
        *domain.columns
    )
    reasons = [
        when(violates_type(domain, c), f"{c}: {type_rule(domain, c)}")
        for c in business_columns
    ]
    return UpsertResult(
        table=target.join(updates, "id", "anti").unionByName(upserts),
        skipped=intake.filter(is_invalid).withColumn(
            "reason", concat_ws(", ", *reasons)
        ),
    )


def insert_checked(
    target: DataFrame,
    intake: DataFrame,
    domain: Domain,
    batch_time: datetime | None = None,
) -> InsertResult:
    """Insert incoming rows that satisfy all table constraints and quarantine the rest.

    The verdict is the first failed check of ``'type'``, ``'primary_key'`` and ``'natural_key'``,
    otherwise ``'accepted'``. Each check applies only to rows that passed the previous ones, and
    the earliest of any conflicting rows is kept. Accepted rows get an id and timestamp if missing.
    """
    type_verdict = when(violates_any_type(domain, domain.columns), "type")
    typed = with_declared_types(intake.withColumn("verdict", type_verdict), domain)
    columns = ["id", "last_updated", *domain.natural_key]
    checked = materialize(typed.select("intake_id", "verdict", *columns))
    checked = _reject_duplicate_keys(checked, target, ["id"], "primary_key")
    checked = _reject_duplicate_keys(checked, target, domain.natural_key, "natural_key")

    valid = checked.filter("verdict IS NULL").select("intake_id", "id", "last_updated")
    with_id = valid.filter("id IS NOT NULL")
    with_new_id = assign_missing_ids(
        target.select("id").unionByName(with_id.select("id")), valid
    )
    accepted = with_id.unionByName(with_new_id).withColumns(
        {
            "verdict": lit("accepted"),
            "last_updated": coalesce("last_updated", batch_timestamp(batch_time)),
        }
    )
    rejected = checked.filter("verdict IS NOT NULL").select("intake_id", "verdict")

    business_data = typed.select("intake_id", *domain.business_columns)
    return InsertResult(
        table=target.unionByName(
            accepted.join(business_data, "intake_id").select(*domain.columns)
        ),
        quarantine=intake.join(rejected, "intake_id"),
        verdicts=rejected.unionByName(accepted, allowMissingColumns=True),
    )


def _reject_duplicate_keys(
    checked: DataFrame, target: DataFrame, key_columns: Sequence[str], verdict: str
) -> DataFrame:
    """Set ``verdict`` on still-valid rows whose key is in ``target`` or an earlier valid row.

    Surviving rows are joined back on ``intake_id``, so duplicate keys cannot skew the join.
    """
    has_key = all_not_null(key_columns)
    candidates = checked.filter("verdict IS NULL").select(*key_columns, "intake_id")
    candidates = candidates.unionByName(
        target.select(*key_columns), allowMissingColumns=True
    ).filter(has_key)
    first_per_key = candidates.groupBy(*key_columns).agg(
        F.min("intake_id").alias("intake_id"),
        every(col("intake_id").isNotNull()).alias("wins"),
    )
    joined = checked.join(
        first_per_key.filter("wins").drop(*key_columns), "intake_id", "left"
    )
    rejection = when(has_key & col("wins").isNull(), verdict)
    return materialize(
        joined.withColumn("verdict", coalesce("verdict", rejection)).drop("wins")
    )
