"""Validation and write jobs for the source tables in ``data_dir``. Inputs are not modified."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from procure_spark.domains import GRN, PUR
from procure_spark.rules import violations, writes
from procure_spark.sources.dataset import Dataset
from procure_spark.sources.lake import Lake

BATCH_TIME = datetime(2026, 1, 2)


def column_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming receipt values that violate their column's declared type."""
    return violations.find_type_violations(Dataset(spark, data_dir).intake(GRN), GRN)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing and duplicate ids that incoming receipt lines would introduce."""
    dataset = Dataset(spark, data_dir)
    return violations.primary_key_violations(
        dataset.lines(GRN), dataset.intake(GRN), GRN
    )


def natural_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys of incoming receipts that are duplicated or already in the table."""
    dataset = Dataset(spark, data_dir)
    return violations.natural_key_violations(
        dataset.lines(GRN), dataset.intake(GRN), GRN
    )


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next ids in the receipt table's sequence to incoming lines without one."""
    dataset = Dataset(spark, data_dir)
    columns = ["intake_id", "id", "grn_number"]
    incoming = dataset.intake(GRN).select(*columns)
    return writes.assign_missing_ids(dataset.lines(GRN), incoming).select(*columns)


def stamped_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending inserts and updates to the order table, then save and return the result."""
    dataset = Dataset(spark, data_dir)
    updated = writes.apply_writes(dataset.lines(PUR), dataset.writes(PUR), PUR)
    return Lake.scratch(spark).table(PUR.source_table).replace(updated)


def natural_key_upsert(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Upsert incoming receipt lines by natural key, then save and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    result = writes.upsert_by_natural_key(
        dataset.lines(GRN), dataset.intake(GRN), GRN, batch_time
    )
    tables = {GRN.source_table: result.table, "grn_skipped": result.skipped}
    return Lake.scratch(spark).replace_tables(tables)[GRN.source_table]


def constrained_insert(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Save the receipt table with valid rows inserted, quarantine the rest and return verdicts."""
    dataset = Dataset(spark, data_dir)
    result = writes.insert_checked(
        dataset.lines(GRN), dataset.intake(GRN), GRN, batch_time
    )
    tables = {GRN.source_table: result.table, "grn_quarantine": result.quarantine}
    Lake.scratch(spark).replace_tables(tables)
    return result.verdicts
