"""Job entry points that run the audits on the dataset in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procure_spark.audits import codes, exports, lake, landing, reconciliation
from procure_spark.domains import GRN, PUR
from procure_spark.plans.increment import SCHEDULED_ROW_LIMIT
from procure_spark.sources.dataset import Dataset


def cursor_backlog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's cursor, backlog in rows and scheduled runs, and unreachable row count."""
    dataset = Dataset(spark, data_dir)
    return lake.backlog_status(
        dataset.all_lines(), dataset.cursor_ledger(), SCHEDULED_ROW_LIMIT
    )


def source_lake_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes the cursor misses: deletes, late commits, null timestamps and silent updates."""
    dataset = Dataset(spark, data_dir)
    return lake.source_lake_diff(
        dataset.all_lines(), dataset.all_exports(), dataset.cursor_ledger()
    )


def ledger_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, truncated and unrecorded batches, with the values needed to repair them."""
    dataset = Dataset(spark, data_dir)
    return lake.find_ledger_discrepancies(
        dataset.all_exports(), dataset.cursor_ledger()
    )


def bronze_landing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, bytes, records and malformed records in each landing folder."""
    return landing.landing_stats(Dataset(spark, data_dir).bronze_files())


def bronze_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when columns were added, dropped or reordered in each feed's files."""
    return landing.detect_header_drift(Dataset(spark, data_dir).bronze_files())


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that replay previously exported row versions and count value mismatches."""
    return exports.replayed_batches(Dataset(spark, data_dir).all_exports())


def landing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and the number of changes that arrived out of order."""
    return exports.ingestion_lag_stats(Dataset(spark, data_dir).all_exports())


def superseded_version_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much reports on append-only silver tables overstate row counts and amounts."""
    return exports.superseded_overcount(Dataset(spark, data_dir).all_exports())


def master_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with multiple names and report the longest and the most frequent name."""
    return codes.find_name_conflicts(Dataset(spark, data_dir).all_lines())


def master_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes duplicated in the master lists because of differences in case or padding."""
    return codes.find_code_variants(Dataset(spark, data_dir).all_lines())


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the three source tables."""
    return codes.profile_columns(Dataset(spark, data_dir).all_lines())


def join_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys on which the reconciliation duplicates receipts or drops order values."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.key_fanout(dataset.lines(PUR), dataset.lines(GRN))


def receipts_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List receipts that the reconciliation drops, with the reason no order line matches."""
    dataset = Dataset(spark, data_dir)
    output_columns = [
        "id",
        "purchase_order_number",
        "item_code",
        "supplier_code",
        "net_amount",
    ]
    return reconciliation.explain_orphans(
        dataset.lines(PUR), dataset.lines(GRN).select(*output_columns)
    )
