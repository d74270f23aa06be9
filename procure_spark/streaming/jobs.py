"""Streaming jobs that run on a replay of the export history in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procure_spark.domains import GRN, ISSUE, PUR
from procure_spark.operators.survivors import RECENCY_ORDER
from procure_spark.sources.dataset import Dataset
from procure_spark.sources.lake import Lake
from procure_spark.sources.silver import PARTITION_COLUMNS
from procure_spark.streaming.change_log import read_change_log, start_change_log
from procure_spark.streaming.matches import read_matches, start_matching
from procure_spark.streaming.replay import replay
from procure_spark.streaming.suppliers import read_supplier_list, start_supplier_list
from procure_spark.streaming.totals import read_daily_totals, start_daily_totals


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated change log with one row per version of each issue line."""
    lake = Lake.scratch(spark)
    histories = Dataset(spark, data_dir).all_exports(ISSUE)
    replay(
        lake,
        histories,
        lambda s: start_change_log(lake, ISSUE, s[ISSUE], available_now=False),
    )
    versions = read_change_log(lake, ISSUE)
    return versions.select(
        "id", "last_updated", *PARTITION_COLUMNS, "batch_path", "quantity", "value"
    )


def stream_supplier_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier list incrementally from the order and receipt feeds."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    columns = ["supplier_code", "supplier_name", "last_updated", "landed_at"]
    histories = {
        domain: dataset.exports(domain).select(*columns) for domain in (PUR, GRN)
    }
    replay(
        lake,
        histories,
        lambda streams: start_supplier_list(lake, streams, available_now=False),
    )
    return read_supplier_list(lake)


def stream_receipt_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily receipt totals, retracting versions superseded by corrections."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    columns = [
        "id",
        *RECENCY_ORDER,
        "grn_date",
        "currency_code",
        "net_amount",
        "landed_at",
    ]
    histories = {GRN: dataset.exports(GRN).select(*columns)}
    replay(
        lake, histories, lambda s: start_daily_totals(lake, s[GRN], available_now=False)
    )
    return read_daily_totals(lake)


def stream_order_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to receipts as soon as both sides have landed."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    histories = {
        PUR: dataset.exports(PUR).select(
            "id", "order_number", "item_code", "landed_at"
        ),
        GRN: dataset.exports(GRN).select(
            "id", "purchase_order_number", "item_code", "landed_at"
        ),
    }
    replay(
        lake,
        histories,
        lambda s: start_matching(lake, s[PUR], s[GRN], available_now=False),
    )
    return read_matches(lake)
