"""Entry points that run the matching jobs on the dataset in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procure_spark.domains import GRN, PUR
from procure_spark.matching.clusters import build_document_chains, cluster_suppliers
from procure_spark.matching.items import find_similar_items
from procure_spark.matching.orphans import suggest_orders
from procure_spark.sources.dataset import Dataset


def supplier_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate supplier codes that were recorded under the same name."""
    return cluster_suppliers(Dataset(spark, data_dir).all_lines(PUR, GRN))


def purchase_document_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related requisitions, orders and receipts into chains, each forming one audit case."""
    return build_document_chains(Dataset(spark, data_dir).all_lines(PUR, GRN))


def similar_item_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of item codes with near-duplicate names, as candidates for merging."""
    return find_similar_items(Dataset(spark, data_dir).all_lines(), threshold)


def orphan_receipt_order_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely order line for each receipt left unmatched by reconciliation."""
    dataset = Dataset(spark, data_dir)
    return suggest_orders(dataset.lines(PUR), dataset.lines(GRN))
