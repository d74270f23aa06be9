"""Gold jobs that build the business views from the dataset in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from procure_spark.domains import GRN, PUR
from procure_spark.gold import masters, reconciliation, refresh, star, views
from procure_spark.plans.maintenance import append_history, import_history
from procure_spark.session import create_local_dataframe
from procure_spark.sources.dataset import Dataset, split_by_landing
from procure_spark.sources.lake import Lake

# Landing-time cutoff between the reconciliation's initial load and its incremental refresh.
REFRESH_FROM = datetime(2025, 7, 1)


def _publish_master(
    spark: SparkSession, data_dir: str, master: masters.Master
) -> DataFrame:
    feeds = Dataset(spark, data_dir).all_lines()
    return views.publish(masters.build_master(master, feeds), master.view)


def supplier_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one name per supplier code, from all order and receipt lines."""
    return _publish_master(spark, data_dir, masters.SUPPLIERS)


def department_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one name per department code, from all three feeds."""
    return _publish_master(spark, data_dir, masters.DEPARTMENTS)


def cost_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one name per cost code; cost projects and cost centres share a namespace."""
    return _publish_master(spark, data_dir, masters.COSTS)


def item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one pair of names per category and item code, from all three feeds."""
    return _publish_master(spark, data_dir, masters.ITEMS)


def item_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item master, refresh it incrementally and return it with change types."""
    initial, incremental = {}, {}
    for domain, history in Dataset(spark, data_dir).all_exports().items():
        initial[domain], incremental[domain] = split_by_landing(history)
    table = Lake.scratch(spark).table("item_master")
    existing = table.replace(masters.master_entries(masters.ITEMS, initial))
    return table.replace(masters.refresh_master(masters.ITEMS, existing, incremental))


def order_receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join order lines to receipts, attributing the value once per order and item."""
    dataset = Dataset(spark, data_dir)
    reconciled = reconciliation.reconcile(dataset.lines(PUR), dataset.lines(GRN))
    return views.publish(reconciled, views.RECONCILIATION_VIEW)


def reconciliation_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest versions, attributing the value once per order line."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_current_lines(
        dataset.exports(PUR), dataset.exports(GRN)
    )


def gold_views_over_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all views over append-only silver and query the reconciliation in SQL."""
    lake = Lake.scratch(spark)
    import_history(lake, Dataset(spark, data_dir).all_exports())
    views.publish_gold(lake)
    return spark.sql(f"SELECT * FROM {views.RECONCILIATION_VIEW}")


def gold_tables_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all five views from the latest versions; return the reconciliation."""
    lake = Lake.scratch(spark)
    import_history(lake, Dataset(spark, data_dir).all_exports())
    return views.store_gold(lake, "latest", attribute_by="line")[
        views.RECONCILIATION_VIEW
    ]


def persistent_views_across_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views once and collect metrics from another session after each of two loads."""
    histories = Dataset(spark, data_dir).all_exports()
    lake = Lake.scratch(spark)
    first_load, second_load = zip(*map(split_by_landing, histories.values()))

    append_history(lake, dict(zip(histories, first_load)))
    views.publish_gold(lake)
    analyst_session = views.create_analyst_session(lake)
    metrics = views.compute_view_metrics(analyst_session)
    metric_rows = [(1, *row) for row in metrics.collect()]

    append_history(lake, dict(zip(histories, second_load)))
    metric_rows += [
        (2, *row) for row in views.compute_view_metrics(analyst_session).collect()
    ]
    return create_local_dataframe(
        spark, metric_rows, f"load_no int, {metrics.schema.toDDL()}"
    )


def reconciliation_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reconciliation, refresh it incrementally and return only the change records."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    initial, incremental = zip(
        *(split_by_landing(dataset.exports(d), REFRESH_FROM) for d in (PUR, GRN))
    )
    refresh.store_reconciliation(lake, *initial)
    return refresh.refresh_reconciliation(lake, *incremental)


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dimension tables and the fact table; return the fact table."""
    return star.store_star_schema(
        Lake.scratch(spark), Dataset(spark, data_dir).all_lines()
    )
