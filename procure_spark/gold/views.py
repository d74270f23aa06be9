"""Publish the silver and gold layers as SQL views for analysts.

The views are persisted in the lake's catalog database. They are not materialized, so once published
they reflect every later load. The publishing session can also query them by unqualified name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from procure_spark.domains import DOMAINS, GRN, PUR, Domain
from procure_spark.gold import definitions
from procure_spark.gold.masters import ITEMS, MASTERS, build_master
from procure_spark.gold.reconciliation import reconcile
from procure_spark.operators.conform import union_all
from procure_spark.operators.skew import min_hot_rows
from procure_spark.session import FILE_CACHE_SETTING, shuffle_partitions
from procure_spark.sources.lake import Lake
from procure_spark.sources.silver import silver_schema, silver_table

RECONCILIATION_VIEW = "pur_grn"
VERSION_MODES = ("all", "latest")
SNAPSHOT_SUFFIX = "_snapshot"


def publish(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_aliases(
    lake: Lake, versions: str = "all", domains: Sequence[Domain] = DOMAINS
) -> dict[Domain, DataFrame]:
    """Publish an alias view for each silver table, creating an empty table if none exists.

    Silver stores a row for each load of a line. ``versions="all"`` exposes all of them, so a
    corrected line is counted twice; ``"latest"`` deduplicates to the latest record per id.
    """
    if versions not in VERSION_MODES:
        raise ValueError(f"versions must be one of {VERSION_MODES}, not {versions!r}")
    aliases = {}
    for domain in domains:
        table = silver_table(lake, domain)
        table.create_if_absent(silver_schema(domain))
        query = f"SELECT * FROM {table.entry.qualified_name}"
        if versions == "latest":
            query = definitions.latest_versions_sql(domain, table.entry.qualified_name)
        aliases[domain] = lake.create_view(domain.alias_view, query)
    return aliases


def publish_gold(
    lake: Lake, versions: str = "all", attribute_by: str = "order_item"
) -> dict[str, DataFrame]:
    """Publish the aliases and the five business views over them; return the latter by name."""
    publish_aliases(lake, versions)
    aliases = {domain: lake.qualified(domain.alias_view) for domain in DOMAINS}
    queries = {
        master.view: definitions.master_list_sql(master, aliases) for master in MASTERS
    }
    queries[RECONCILIATION_VIEW] = definitions.reconciliation_sql(
        [aliases[PUR], aliases[GRN]],
        [silver_table(lake, domain).entry.qualified_name for domain in (PUR, GRN)],
        attribute_by,
        shuffle_partitions(lake.spark),
        min_hot_rows(lake.spark),
    )
    return {name: lake.create_view(name, query) for name, query in queries.items()}


def store_gold(
    lake: Lake, versions: str = "all", attribute_by: str = "order_item"
) -> dict[str, DataFrame]:
    """Materialize each business view as a ``<view>_snapshot`` table; return them by view name.

    Dashboards can read the snapshots without ranking and joining silver again. In ``"latest"``
    mode the aliases are deduplicated and snapshotted once, then reused by all five views.
    """

    def write_snapshots(views: dict[str, DataFrame]) -> list[DataFrame]:
        tables = {name + SNAPSHOT_SUFFIX: df for name, df in views.items()}
        return list(lake.replace_tables(tables).values())

    feeds = publish_aliases(lake, versions)
    if versions == "latest":
        feeds = dict(
            zip(feeds, write_snapshots({d.alias_view: df for d, df in feeds.items()}))
        )
    views = {master.view: build_master(master, feeds) for master in MASTERS}
    views[RECONCILIATION_VIEW] = reconcile(feeds[PUR], feeds[GRN], attribute_by)
    return dict(zip(views, write_snapshots(views)))


def create_analyst_session(lake: Lake) -> SparkSession:
    """Create a session on the lake's database that has no temp views and sees every new load."""
    session = lake.spark.newSession()
    session.conf.set(FILE_CACHE_SETTING, "0")
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions(lake.spark))
    session.catalog.setCurrentDatabase(lake.database)
    return session


def compute_view_metrics(spark: SparkSession) -> DataFrame:
    """Return one row of metrics for each of the eight views, to verify they reflect a new load.

    ``name_length`` is the total length of the names in a master list. ``last_receipt`` and
    ``receipt_numbers`` apply only to the reconciliation.
    """
    metrics_by_view = {domain.alias_view: [] for domain in DOMAINS}
    for master in MASTERS:
        metrics_by_view[master.view] = [
            f"coalesce(sum(length({master.names[-1]})), 0) AS name_length"
        ]
    metrics_by_view[RECONCILIATION_VIEW] = [
        "max(grn_date) AS last_receipt",
        "count(DISTINCT grn_number) AS receipt_numbers",
    ]
    report = None
    for view, metric_exprs in metrics_by_view.items():
        columns = ", ".join(
            [f"'{view}' AS view_name", "count(*) AS row_count", *metric_exprs]
        )
        metrics = spark.sql(f"SELECT {columns} FROM {view}")
        report = (
            metrics
            if report is None
            else report.unionByName(metrics, allowMissingColumns=True)
        )
    return report


def union_masters(views: dict[str, DataFrame]) -> DataFrame:
    """Union the four master views into a common schema. Only items have a category."""
    master_dfs = []
    for master in MASTERS:
        category_code = lit("")
        category_name = lit(None).cast("string")
        if master is ITEMS:
            category_code = col(master.codes[0])
            category_name = col(master.names[0])
        master_dfs.append(
            views[master.view].select(
                lit(master.kind).alias("master"),
                category_code.alias("category_code"),
                col(master.codes[-1]).alias("code"),
                category_name.alias("category_name"),
                col(master.names[-1]).alias("name"),
            )
        )
    return union_all(master_dfs)
