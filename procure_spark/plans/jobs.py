"""Extract, load and table maintenance jobs for the dataset in ``data_dir``.

Each job runs in a new, isolated lake and returns the results read back from it.
"""

from __future__ import annotations

import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, regexp_replace, row_number

from procure_spark.audits.lake import source_lake_diff
from procure_spark.domains import DOMAINS, GRN, ISSUE, PUR, Domain, configured_domains
from procure_spark.functions.times import timestamp_literal, format_year_month
from procure_spark.gold.views import publish_aliases, publish_gold, union_masters
from procure_spark.operators.conform import conformed_columns, union_feeds, union_all
from procure_spark.operators.skew import lookup_stored
from procure_spark.plans import drills, maintenance
from procure_spark.plans.current import current_table, merge_current, repair_current
from procure_spark.plans.extract import extract, plan_pages, read_batch
from procure_spark.plans.increment import (
    raise_on_failure,
    run_increment,
    with_silver_sizes,
)
from procure_spark.plans.load import load_folder
from procure_spark.plans.reextract import reextract_damaged, prefilter_by_timestamps
from procure_spark.plans.requests import run_request, validate_requests
from procure_spark.session import run_concurrently
from procure_spark.sources.bronze import read_csv, restore_files, write_csv
from procure_spark.sources.changes import SparkTables
from procure_spark.sources.dataset import Dataset, split_by_landing
from procure_spark.sources.lake import Lake
from procure_spark.sources.ledger import CURSOR_ORDER, cursor_ledger, get_latest_cursors
from procure_spark.sources.silver import PARTITION_COLUMNS, read_silver, silver_table
from procure_spark.streaming.bookmark import load_new_files

logger = logging.getLogger(__name__)

# An additional feed, in the format of the config file passed to the CLI as ``--feeds``.
SALES_FEED = {
    "name": "SALES",
    "source_table": "orders",
    "columns": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
    "id_column": "o_orderkey",
    "stamp_column": "o_orderdate",
    "target_database": "Sales_Silver",
    "target_table": "Customer_Orders",
    "alias": "sales_daily_main",
}
FIRST_SALES_RUN_AT = datetime(1999, 1, 1)


def extract_page_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each feed's next page to CSV and join its rows to the new ledger record."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.lake_with_ledger()

    def extract_page(domain: Domain) -> DataFrame:
        batch = extract(lake, dataset, domain)
        path = lit(batch.path).cast("string").alias("batch_path")
        return read_batch(lake, domain, batch).select(
            path, "id", "last_updated", "item_name"
        )

    pages = union_all(run_concurrently(spark, extract_page, DOMAINS))
    # Each window partition is a single page, so its size is bounded by the row limit.
    position = row_number().over(
        Window.partitionBy("batch_path").orderBy(*CURSOR_ORDER)
    )
    return pages.join(cursor_ledger(lake).read(), "batch_path").select(
        "domain",
        position.cast("bigint").alias("position"),
        "id",
        "last_updated",
        "item_name",
        "last_ts",
        "last_id",
        "record_count",
    )


def extract_backlog_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all pending receipt lines in a single run and read the batch back."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.lake_with_ledger()
    batch = extract(lake, dataset, GRN, row_limit=None)
    logger.info(
        "landed %d rows in %d files of %d bytes", batch.rows, batch.files, batch.bytes
    )
    return read_batch(lake, GRN, batch)


def backlog_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor range of each page of an initial extract, for a parallel backfill."""
    return plan_pages(Dataset(spark, data_dir).all_lines())


def bronze_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full order table to CSV and read it back losslessly."""
    folder = Lake.scratch(spark).path("dumps", PUR.name)
    write_csv(Dataset(spark, data_dir).lines(PUR), folder)
    return read_csv(spark, folder, PUR.schema)


def _archived_files(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    archive = Dataset(spark, data_dir).bronze_files()
    return archive.filter(col("file_path").startswith(f"{domain.name}/"))


def _load_in_instalments(spark: SparkSession, data_dir: str, domain: Domain) -> Lake:
    lake = Lake.scratch(spark)
    for file_batch in split_by_landing(_archived_files(spark, data_dir, domain)):
        restore_files(lake, file_batch)
        load_new_files(lake, domain)
    return lake


def bronze_to_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived order files into a partitioned catalog table, deduplicated by id."""
    lake = Lake.scratch(spark)
    restore_files(lake, _archived_files(spark, data_dir, PUR))
    logger.info("%s: %s", PUR.name, load_folder(lake, PUR))
    return read_silver(lake, PUR).select(*PUR.columns, *PARTITION_COLUMNS)


def silver_bookmarked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load receipt files incrementally, each exactly once, until a run finds no new files."""
    lake = _load_in_instalments(spark, data_dir, GRN)
    load_new_files(lake, GRN)
    return read_silver(lake, GRN).select(*GRN.columns, *PARTITION_COLUMNS)


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load issue files with an evolving schema and return each issue with its store code."""
    issues = read_silver(_load_in_instalments(spark, data_dir, ISSUE), ISSUE)
    if "store_code" not in issues.columns:
        issues = issues.withColumn("store_code", lit(None).cast("string"))
    return issues.select(*ISSUE.columns, "store_code", *PARTITION_COLUMNS)


def daily_increment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load for all feeds and report the stored rows and remaining backlog."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.lake_with_ledger()
    report = with_silver_sizes(run_increment(lake, dataset), lake)

    cursors = get_latest_cursors(cursor_ledger(lake).read(), DOMAINS)
    pending = {
        domain: dataset.rows_after(domain, cursor) for domain, cursor in cursors.items()
    }
    backlog = (
        union_feeds(pending, lambda _: [])
        .groupBy("domain")
        .agg(count("*").alias("rows_left"))
    )
    return (
        report.join(backlog, "domain", "left")
        .fillna({"rows_left": 0})
        .select(
            "domain",
            "status",
            "has_new_data",
            "record_count",
            "last_ts",
            "last_id",
            "silver_rows",
            "silver_partitions",
            "rows_left",
        )
    )


def increment_failure_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject failures into the order extract and receipt load to show that issues still load."""
    lake = Lake.scratch(spark)
    report = drills.run_with_failures(
        lake, Dataset(spark, data_dir), cannot_land=PUR, cannot_load=GRN
    )
    return with_silver_sizes(report, lake).select(
        "domain",
        "status",
        "failed_stage",
        "record_count",
        "last_ts",
        "last_id",
        "silver_rows",
        "error",
    )


def increment_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash at each stage of the order run to show that lines load exactly once."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.lake_with_ledger()
    lake.files.make_folder(lake.path("bronze"))
    drills.run_with_crashes(lake, dataset, PUR)

    bronze = read_csv(spark, lake.path("bronze"), PUR.schema)
    bronze_counts = bronze.groupBy("id").agg(count("*").alias("bronze_copies"))
    return (
        read_silver(lake, PUR)
        .join(bronze_counts, "id", "left")
        .select(
            "id",
            "order_number",
            "order_value",
            "last_updated",
            *PARTITION_COLUMNS,
            "bronze_copies",
        )
    )


def source_to_gold_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full load from source through bronze and silver to the gold master lists."""
    lake = Lake.scratch(spark)
    raise_on_failure(run_increment(lake, Dataset(spark, data_dir), row_limit=None))
    return union_masters(publish_gold(lake))


def configured_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a config-defined feed on a growing source and return rows with their batch metadata."""
    domains = configured_domains([SALES_FEED])
    feed, lake = domains[-1], Lake.scratch(spark)
    lake.take_over_from_scratch(silver_table(lake, feed))

    all_rows = Dataset(spark, data_dir).lines(feed)
    initial_rows = all_rows.filter(
        col(feed.stamp_column) < timestamp_literal(FIRST_SALES_RUN_AT)
    )
    request = json.dumps({"processes": [{"process": feed.name}]})
    for source in (initial_rows, all_rows, all_rows):
        raise_on_failure(
            run_request(lake, SparkTables({feed: source}), request, domains, None)
        )

    loaded = publish_aliases(lake, domains=[feed])[feed]
    batch_dir = regexp_replace("batch_path", "/[^/]*$", "")
    records = lookup_stored(
        loaded.withColumn("batch_path", batch_dir),
        cursor_ledger(lake).read(),
        ["batch_path"],
    )
    return records.select(*feed.columns, *PARTITION_COLUMNS, "last_id", "record_count")


def lost_batch_reextract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract lost or truncated batches and flag the lines that were missing from the lake."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.lake_with_ledger()
    histories = dataset.all_exports()
    result = reextract_damaged(
        lake, dataset.all_lines(), histories, cursor_ledger(lake).read()
    )

    version_key = ["domain", "id", "last_updated"]
    exported = union_feeds(
        histories, lambda _: [*version_key[1:], lit(False).alias("was_missing")]
    )
    existing = (
        prefilter_by_timestamps(exported, result.lines)
        .join(result.lines, version_key, "semi")
        .distinct()
    )
    landed = {
        domain: read_batch(lake, domain, batch)
        for domain, batch in result.batches.items()
    }
    rows = union_feeds(
        landed,
        lambda domain: [*version_key[1:], *conformed_columns(domain, ["amount"])],
    )
    matched = rows.join(result.lines, version_key)
    return matched.join(existing, version_key, "left").fillna({"was_missing": True})


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each run request into its domains and flag invalid entries."""
    return validate_requests(Dataset(spark, data_dir).run_requests())


def silver_backfill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all silver tables from the export history, as if it had been loaded monthly."""
    histories = Dataset(spark, data_dir).all_exports()
    tables = maintenance.backfill_by_month(Lake.scratch(spark), histories)
    common_cols = [
        format_year_month("landed_at").alias("load_month"),
        "id",
        "last_updated",
        "batch_path",
    ]
    return union_feeds(
        tables,
        lambda domain: [
            *common_cols,
            *conformed_columns(domain, ["amount"]),
            *PARTITION_COLUMNS,
        ],
    )


def silver_merge_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later order versions into a stored current-state table."""
    initial_rows, updates = split_by_landing(Dataset(spark, data_dir).exports(PUR))
    table = current_table(Lake.scratch(spark), PUR)
    merge_current(table, initial_rows)
    return merge_current(table, updates).select(
        "id",
        "order_value",
        "bal_qty",
        "last_updated",
        "batch_path",
        *PARTITION_COLUMNS,
        "action",
    )


def current_state_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored receipts with source deletes and updates that the cursor cannot detect."""
    dataset = Dataset(spark, data_dir)
    table = current_table(Lake.scratch(spark), GRN)
    stored = merge_current(table, dataset.exports(GRN))
    diff = source_lake_diff(
        dataset.all_lines(GRN), {GRN: stored}, dataset.cursor_ledger()
    )
    return repair_current(table, dataset.lines(GRN), diff).select(
        "id",
        "grn_number",
        "challan_qty",
        "net_amount",
        "last_updated",
        *PARTITION_COLUMNS,
        "repaired",
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the issue history and report each partition's totals before and after."""
    lake = Lake.scratch(spark)
    maintenance.import_history(lake, Dataset(spark, data_dir).all_exports(ISSUE))
    return maintenance.compact(lake, ISSUE)
