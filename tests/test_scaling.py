"""Test scan pruning, shuffle volume and skew handling when one key has a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.classic.dataframe import DataFrame

from procure_spark.domains import GRN, PUR
from procure_spark.gold.masters import SUPPLIERS, master_entries
from procure_spark.gold.reconciliation import reconcile
from procure_spark.gold.views import publish_aliases, publish_gold
from procure_spark.operators.ordered import position, scan_groups
from procure_spark.operators.skew import HotKeys, lookup
from procure_spark.plans.extract import next_page
from procure_spark.plans.maintenance import backfill_by_month, import_history
from procure_spark.plans.reextract import lines_in_damaged_ranges, reextract_damaged
from procure_spark.session import materialize
from procure_spark.sources.dataset import Dataset
from procure_spark.sources.ledger import Cursor
from procure_spark.sources.silver import history_schema
from tests.support import at, get_dataset_path

ROWS = 60_000


@pytest.fixture
def data(spark):
    return Dataset(spark, get_dataset_path("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written during the test."""
    written_dfs, get_writer = [], DataFrame.write.fget

    def record_write(df):
        written_dfs.append(df)
        return get_writer(df)

    monkeypatch.setattr(DataFrame, "write", property(record_write))
    return written_dfs


@pytest.fixture
def skewed(spark):
    return spark.range(ROWS).withColumn("key", expr("string(if(id % 3 = 0, 0, id))"))


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition. The hash prevents column pruning."""
    tagged_df = df.withColumns(
        {"task": spark_partition_id(), "hash": xxhash64(*df.columns)}
    )
    partition_stats = (
        tagged_df.groupBy("task").agg(F.count("*"), F.max("hash")).collect()
    )
    counts = [count for _, count, _ in partition_stats]
    return max(counts) / sum(counts)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE))


def count_shuffled_rows(df, holding=""):
    """Run ``df`` and count shuffled rows, optionally only in shuffles with column ``holding``."""

    def count_in_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        children = node.children()
        count = sum(count_in_subtree(children.apply(i)) for i in range(children.size()))
        if node_type == "ShuffleExchangeExec" and holding in node.output().toString():
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def make_export_history(domain, df, **columns):
    """Build one export row per input row from SQL expressions, leaving other columns null."""
    expressions = {"id": "id", **columns}
    schema = history_schema(domain)
    values = [expr(expressions.get(f.name, "NULL")).cast(f.dataType) for f in schema]
    return df.select(values).toDF(*schema.names)


def count_rows_per_file(df):
    files_df = df.select(input_file_name().alias("file"))
    return [count for _, count in files_df.groupBy("file").count().collect()]


def test_page_bounds_are_pushed_down_and_backlog_is_not_shuffled(data, plan_of):
    cursor = Cursor(at("2025-06-01"), 7)
    page_plan = plan_of(next_page(data, PUR, cursor, row_limit=10))
    assert "GreaterThanOrEqual(last_updated,2025-06-01" in page_plan
    assert "LessThanOrEqual(last_updated," in page_plan
    assert count_shuffles(plan_of(next_page(data, PUR, cursor, row_limit=None))) == 0


def test_master_list_prunes_columns_and_preaggregates_before_single_shuffle(
    data, plan_of
):
    plan = plan_of(master_entries(SUPPLIERS, data.all_lines()))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<supplier_code:string,supplier_name:string>"
    }
    assert "partial_min" in plan
    assert count_shuffles(plan) == 1


def test_reconciliation_shuffles_each_side_once(data, plan_of, unmerged_shuffles):
    assert count_shuffles(plan_of(reconcile(data.lines(PUR), data.lines(GRN)))) == 2


def test_latest_view_prunes_columns_and_deduplicates_before_shuffle(
    lake, data, plan_of
):
    import_history(lake, data.all_exports(PUR))
    plan = plan_of(publish_aliases(lake, "latest")[PUR].select("rate"))
    assert "supplier_name" not in re.search("ReadSchema: (.*)", plan)[1]
    assert "row_number(), 1, Partial" in plan


def test_import_shuffles_and_sorts_once(lake, data, plan_of, written):
    import_history(lake, data.all_exports(PUR))
    plan = plan_of(written[0].sortWithinPartitions("year", "month"))
    assert count_shuffles(plan) == 1
    assert len(re.findall(r"^\(\d+\) Sort$", plan, flags=re.MULTILINE)) == 1


def test_backfill_shuffles_full_rows_once(lake, data, plan_of, written):
    backfill_by_month(lake, data.all_exports(PUR))
    assert count_shuffles(plan_of(written[0])) == 1


@pytest.mark.parametrize("rebuild", [import_history, backfill_by_month])
def test_rebuild_splits_skewed_month_and_limits_small_files(
    skewed, lake, unmerged_shuffles, rebuild
):
    history_df = make_export_history(
        PUR, skewed, last_updated="make_date(2025, key % 11 + 1, 1)"
    )
    rows_per_file = count_rows_per_file(rebuild(lake, {PUR: history_df})[PUR])
    assert sum(rows_per_file) == ROWS and max(rows_per_file) < ROWS / 8
    assert len(rows_per_file) < 16 + 11


def test_import_distributes_versions_of_hot_key_across_files(
    skewed, lake, unmerged_shuffles
):
    history_df = make_export_history(PUR, skewed, id="key", batch_path="id")
    rows_per_file = count_rows_per_file(import_history(lake, {PUR: history_df})[PUR])
    assert sum(rows_per_file) == ROWS and max(rows_per_file) < ROWS / 8


def test_import_deduplicates_before_shuffle(skewed, lake, plan_of, written):
    imported_df = import_history(
        lake, {PUR: make_export_history(PUR, skewed, id="key")}
    )[PUR]
    assert imported_df.count() == ROWS * 2 // 3 + 1
    assert "row_number(), 1, Partial" in plan_of(written[0])


def test_backfill_drops_old_versions_of_hot_key_before_shuffle(skewed, lake, written):
    history_df = make_export_history(
        PUR,
        skewed,
        id="key",
        batch_path="id",
        last_updated="make_date(2025, id % 11 + 1, 1)",
    )
    assert backfill_by_month(lake, {PUR: history_df})[PUR].count() == ROWS * 2 // 3 + 1
    assert count_shuffled_rows(written[0]) < 0.7 * ROWS


@pytest.fixture
def one_batch_lost(spark):
    """Return lines (one per minute), exports missing one 500-row batch, and the full ledger."""
    history_df = make_export_history(
        PUR,
        spark.range(ROWS),
        item_name="id",
        batch_path="id DIV 500",
        last_updated="TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 1 MINUTE",
    )
    history_df = materialize(history_df)
    ledger_df = history_df.groupBy(lit("PUR").alias("domain"), "batch_path").agg(
        F.max("last_updated").alias("last_ts"),
        F.max("id").alias("last_id"),
        F.count("*").alias("record_count"),
    )
    return (
        {PUR: history_df.select(*PUR.columns)},
        {PUR: history_df.filter("batch_path != '23'")},
        ledger_df,
    )


def test_range_lookup_shuffles_only_lines_near_damaged_batch(
    one_batch_lost, unmerged_shuffles
):
    affected_df = lines_in_damaged_ranges(*one_batch_lost)
    assert affected_df.count() == 500
    assert count_shuffled_rows(affected_df) < 1_000


def test_reextract_filters_full_rows_before_shuffle(
    lake, one_batch_lost, unmerged_shuffles, written
):
    assert reextract_damaged(lake, *one_batch_lost).batches[PUR].rows == 500
    assert count_shuffled_rows(written[0], holding="item_name") == 500


def test_unsalted_join_produces_skewed_partition(skewed, unmerged_shuffles):
    assert (
        get_max_partition_fraction(skewed.join(skewed.groupBy("key").count(), "key"))
        > 1 / 3
    )


def test_lookup_distributes_hot_key(skewed, unmerged_shuffles):
    assert (
        get_max_partition_fraction(
            lookup(skewed, skewed.groupBy("key").count(), ["key"])
        )
        < 1 / 8
    )


def test_scan_groups_distributes_hot_key(skewed, unmerged_shuffles):
    assert (
        get_max_partition_fraction(
            scan_groups(skewed, ["key"], ["id"], {"n": position()})
        )
        < 1 / 8
    )


def test_reconciliation_distributes_blanket_order_receipts(
    spark, skewed, unmerged_shuffles
):
    def make_lines(domain, keyed_df):
        null_columns = {
            f.name: lit(None).cast(f.dataType) for f in domain.schema if f.name != "id"
        }
        order_col = domain.name_of("order_number")
        return keyed_df.withColumns(
            {**null_columns, order_col: col("key"), "item_code": lit("A")}
        )

    orders_df = make_lines(PUR, spark.range(ROWS).withColumn("key", expr("string(id)")))
    assert (
        get_max_partition_fraction(reconcile(orders_df, make_lines(GRN, skewed)))
        < 1 / 8
    )


@pytest.mark.parametrize("crowded", [PUR, GRN], ids=["orders", "receipts"])
def test_catalog_view_handles_skew_introduced_after_publishing(
    lake, skewed, unmerged_shuffles, crowded
):
    def make_history(domain):
        null_columns = {
            f.name: lit(None).cast(f.dataType) for f in history_schema(domain)[1:]
        }
        order_number = col("key" if domain is crowded else "id").cast("string")
        join_keys = {
            domain.name_of("order_number"): order_number,
            "item_code": lit("A"),
        }
        return skewed.withColumns(null_columns | join_keys).drop("key")

    publish_gold(lake)
    import_history(lake, {domain: make_history(domain) for domain in (PUR, GRN)})
    assert get_max_partition_fraction(lake.spark.table("pur_grn")) < 1 / 8


def test_catalog_view_detects_hot_keys_without_reshuffling_other_keys(
    lake, skewed, unmerged_shuffles
):
    orders_df = make_export_history(PUR, skewed, order_number="id", item_code="'A'")
    receipts_df = make_export_history(
        GRN, skewed, purchase_order_number="key", item_code="'A'"
    )
    import_history(lake, {PUR: orders_df, GRN: receipts_df})
    assert 2 * ROWS <= count_shuffled_rows(publish_gold(lake)["pur_grn"]) < 2.2 * ROWS


def test_key_with_small_row_fraction_is_hot_if_it_exceeds_partition_size(
    spark, small_keys_are_hot, unmerged_shuffles
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    df = spark.range(100_000).selectExpr("if(id < 60000, id % 1500, id) AS key")
    hot_keys = HotKeys.find(df, ["key"])
    assert len(hot_keys.shares) == 1_500 and max(hot_keys.shares.values()) < 0.001
    assert df.filter(hot_keys.salts(5_000) > 1).count() == 60_000
