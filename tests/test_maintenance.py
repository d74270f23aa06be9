import pytest
from pyspark.sql.functions import lit

from procure_spark.audits.lake import source_lake_diff
from procure_spark.domains import PUR
from procure_spark.functions.times import format_year_month
from procure_spark.operators.survivors import get_latest_records
from procure_spark.plans.current import current_table, merge_current, repair_current
from procure_spark.plans.maintenance import backfill_by_month, compact, import_history
from procure_spark.sources.dataset import Dataset
from procure_spark.sources.silver import read_silver, with_partitions
from tests.support import at, exports, collect_sorted_rows

JANUARY = at("2025-01-10")
FEBRUARY = at("2025-02-10")
MARCH = at("2025-03-10")


@pytest.fixture
def history(spark):
    return exports(
        spark,
        PUR,
        "id last_updated batch_path landed_at order_value",
        (1, JANUARY, "a", FEBRUARY, "10"),
        (2, FEBRUARY, "a", FEBRUARY, "20"),
        (2, FEBRUARY, "a", FEBRUARY, "20"),
        (1, MARCH, "b", MARCH, "11"),
        (2, JANUARY, "b", MARCH, "19"),
    )


@pytest.fixture
def odd_history(spark):
    """Return synthetic rows for every combination of nulls, blanks and months, each duplicated."""
    timestamps = [
        None,
        at("1969-12-31"),
        JANUARY,
        at("2025-01-31 23:59:59.999999"),
        FEBRUARY,
        MARCH,
    ]
    rows = [
        (line_id, last_updated, path, landed_at, f"{last_updated} {path}")
        for line_id, count in [
            (None, 6),
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 4),
            (5, 5),
            (6, 6),
        ]
        for last_updated in timestamps[:count]
        for path in (None, "", "a")
        for landed_at in (None, JANUARY, FEBRUARY)
    ]
    return exports(
        spark, PUR, "id last_updated batch_path landed_at order_value", *rows * 2
    )


def test_import_removes_only_exact_duplicates(lake, odd_history, either_plan):
    history = odd_history.union(odd_history.withColumn("rate", lit("")))
    actual_df = import_history(lake, {PUR: history})[PUR]
    expected_df = with_partitions(history.distinct())
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert import_history(lake, {PUR: history.limit(0)})[PUR].isEmpty()


def test_backfill_deduplicates_by_load_and_id_across_partitions(
    lake, odd_history, either_plan
):
    with_load_df = odd_history.withColumn("load", format_year_month("landed_at"))
    expected_df = with_partitions(
        get_latest_records(with_load_df, ["load", "id"]).drop("load")
    )
    actual_df = backfill_by_month(lake, {PUR: odd_history})[PUR]
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert backfill_by_month(lake, {PUR: odd_history.limit(0)})[PUR].isEmpty()


def test_merge_rewrites_only_changed_partitions(lake, history):
    table = current_table(lake, PUR)
    updates_df = history.filter("batch_path = 'b'")
    merge_current(table, history.filter("batch_path = 'a'"))
    february_partition = table.partitions()["2025", "02"]

    merged_df = merge_current(table, updates_df)
    assert collect_sorted_rows(merged_df, "order_value month action") == [
        ("11", "03", "updated"),
        ("20", "02", "stale"),
    ]
    partitions = table.partitions()
    assert (
        partitions.keys() == {("2025", "02"), ("2025", "03")}
        and partitions["2025", "02"] == february_partition
    )

    merge_current(table, updates_df)
    assert table.partitions() == partitions


def test_compaction_drops_empty_partitions_and_is_idempotent(spark, lake, history):
    import_history(lake, {PUR: history})
    report = collect_sorted_rows(
        compact(lake, PUR), "month rows_before rows_after value_before value_after"
    )
    assert report == [("01", 2, 0, 29, 0), ("02", 1, 1, 20, 20), ("03", 1, 1, 11, 11)]
    assert spark.sql(f"SHOW PARTITIONS {lake.database}.pur").count() == 2
    assert compact(lake, PUR).filter("rows_before != rows_after").isEmpty()


def test_backfill_overwrites_previous_backfill(lake, history):
    for _ in range(2):
        backfill_by_month(lake, {PUR: history})
    assert read_silver(lake, PUR).count() == 4


def test_repair_leaves_only_pending_lines_and_persists_after_replay(
    spark, lake, odd_folder
):
    dataset = Dataset(spark, odd_folder)
    table = current_table(lake, PUR)

    def compute_diff():
        return source_lake_diff(
            dataset.all_lines(PUR), {PUR: table.read()}, dataset.cursor_ledger()
        )

    merge_current(table, dataset.exports(PUR))
    repair_current(table, dataset.lines(PUR), compute_diff())
    assert collect_sorted_rows(compute_diff().select("finding").distinct()) == [
        ("pending",)
    ]

    repaired_rows = collect_sorted_rows(table.read())
    merge_current(table, dataset.exports(PUR))
    assert collect_sorted_rows(table.read()) == repaired_rows
