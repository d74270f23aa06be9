from itertools import product
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from procure_spark.domains import GRN, ISSUE, PUR
from procure_spark.sources import tables
from procure_spark.sources.silver import history_schema
from procure_spark.sources.tables import LakeTable
from procure_spark.streaming.change_log import read_change_log, start_change_log
from procure_spark.streaming.jobs import stream_distinct_versions
from procure_spark.streaming.matches import (
    read_matches,
    start_matching,
    get_waiting_lines_table,
)
from procure_spark.streaming.replay import read_export_stream
from procure_spark.streaming.suppliers import (
    SUPPLIERS_TABLE,
    read_supplier_list,
    start_supplier_list,
)
from procure_spark.streaming.totals import read_daily_totals, start_daily_totals
from tests.support import at, exports, records, reset_progress, collect_sorted_rows

T1 = at("2025-01-01")
T2 = at("2025-02-01")
T3 = at("2025-03-01")


def feed(lake, domain):
    return read_export_stream(lake, domain, history_schema(domain))


def append_to_feed(lake, domain, columns, *rows):
    batch_df = exports(lake.spark, domain, columns, *rows)
    batch_df.write.mode("append").parquet(lake.path("feeds", domain.name))


@pytest.fixture
def run_twice(monkeypatch):
    """Return a runner that fails a micro-batch between write and commit, then retries it."""

    def fail_after(write):
        def write_then_fail(*args, **kwargs):
            write(*args, **kwargs)
            raise OSError("stopped before the commit")

        return write_then_fail

    def fail_then_retry(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            for method in ("append", "replace"):
                patch.setattr(LakeTable, method, fail_after(getattr(LakeTable, method)))
            start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_then_retry


def test_change_log_deduplicates_versions(spark, folder):
    columns = ["id", "last_updated", "batch_path", "quantity", "value"]
    source_rows = {
        tuple(row[name] for name in columns) for row in records(folder, "issue_exports")
    }
    log_rows = stream_distinct_versions(spark, folder).collect()
    assert sorted(row[:2] for row in log_rows) == sorted(
        {source[:2] for source in source_rows}
    )
    for row in log_rows:
        assert tuple(row[name] for name in columns) in source_rows
        assert f"{row.year}-{row.month}" == f"{row.last_updated:%Y-%m}"


def test_change_log_is_idempotent_on_batch_retry(lake, run_twice):
    for rows in ([(1, T2, "a")], [(1, T2, "b"), (1, T1, "b")]):
        append_to_feed(lake, ISSUE, "id last_updated batch_path", *rows)
        run_twice(lambda: start_change_log(lake, ISSUE, feed(lake, ISSUE)))
    log_df = read_change_log(lake, ISSUE)
    assert collect_sorted_rows(log_df, "last_updated batch_path") == [
        (T1, "b"),
        (T2, "a"),
    ]


def test_daily_totals_apply_corrections_once_and_ignore_stale_versions(lake, run_twice):
    columns = "id last_updated batch_path grn_date net_amount"
    append_to_feed(lake, GRN, columns, (1, T1, "a", T1, "10"), (2, T2, "a", T2, "5"))
    start_daily_totals(lake, feed(lake, GRN)).awaitTermination()
    assert collect_sorted_rows(read_daily_totals(lake), "day net_total") == [
        (T1.date(), 10),
        (T2.date(), 5),
    ]

    append_to_feed(lake, GRN, columns, (1, T3, "b", T2, "12"), (2, T1, "b", T1, "99"))
    run_twice(lambda: start_daily_totals(lake, feed(lake, GRN)))
    assert collect_sorted_rows(read_daily_totals(lake)) == [(T2.date(), None, 2, 17)]

    reset_progress(lake)
    append_to_feed(lake, GRN, columns, (3, T3, "c", T2, "100"))
    start_daily_totals(lake, feed(lake, GRN)).awaitTermination()
    assert collect_sorted_rows(read_daily_totals(lake)) == [(T2.date(), None, 3, 117)]


def test_matching_buffers_unmatched_lines_and_handles_out_of_order_arrivals(
    lake, run_twice
):
    def start_query():
        return start_matching(lake, feed(lake, PUR), feed(lake, GRN))

    append_to_feed(
        lake, GRN, "id purchase_order_number item_code landed_at", (7, " P1", "A", T2)
    )
    start_query().awaitTermination()
    assert collect_sorted_rows(read_matches(lake)) == []

    append_to_feed(
        lake, PUR, "id order_number item_code landed_at", (1, "P1", "A ", T3)
    )
    run_twice(start_query)
    assert collect_sorted_rows(read_matches(lake)) == [(1, 7, "P1", "A", T3, True)]

    append_to_feed(lake, PUR, "id order_number item_code landed_at", (1, "P1", "A", T1))
    start_query().awaitTermination()
    assert collect_sorted_rows(read_matches(lake)) == [(1, 7, "P1", "A", T2, False)]


@pytest.mark.parametrize("writes_before_the_stop", [0, 1])
def test_progress_reset_after_failure_loses_no_batches(
    lake, monkeypatch, writes_before_the_stop
):
    query_starters = [
        lambda: start_daily_totals(lake, feed(lake, GRN)),
        lambda: start_matching(lake, feed(lake, PUR), feed(lake, GRN)),
    ]
    columns = "id last_updated batch_path landed_at purchase_order_number item_code net_amount"

    def inject_failure(write):
        def failing_write(*args, **kwargs):
            if writes_before_the_stop:
                write(*args, **kwargs)
            raise OSError("stopped")

        return failing_write

    append_to_feed(lake, PUR, "id order_number item_code landed_at", (1, "P", "A", T1))
    append_to_feed(lake, GRN, columns, (7, T1, "a", T1, "P", "A", "1"))
    for start_query in query_starters:
        start_query().awaitTermination()
    append_to_feed(lake, GRN, columns, (8, T2, "b", T2, "P", "A", "2"))
    for start_query in query_starters:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            for method in ("append", "replace"):
                patch.setattr(
                    LakeTable, method, inject_failure(getattr(LakeTable, method))
                )
            start_query().awaitTermination()
    reset_progress(lake)
    for start_query in query_starters:
        start_query().awaitTermination()
    assert collect_sorted_rows(read_daily_totals(lake)) == [(None, None, 2, 3)]
    assert collect_sorted_rows(read_matches(lake), "pur_id grn_id") == [(1, 7), (1, 8)]


def test_small_batch_updates_state_only_for_its_keys(lake):
    columns = "id supplier_code last_updated batch_path"
    query_starters = [
        lambda: start_daily_totals(lake, feed(lake, GRN)),
        lambda: start_supplier_list(lake, {GRN: feed(lake, GRN)}),
    ]
    for keys, updated_at in ((range(100), T1), ([7], T2)):
        append_to_feed(
            lake, GRN, columns, *[(10_000 * n, f"S{n}", updated_at, "a") for n in keys]
        )
        for start_query in query_starters:
            (query := start_query()).awaitTermination()
            [state] = query.lastProgress.stateOperators
            assert (state.numRowsTotal, state.numRowsUpdated) == (100, len(keys))
    assert lake.table(SUPPLIERS_TABLE).read().count() == 101
    updated_df = read_supplier_list(lake).filter("last_seen > first_seen")
    assert collect_sorted_rows(updated_df) == [("S7", None, T1, T2)]


def test_matching_reads_only_orders_in_new_receipt_bucket(lake):
    def process_receipt(receipt_id):
        columns = "id purchase_order_number item_code landed_at"
        append_to_feed(lake, GRN, columns, (receipt_id, "NEW-0001", "A", T2))
        start_matching(lake, feed(lake, PUR), feed(lake, GRN)).awaitTermination()

    orders = [(1, "NEW-0001", "A", T1), (2, "OLD-0001", "A", T1)]
    append_to_feed(lake, PUR, "id order_number item_code landed_at", *orders)
    process_receipt(7)
    unneeded_df = (
        get_waiting_lines_table(lake)
        .read()
        .filter("id != 1")
        .select("_metadata.file_path")
    )
    for (path,) in unneeded_df.collect():
        Path(urlsplit(path).path).write_text("made unreadable for this test")
    process_receipt(8)
    assert collect_sorted_rows(read_matches(lake), "pur_id grn_id") == [(1, 7), (1, 8)]


def test_small_file_compaction_preserves_results(lake, monkeypatch):
    monkeypatch.setattr(tables, "MANY_FILES", 1)
    for line_id in range(3):
        row = (line_id, "P", "A", "S", "x" * line_id, T1, T1)
        for domain in (PUR, GRN):
            columns = f"id {domain.name_of('order_number')} item_code supplier_code supplier_name"
            append_to_feed(lake, domain, f"{columns} last_updated landed_at", row)
        start_matching(lake, feed(lake, PUR), feed(lake, GRN)).awaitTermination()
        start_supplier_list(lake, {GRN: feed(lake, GRN)}).awaitTermination()
    assert collect_sorted_rows(read_matches(lake), "pur_id grn_id") == list(
        product(range(3), repeat=2)
    )
    assert len(get_waiting_lines_table(lake).read().inputFiles()) == 2
    assert collect_sorted_rows(lake.table(SUPPLIERS_TABLE).read()) == [
        ("S", "xx", T1, T1)
    ]
