"""Property-based tests for invariants that must hold for any input."""

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from procure_spark.domains import GRN, PUR
from procure_spark.gold.masters import SUPPLIERS, master_entries, refresh_master
from procure_spark.gold.reconciliation import reconcile
from procure_spark.operators.survivors import get_latest_records
from procure_spark.sources.changes import page_after
from procure_spark.sources.ledger import INITIAL_CURSOR, Cursor
from tests.support import exports, lines, collect_sorted_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
TIMESTAMPS = st.integers(-1, 3).map(
    lambda days: INITIAL_CURSOR.last_ts + timedelta(days)
)
CODES = st.sampled_from([None, "", "A", "A ", "a", "B"])
NAMES = st.none() | st.text("ab é😀", max_size=3)


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(st.integers(-2, 30), st.none() | TIMESTAMPS, min_size=8),
    st.integers(2, 6),
)
def test_pagination_returns_each_row_after_initial_cursor_once(
    spark, timestamps_by_id, row_limit
):
    table = lines(spark, PUR, "id last_updated", *timestamps_by_id.items())
    seen_keys = [INITIAL_CURSOR]
    while page := collect_sorted_rows(
        page_after(table, Cursor(*seen_keys[-1]), row_limit), "last_updated id"
    ):
        assert len(page) <= row_limit
        seen_keys += page
    source_keys = [
        (timestamp, line_id)
        for line_id, timestamp in timestamps_by_id.items()
        if timestamp
    ]
    assert seen_keys[1:] == sorted(key for key in source_keys if key > INITIAL_CURSOR)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(1, 3), TIMESTAMPS, st.sampled_from("abc")), min_size=8
    )
)
def test_latest_records_are_independent_of_batch_boundaries(spark, versions):
    def deduplicate(rows):
        return get_latest_records(
            exports(spark, PUR, "id last_updated batch_path", *rows)
        )

    combined_df = deduplicate(versions[:4]).unionByName(deduplicate(versions[4:]))
    assert collect_sorted_rows(get_latest_records(combined_df)) == collect_sorted_rows(
        deduplicate(versions)
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(CODES, NAMES), min_size=12))
def test_incremental_master_refresh_matches_full_rebuild(spark, supplier_rows):
    def build_feeds(rows):
        return {PUR: lines(spark, PUR, "supplier_code supplier_name", *rows)}

    existing_df = master_entries(SUPPLIERS, build_feeds(supplier_rows[6:]))
    refreshed_df = refresh_master(
        SUPPLIERS, existing_df, build_feeds(supplier_rows[:6])
    ).drop("change")
    assert collect_sorted_rows(refreshed_df) == collect_sorted_rows(
        master_entries(SUPPLIERS, build_feeds(supplier_rows))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(CODES, min_size=6), st.lists(CODES, min_size=6))
def test_line_reconciliation_reports_each_order_value_once(
    spark, order_numbers, receipt_order_numbers
):
    order_rows = [
        (index, number, "I", str(index))
        for index, number in enumerate(order_numbers, start=1)
    ]
    orders = lines(spark, PUR, "id order_number item_code order_value", *order_rows)
    receipt_rows = [
        (index, number, "I") for index, number in enumerate(receipt_order_numbers)
    ]
    receipts = lines(spark, GRN, "id purchase_order_number item_code", *receipt_rows)
    nonzero_df = reconcile(orders, receipts, "line").filter("pur_order_value != '0'")
    assert collect_sorted_rows(nonzero_df, "pur_order_value") == collect_sorted_rows(
        orders, "order_value"
    )
