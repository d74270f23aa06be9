import pytest

from procure_spark.domains import GRN, PUR
from procure_spark.gold.masters import ITEMS, MASTERS, SUPPLIERS, build_master
from procure_spark.gold.reconciliation import reconcile
from procure_spark.gold.refresh import (
    get_change_feed,
    refresh_reconciliation,
    store_reconciliation,
    get_reconciliation_table,
)
from procure_spark.gold.star import store_star_schema
from procure_spark.gold.views import (
    create_analyst_session,
    publish_aliases,
    publish_gold,
    store_gold,
)
from procure_spark.operators.survivors import get_latest_records
from procure_spark.plans.maintenance import append_history, compact, import_history
from procure_spark.sources.dataset import Dataset, split_by_landing
from procure_spark.sources.tables import LakeTable
from tests.support import at, exports, lines, collect_sorted_rows

T1, T2 = at("2025-01-01"), at("2025-02-01")


def test_master_selects_longest_name_and_sorts_by_code(spark):
    orders = lines(
        spark,
        PUR,
        "supplier_code supplier_name",
        ("S4", "Abc"),
        ("S4", "Ab  "),
        ("S3", None),
        ("S2", "Beta"),
        ("S2", "Alfa"),
        ("S1 ", "A"),
        ("S1", "Acme"),
        ("S1", "Acme Ltd"),
        ("S1", None),
        (None, "Nobody"),
        ("", ""),
        ("", None),
    )
    assert build_master(SUPPLIERS, {PUR: orders}).collect() == [
        ("", ""),
        ("S1", "Acme Ltd"),
        ("S1 ", "A"),
        ("S2", "Alfa"),
        ("S3", None),
        ("S4", "Ab  "),
    ]


def test_item_and_category_names_come_from_same_line(spark):
    receipts = lines(
        spark,
        GRN,
        "item_ctag_code item_ctag_name item_code item_name",
        ("B", "Misc", "1", "Hammer"),
        ("A", "Tools", "1", "Claw hammer"),
        ("A", "Hand tools", "1", "Hammer"),
        (None, "None", "2", "Saw"),
    )
    assert build_master(ITEMS, {GRN: receipts}).collect() == [
        ("A", "Hand tools", "1", "Hammer"),
        ("B", "Misc", "1", "Hammer"),
    ]


@pytest.mark.parametrize("attribute_by", ["order_item", "line"])
def test_order_value_is_attributed_to_earliest_receipt(
    spark, either_plan, attribute_by
):
    order_rows = [
        ("P1", "100"),
        ("P2", "50"),
        ("P3", "30"),
        ("P3", "40"),
        ("P4", "7"),
        ("P4 ", "8"),
        (None, "5"),
        (None, "6"),
    ]
    receipt_rows = [
        ("P1", None),
        (" P1", T2),
        ("P1", T1),
        ("P3", T1),
        ("P4", T1),
        ("P9", T1),
    ]
    orders = lines(
        spark,
        PUR,
        "id rate item_code order_number order_value",
        *[(i, f"line {i}", "A", *line) for i, line in enumerate(order_rows, start=1)],
    )
    receipts = lines(
        spark,
        GRN,
        "id grn_number item_code purchase_order_number grn_date",
        *[
            (i, f"receipt {i}", "A", *line)
            for i, line in enumerate(receipt_rows, start=1)
        ],
    )
    by_line = attribute_by == "line"
    reconciled = reconcile(orders, receipts, attribute_by)
    assert collect_sorted_rows(reconciled, "rate grn_number pur_order_value") == [
        ("line 1", "receipt 1", "0"),
        ("line 1", "receipt 2", "0"),
        ("line 1", "receipt 3", "100"),
        ("line 2", None, "50"),
        ("line 3", "receipt 4", "30"),
        ("line 4", "receipt 4", "40" if by_line else "0"),
        ("line 5", "receipt 5", "7"),
        ("line 6", "receipt 5", "8"),
        ("line 7", None, "5"),
        ("line 8", None, "6" if by_line else "0"),
    ]


def test_order_value_is_attributed_once_for_exact_duplicates(spark, either_plan):
    orders = lines(
        spark, PUR, "id order_number item_code order_value", *[(1, "P", "A", "9")] * 2
    )
    receipts = lines(
        spark, GRN, "id purchase_order_number item_code", *[(1, "P", "A")] * 2
    )
    assert collect_sorted_rows(reconcile(orders, receipts), "pur_order_value") == [
        ("0",)
    ] * 3 + [("9",)]


def test_published_views_show_all_or_latest_versions(spark, lake):
    history = exports(
        spark,
        PUR,
        "id last_updated batch_path supplier_code supplier_name order_value",
        (1, T1, "a", "S1", "Acme Limited", "11"),
        (1, T2, "b", "S1", "Acme", "12"),
    )
    import_history(lake, {PUR: history})

    def query_views():
        return [
            collect_sorted_rows(spark.sql(statement))
            for statement in (
                "SELECT order_value FROM pur_order_daily_main",
                "SELECT supplier_name FROM supplier_master_main",
                "SELECT pur_order_value FROM pur_grn",
            )
        ]

    publish_gold(lake)
    assert query_views() == [[("11",), ("12",)], [("Acme Limited",)], [("0",), ("12",)]]
    publish_gold(lake, versions="latest")
    assert query_views() == [[("12",)], [("Acme",)], [("12",)]]


def expected_views(feeds, attribute_by):
    views = {master.view: build_master(master, feeds) for master in MASTERS}
    return {**views, "pur_grn": reconcile(feeds[PUR], feeds[GRN], attribute_by)}


@pytest.mark.parametrize("earlier_receipts", [9_000, 30_000])
def test_views_reflect_new_receipts_for_all_orders_across_sessions(
    spark, lake, earlier_receipts
):
    def append_receipts(*receipts):
        rows = [
            (line_id, order_number, grn_number, "A", T1)
            for line_id, order_number, grn_number in receipts
        ]
        columns = "id purchase_order_number grn_number item_code last_updated"
        append_history(lake, {GRN: exports(spark, GRN, columns, *rows)})

    orders = [(1, "BLANKET", "A", "9", T1), (2, "SMALL", "A", "5", T1)]
    columns = "id order_number item_code order_value last_updated"
    append_history(lake, {PUR: exports(spark, PUR, columns, *orders)})
    append_receipts(
        *[(line_id, "BLANKET", "old") for line_id in range(earlier_receipts)]
    )
    publish_gold(lake)
    feeds = publish_aliases(lake)
    analyst_session = create_analyst_session(lake)
    reconciled = reconcile(feeds[PUR], feeds[GRN])
    assert analyst_session.table("pur_grn").count() == earlier_receipts + 1

    append_receipts((-1, "BLANKET", "new"), (-2, "SMALL", "new"))
    new_session_view = spark.newSession().table(f"{lake.database}.pur_grn")
    for view in (
        spark.table("pur_grn"),
        analyst_session.table("pur_grn"),
        new_session_view,
        reconciled,
    ):
        attributed_or_new = view.filter("pur_order_value != '0' OR grn_number = 'new'")
        assert collect_sorted_rows(attributed_or_new, "grn_number pur_order_value") == [
            ("new", "5"),
            ("new", "9"),
        ]
    compact(lake, GRN)
    assert analyst_session.table("pur_grn").count() == earlier_receipts + 2
    assert analyst_session.table("issue_daily_main").count() == 0


@pytest.mark.parametrize("attribute_by", ["order_item", "line"])
def test_catalog_views_match_dataframes(
    spark, lake, odd_folder, either_plan, attribute_by
):
    feeds = import_history(lake, Dataset(spark, odd_folder).all_exports())
    published = publish_gold(lake, attribute_by=attribute_by)
    for name, expected in expected_views(feeds, attribute_by).items():
        assert published[name].dtypes == expected.dtypes
        assert collect_sorted_rows(published[name]) == collect_sorted_rows(expected)


@pytest.mark.parametrize("crowded", [None, "", " P "])
def test_catalog_view_handles_null_empty_or_padded_hot_keys(
    spark, lake, small_keys_are_hot, crowded
):
    rows = [(i % 7, crowded if i < 9 else "Q", "A", f"{i}", "5") for i in range(11)]
    histories = {
        PUR: exports(
            spark, PUR, "id order_number item_code batch_path order_value", *rows
        ),
        GRN: exports(
            spark,
            GRN,
            "id purchase_order_number item_code batch_path net_amount",
            *rows,
        ),
    }
    feeds = import_history(lake, histories)
    assert collect_sorted_rows(publish_gold(lake)["pur_grn"]) == collect_sorted_rows(
        reconcile(feeds[PUR], feeds[GRN])
    )


def test_all_snapshots_match_current_views(spark, lake, odd_folder):
    histories = import_history(lake, Dataset(spark, odd_folder).all_exports())
    store_gold(lake, "latest", "line")
    current = {
        domain: get_latest_records(history) for domain, history in histories.items()
    }
    for name, expected in expected_views(current, "line").items():
        assert collect_sorted_rows(
            spark.table(f"{lake.database}.{name}_snapshot")
        ) == collect_sorted_rows(expected)


def test_refresh_emits_changes_for_corrected_receipt(spark, lake):
    orders = exports(
        spark,
        PUR,
        "id order_number item_code order_value last_updated",
        (1, "P1", "A", "10", T1),
        (2, "Q-00002", "A", "20", T1),
        (3, "P3", "A", "30", T1),
    )
    columns = "id purchase_order_number item_code net_amount last_updated"
    receipts = exports(
        spark, GRN, columns, (7, "P1", "A", "4", T1), (8, "P1", "A", "6", T1)
    )
    store_reconciliation(lake, orders, receipts)

    corrected = exports(spark, GRN, columns, (7, "Q-00002", "A", "4", T2))
    expected_changes = [
        (1, 7, "removed", "10", None, "4"),
        (1, 8, "changed", "10", None, "6"),
        (2, None, "removed", "20", None, None),
        (2, 7, "added", "20", None, "4"),
    ]
    assert (
        collect_sorted_rows(refresh_reconciliation(lake, orders, corrected))
        == expected_changes
    )
    assert (
        collect_sorted_rows(
            refresh_reconciliation(lake, orders, corrected.union(receipts))
        )
        == []
    )
    assert collect_sorted_rows(get_change_feed(lake).read()) == [
        (*change, 1) for change in expected_changes
    ]


def test_interrupted_refresh_recovers_and_matches_full_rebuild(
    spark, lake, odd_folder, monkeypatch
):
    histories = Dataset(spark, odd_folder).all_exports(PUR, GRN).values()
    initial, incremental = zip(*map(split_by_landing, histories))
    store_reconciliation(lake, *initial)
    original_replace = LakeTable.replace

    def replace_then_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LakeTable, "replace", replace_then_fail)
        refresh_reconciliation(lake, *incremental)
    refresh_reconciliation(lake, *incremental)
    refreshed = collect_sorted_rows(get_reconciliation_table(lake).read().drop("key"))
    assert refreshed == collect_sorted_rows(
        store_reconciliation(lake, *histories).drop("key")
    )


def test_each_fact_references_one_row_per_dimension(spark, lake):
    orders = lines(
        spark,
        PUR,
        "id supplier_code supplier_name item_category_code item_code",
        (1, "b", "Bee", "C", "1"),
        (2, "B", "B", None, "1"),
        (3, "B", "Big", "C", "0"),
        (4, None, "Nobody", "C", None),
    )
    store_star_schema(lake, {PUR: orders.filter("id = 1")})
    facts = store_star_schema(lake, {PUR: orders})
    assert collect_sorted_rows(facts, "id supplier_key item_key cost_key") == [
        (1, 2, 2, 0),
        (2, 1, 0, 0),
        (3, 1, 1, 0),
        (4, 0, 0, 0),
    ]
    assert collect_sorted_rows(lake.table("dim_supplier").read()) == [
        (0, None, None),
        (1, "B", "Big"),
        (2, "b", "Bee"),
    ]
    assert collect_sorted_rows(lake.table("dim_cost").read()) == [(0, None, None)]
