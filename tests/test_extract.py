import pytest

from procure_spark.domains import PUR
from procure_spark.plans.extract import Batch, extract, plan_pages, read_batch
from procure_spark.plans.load import load_folder
from procure_spark.sources import changes
from procure_spark.sources.changes import SparkTables
from procure_spark.sources.ledger import INITIAL_CURSOR, Cursor, cursor_ledger
from procure_spark.sources.silver import read_silver
from tests.support import at, list_data_files, lines, collect_sorted_rows

T1 = at("2025-01-01")
T2 = at("2025-01-02 10:00:00.000001")
T3 = at("2025-01-03")


@pytest.fixture
def orders(spark):
    rows = [
        (5, T1),
        (2, T2),
        (9, T2),
        (10, T2),
        (1, T3),
        (7, None),
        (8, at("1900-01-01")),
    ]
    return lines(spark, PUR, "id last_updated", *rows)


@pytest.mark.parametrize("merged_keys", [changes.MAX_MERGED_KEYS, 0])
def test_pagination_extracts_each_eligible_row_once_in_cursor_order(
    lake, orders, monkeypatch, merged_keys
):
    monkeypatch.setattr(changes, "MAX_MERGED_KEYS", merged_keys)
    batches = [
        extract(lake, SparkTables({PUR: orders}), "PUR", row_limit=2) for _ in range(4)
    ]
    pages = [
        [row.id for row in read_batch(lake, PUR, batch).collect()] for batch in batches
    ]
    assert pages == [[5, 2], [9, 10], [1], []]
    assert batches[-1] == Batch(Cursor(T3, 1))

    ledger_rows = collect_sorted_rows(
        cursor_ledger(lake).read(), "last_ts last_id record_count"
    )
    assert ledger_rows == [(T2, 2, 2), (T2, 10, 2), (T3, 1, 1)]
    assert (
        collect_sorted_rows(
            plan_pages({PUR: orders}, 2), "last_ts last_id record_count"
        )
        == ledger_rows
    )


def test_batch_is_partitioned_by_run_month_and_reports_its_size(lake, orders):
    source = SparkTables({PUR: orders})
    batch = extract(
        lake, source, PUR, row_limit=None, run_time=at("2026-09-16 20:53:19")
    )
    files = list_data_files(lake, "bronze", "PUR", "year=2026", "month=09")
    assert (batch.rows, batch.files) == (5, len(files))
    assert batch.bytes == sum(file.stat().st_size for file in files)
    assert {file.read_text().split("\n")[0] for file in files} == {
        ",".join(PUR.columns)
    }

    files_before = list_data_files(lake)
    assert extract(lake, source, PUR, row_limit=None).rows == 0
    assert list_data_files(lake) == files_before


def test_csv_round_trip_preserves_values(spark, lake):
    names = [
        None,
        "",
        " p ",
        '6" pipe, x',
        '"',
        "a\nb",
        "a\r\nb",
        "\r",
        "end\\",
        "é😀",
        "NULL",
    ]
    names += [
        "\0",
        "a\0b",
        "\x01",
        "\x1a",
        "\x85",
        "\u2028",
        "\ufeff",
        "\uffff",
        '""',
        '\\"',
        "#",
    ]
    last_updated = at("2024-03-10 02:30:08.484169")
    rows = [
        (index, name, at("1582-10-10"), last_updated)
        for index, name in enumerate(names)
    ]
    orders = lines(spark, PUR, "id item_name order_date last_updated", *rows)
    batch = extract(lake, SparkTables({PUR: orders}), PUR)
    assert collect_sorted_rows(read_batch(lake, PUR, batch)) == collect_sorted_rows(
        orders
    )
    load_folder(lake, PUR)
    assert collect_sorted_rows(
        read_silver(lake, PUR).select(*PUR.columns)
    ) == collect_sorted_rows(orders)

    [file] = list_data_files(lake, "bronze")
    assert ',,"",,' in file.read_text() and '"6"" pipe, x"' in file.read_text()


@pytest.mark.parametrize(
    "domain, row_limit", [(None, 1), ("pur", 1), ("PUR ", 1), ("PUR", 0)]
)
def test_rejects_invalid_arguments_before_writing(lake, domain, row_limit):
    with pytest.raises(ValueError):
        extract(lake, SparkTables({}), domain, row_limit)
    assert not lake.files.exists(lake.path())


def test_initial_cursor_includes_epoch_rows_only_with_positive_id(spark):
    orders = lines(
        spark,
        PUR,
        "id last_updated",
        *[(i, INITIAL_CURSOR.last_ts) for i in (-1, 0, 1)]
    )
    assert collect_sorted_rows(orders.filter(INITIAL_CURSOR.pending()), "id") == [(1,)]
