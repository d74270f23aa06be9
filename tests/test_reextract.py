import pytest

from procure_spark.domains import PUR
from procure_spark.plans.extract import read_batch
from procure_spark.plans.reextract import reextract_damaged
from procure_spark.session import create_local_dataframe
from procure_spark.sources.ledger import LEDGER_SCHEMA
from tests.support import at, exports, list_data_files, lines, collect_sorted_rows

# Synthetic cursors: three batches end inside the session time zone's daylight saving gap.
CURSORS = {
    "a": (at("2025-03-09 02:10"), 3),
    "b": (at("2025-03-09 02:10"), 5),
    "c": (at("2025-03-09 02:40"), 7),
    "d": (at("2025-06-01"), 9),
}
LINES = [
    (0, at("1970-01-01")),
    (1, at("1970-01-01")),
    (2, at("1999-12-31 23:59:59.999999")),
    *[(line_id, at("2025-03-09 02:10")) for line_id in (3, 4, 5, 6, None)],
    (7, at("2025-03-09 02:40")),
    (8, at("2025-03-09 02:40")),
    (9, at("2025-06-01")),
    (10, at("2025-06-01")),
    (11, at("2025-04-15")),
    (12, None),
]
IDS_BY_BATCH = {"a": [1, 2, 3], "b": [4, 5], "c": [6, 7], "d": [8, 9, 11]}


def reextract(lake, source_rows, lost):
    spark = lake.spark
    ledger_rows = [("PUR", *cursor, path, 1) for path, cursor in CURSORS.items()]
    history = exports(
        spark, PUR, "id batch_path", *[(1, p) for p in CURSORS if p not in lost]
    )
    return reextract_damaged(
        lake,
        {PUR: lines(spark, PUR, "id last_updated", *source_rows)},
        {PUR: history},
        create_local_dataframe(spark, ledger_rows, LEDGER_SCHEMA),
    )


@pytest.mark.parametrize("lost", ["a", "b", "d", "abcd"])
def test_reextracts_exactly_the_rows_in_missing_batch_ranges(lake, lost):
    result = reextract(lake, LINES, lost)
    expected = [(line_id, path) for path in lost for line_id in IDS_BY_BATCH[path]]
    assert collect_sorted_rows(result.lines, "id damaged_path") == expected
    assert collect_sorted_rows(read_batch(lake, PUR, result.batches[PUR]), "id") == [
        r[:1] for r in expected
    ]


def test_reextracts_all_rows_of_a_duplicate_id_regardless_of_timestamp(lake):
    source_rows = [(4, None), *[(4, at("2025-03-09 02:10"))] * 2, (4, at("2030-01-01"))]
    batch = reextract(lake, [*source_rows, (12, None)], lost="b").batches[PUR]
    assert (
        collect_sorted_rows(read_batch(lake, PUR, batch), "id last_updated")
        == source_rows
    )


@pytest.mark.parametrize(
    "source, lost", [(LINES, ""), ([], "b")], ids=["no damage", "no lines"]
)
def test_writes_nothing_when_no_rows_need_reextraction(lake, source, lost):
    result = reextract(lake, source, lost)
    assert result.lines.isEmpty() and result.batches[PUR].path is None
    assert not list_data_files(lake, "bronze")
