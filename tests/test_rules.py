import pytest
from pyspark.sql.types import StructType

from procure_spark.domains import GRN, PUR
from procure_spark.rules.writes import (
    apply_writes,
    insert_checked,
    upsert_by_natural_key,
)
from tests.support import at, make_dataframe, lines, collect_sorted_rows

OLD = at("2025-01-01")
GIVEN = at("2025-06-01")
NOW = at("2026-01-02")
KEY_COLUMNS = (
    "grn_date grn_number item_code purchase_order_number department cost_project"
)
REMAINING_KEY_VALUES = ("I", "P", "D", "C")
DAY = "2025-01-01 00:00:00"


@pytest.fixture
def table(spark):
    return lines(
        spark,
        GRN,
        f"id um {KEY_COLUMNS}",
        (10, "stored", OLD, "G1", *REMAINING_KEY_VALUES),
    )


@pytest.fixture
def intake(spark):
    rows = [
        (1, None, "resent", f"{DAY}.000", "G1"),
        (2, " 010", "taken id", DAY, "G2"),
        (3, None, "x" * 256, DAY, "G3"),
        (4, None, "first", DAY, "G3"),
        (5, None, "second", DAY, "G3"),
        (6, "20", "no key", DAY, None),
        (7, None, "no key", DAY, None),
    ]
    columns_ddl = ", ".join(f"{name} string" for name in GRN.columns)
    schema = StructType.fromDDL(f"intake_id bigint, {columns_ddl}")
    return make_dataframe(
        spark,
        schema,
        f"intake_id id um {KEY_COLUMNS}",
        [(*row, *REMAINING_KEY_VALUES) for row in rows],
    )


def test_last_updated_is_overwritten_on_update_and_defaulted_on_insert(spark):
    table = lines(spark, PUR, "id last_updated", (1, OLD), (10, OLD))
    schema = PUR.schema.add("write_id", "long").add("stamp_given", "boolean")
    writes = make_dataframe(
        spark,
        schema.add("written_at", "timestamp_ntz"),
        "write_id id stamp_given last_updated written_at",
        [
            (1, 1, True, GIVEN, NOW),
            (2, None, False, GIVEN, NOW),
            (3, None, True, None, NOW),
            (3, None, True, None, NOW),
            (4, 5, True, GIVEN, NOW),
            (4, 5, True, GIVEN, NOW),
        ],
    )
    assert collect_sorted_rows(apply_writes(table, writes, PUR), "id last_updated") == [
        (1, NOW),
        (5, GIVEN),
        (10, OLD),
        (11, NOW),
        (12, None),
    ]


def test_insert_checked_quarantines_constraint_violations(table, intake):
    result = insert_checked(table, intake, GRN, NOW)
    assert collect_sorted_rows(result.table, "id um last_updated") == [
        (10, "stored", None),
        (20, "no key", NOW),
        (21, "first", NOW),
        (22, "no key", NOW),
    ]
    assert collect_sorted_rows(result.quarantine, "intake_id verdict") == [
        (1, "natural_key"),
        (2, "primary_key"),
        (3, "type"),
        (5, "natural_key"),
    ]
    assert set(result.quarantine.drop("verdict").collect()) < set(intake.collect())


def test_upsert_updates_row_with_matching_natural_key(table, intake):
    result = upsert_by_natural_key(table, intake, GRN, NOW)
    assert collect_sorted_rows(result.table, "id um") == [
        (10, "resent"),
        (11, "taken id"),
        (12, "second"),
        (13, "no key"),
        (14, "no key"),
    ]
    assert collect_sorted_rows(result.skipped, "intake_id reason") == [
        (3, "um: length")
    ]
