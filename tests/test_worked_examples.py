"""Test reports, audits, histories and rules against hand-computed results for two small datasets.

In the tables below, ``-`` represents null. Omitted columns are null in the inputs and are not
compared in the results.
"""

import shlex
from datetime import datetime, time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import max_by
from pyspark.sql.pandas.types import to_arrow_schema

from procure_spark.cli import discover_jobs
from procure_spark.domains import DOMAINS, GRN, ISSUE
from procure_spark.reports.stock import classify_abc
from procure_spark.sources.silver import history_schema
from tests.support import lines, collect_sorted_rows

STORES_INPUTS = {
    "pur_lines": """
        id order_date order_number item_code supplier_code supplier_name item_category_code \
            department cost_project currency_code exchange_rate order_quantity bal_qty rate \
            order_value
        1 2025-01-01 P1 A    S1 Acme       T D1 C1 EUR 2 10 0  5   50
        2 2025-01-03 P2 A    S1 Acme       T D1 C1 EUR 2 4  4  5   20
        3 2025-01-03 P2 A    S1 'Acme Ltd' T D1 C2 EUR 2 6  6  5.5 33
        4 2025-12-02 P3 A    s1 Other      T D2 C1 INR 1 1  1  31  31
        5 2025-12-01 P4 'A ' S2 Bolt       T D2 -  INR 1 2  2  3   6
        6 -          P5 B    S2 Bolt       - D2 -  INR 1 3  NA 7   NA
    """,
    "grn_lines": """
        id grn_date grn_number purchase_order_number item_code supplier_code supplier_name \
            department cost_project currency_code exchange_rate challan_qty rate net_amount
        11 2025-01-05 G1 P1    A S1 Acme D1 C1 EUR 2 5   5    25
        12 2025-01-12 G2 ' P1' A S1 Acme D1 C1 EUR 2 5.0 5.00 25
        13 2025-12-10 G3 P2    A S1 Acme D1 C1 EUR 2 8   6    48
        14 2025-12-11 G4 P2    A S1 Acme D1 C1 EUR 2 -1  5    NA
        15 2025-03-01 G5 P9    B S2 Bolt D2 -  INR 1 10  7    70
        16 2025-03-02 G6 P1    B S2 Bolt D2 -  INR 1 -10 7    -70
        17 -          G7 -     B -  -    D2 -  INR 1 1   7    7
    """,
    "issue_lines": """
        id issue_date item_code department_code cost_centre_code quantity value
        21 2025-01-04 A D1 C1 2 20
        22 2025-01-12 A D1 C2 5 60
        23 2025-06-01 C D2 C1 1 15
        24 -          D D2 C1 1 5
    """,
    "grn_intake": f"""
        intake_id id grn_date grn_number purchase_order_number item_code department cost_project um
        1 011    '2025-01-05 00:00:00'   G1 P1 A D1 C1 -
        2 50     '2025-01-05 00:00:00.0' G1 P1 A D1 C1 -
        3 ' +50' '2025-02-30 00:00:00'   G1 P1 A D1 C1 -
        4 5.0    '2025-03-01 00:00:00'   G5 P9 B D2 -  {"é" * 256}
        5 -      '2025-01-05 00:00:00'   G1 p1 A D1 C1 {"é" * 255}
    """,
}

STORES_EXPECTED = {
    "order_fulfilment_status": """
        order_number item_code order_lines ordered_qty receipt_lines received_qty first_receipt \
            last_receipt status
        P1 A 1 10 2 10 2025-01-05 2025-01-12 complete
        P2 A 2 10 2 7  2025-12-10 2025-12-11 short
        P3 A 1 1  0 0  -          -          unreceived
        P4 A 1 2  0 0  -          -          unreceived
        P5 B 1 3  0 0  -          -          unreceived
    """,
    "order_balance_mismatches": """
        order_number item_code ordered_qty received_qty stated_balance due_qty
        P2 A 10 7 10 3
    """,
    "supplier_monthly_spend": """
        supplier_code month supplier_name receipt_lines unvalued_lines spend year_to_date
        S1 2025-01 'Acme Ltd' 2 0 100 100
        S1 2025-12 'Acme Ltd' 2 1 96  196
        S2 2025-03 Bolt       2 0 0   0
    """,
    "cost_flow_rollup": """
        level department_code cost_code line_count ordered_value received_value issued_value
        cost       D1 C1 7  140 196 20
        cost       D1 C2 2  66  0   60
        cost       D2 C1 3  31  0   20
        cost       D2 -  5  6   7   0
        department D1 -  9  206 196 80
        department D2 -  8  37  7   20
        total      -  -  17 243 203 100
    """,
    "supplier_lead_times": """
        supplier_code order_lines received_lines mean_days median_days p90_days
        S1 3 3 228.666667 341 341
        S2 1 0 -          -   -
        s1 1 0 -          -   -
    """,
    "open_order_ageing": """
        department bucket line_count open_value oldest_order
        D2 to_30   1 31 2025-12-02
        D2 to_90   1 6  2025-12-01
        D2 undated 1 0  -
    """,
    "purchase_price_variance": """
        grn_id pur_id currency_code order_rate receipt_rate variance
        13 2 EUR 5 6 8
    """,
    "top_suppliers_per_category": """
        item_category_code position supplier_code ordered_value order_lines share
        T 1 S1 206 3 0.847737
        T 2 s1 31  1 0.127572
        T 3 S2 6   1 0.024691
    """,
    "duplicate_receipt_suspects": """
        id first_twin_id twins net_amount
        12 11 1 25
    """,
    "order_rate_outliers": """
        id item_code home_rate median_rate item_lines
        4 A 31 10 5
        5 A 3  10 5
    """,
    "stock_daily_balance": """
        item_code day received_qty issued_qty balance idle_days
        A 2025-01-04 0   2 -2 -
        A 2025-01-05 5   0 3  1
        A 2025-01-12 5   5 3  7
        A 2025-12-10 8   0 11 332
        A 2025-12-11 -1  0 10 1
        B 2025-03-01 10  0 10 -
        B 2025-03-02 -10 0 0  1
        C 2025-06-01 0   1 -1 -
    """,
    "stock_ageing": """
        item_code bucket stock_qty oldest_receipt
        A to_30  8 2025-12-10
        A to_365 2 2025-01-12
    """,
    "issue_last_receipt_rate": """
        issue_id grn_id grn_date home_rate
        21 -  -          -
        22 12 2025-01-12 10
        23 -  -          -
        24 -  -          -
    """,
    "fifo_issue_allocation": """
        issue_id grn_id item_code allocated_qty
        21 11 A 2
        22 11 A 3
        22 12 A 2
        23 -  C 1
    """,
    "item_abc_classes": """
        item_code issued_value position cumulative_share abc_class
        A 80 1 0.8  A
        C 15 2 0.95 B
        D 5  3 1    C
    """,
    "moving_average_cost": """
        item_code day stock_qty average_cost
        A 2025-01-04 0  -
        A 2025-01-05 5  10
        A 2025-01-12 5  10
        A 2025-12-10 13 11.230769
        B 2025-03-01 10 7
        C 2025-06-01 0  -
    """,
    "master_name_conflicts": """
        master code name_count line_count longest_name longest_lines commonest_name commonest_lines
        supplier S1 2 7 'Acme Ltd' 1 Acme 6
    """,
    "master_code_variants": """
        master code plain_code line_count usual_code
        item     A    A  10 A
        item     'A ' A  1  A
        supplier S1   S1 7  S1
        supplier s1   S1 1  S1
    """,
    "join_key_fanout": """
        order_number item_code order_lines receipt_lines joined_rows lines_losing_value \
            repeated_amount
        P2 A 2 2 4 1 48
    """,
    "receipts_without_order": """
        id purchase_order_number item_code supplier_code net_amount reason
        15 P9 B S2 70  unknown_order
        16 P1 B S2 -70 item_not_on_order
        17 -  B -  7   no_key
    """,
    "primary_key_violations": """
        id rule table_rows intake_rows first_intake_id
        -  missing  0 2 4
        11 repeated 1 1 1
        50 repeated 0 2 2
    """,
    "natural_key_violations": """
        grn_date item_code grn_number purchase_order_number department cost_project table_rows \
            intake_rows first_intake_id
        2025-01-05 A G1 P1 D1 C1 1 2 1
    """,
    "column_type_violations": """
        intake_id column_name rule value_length
        3 grn_date timestamp 19
        4 id       bigint    3
        4 um       length    256
    """,
}

# Batch a was delivered twice, b replays it, c landed after d, cc was lost and d was truncated.
DELIVERIES_INPUTS = {
    "pur_exports": """
        id last_updated batch_path landed_at supplier_code supplier_name bal_qty rate order_value
        1 2025-10-01 a 2025-10-02 S1 'Acme Ltd' 10 2 20
        2 2025-10-01 a 2025-10-02 S2 -          1  3 3
        2 2025-10-01 a 2025-10-02 S2 -          1  3 3
        2 2025-10-01 b 2025-10-03 S2 -          1  4 4
        1 2025-11-01 c 2025-12-11 S1 Acme       4  2 20
        1 2025-12-01 d 2025-12-03 S1 Acme       0  2 22
        3 2025-12-01 d 2025-12-03 -  -          NA 1 5
    """,
    "pur_lines": """
        id last_updated supplier_code supplier_name bal_qty rate order_value
        1 2025-12-01 S1 Acme 0 2 22
        2 2025-10-01 S2 -    1 4 9
        4 2025-11-15 -  -    - - 40
        5 2025-12-05 -  -    - - 50
        6 -          -  -    - - 60
        9 2025-12-04 -  -    - - 90
    """,
    "grn_exports": """
        id last_updated batch_path landed_at net_amount um
        7 2025-10-01 g 2025-10-01T00:01:00 5   -
        7 2025-10-02 h 2025-10-02T00:02:00 5.0 ''
    """,
    "grn_lines": """
        id last_updated net_amount um
        7 2025-10-02 5.0 ''
    """,
    "cursor_ledger": """
        domain last_ts last_id batch_path record_count
        PUR 2025-10-01 2 a  2
        PUR 2025-11-01 1 c  1
        PUR 2025-11-15 4 cc 1
        PUR 2025-12-01 3 d  3
        pur 2026-01-01 1 x  1
    """,
}

DELIVERIES_EXPECTED = {
    "cursor_backlog_status": """
        domain last_ts last_id ledger_records pending_rows high_ts high_id runs_needed \
            unreachable_rows
        GRN   1970-01-01 0 0 1 2025-10-02 7 1 0
        ISSUE 1970-01-01 0 0 0 -          - 0 0
        PUR   2025-12-01 3 4 2 2025-12-05 5 1 1
    """,
    "source_lake_diff": """
        domain id finding source_updated lake_updated
        PUR 2 edited      2025-10-01 2025-10-01
        PUR 3 deleted     -          2025-12-01
        PUR 4 missed      2025-11-15 -
        PUR 5 pending     2025-12-05 -
        PUR 6 unreachable -          -
        PUR 9 pending     2025-12-04 -
    """,
    "ledger_landing_audit": """
        domain batch_path finding record_count last_ts last_id landed_count landed_ts landed_id
        GRN g  unrecorded - -          - 1 2025-10-01 7
        GRN h  unrecorded - -          - 1 2025-10-02 7
        PUR b  unrecorded - -          - 1 2025-10-01 2
        PUR cc lost       1 2025-11-15 4 0 -          -
        PUR d  mismatch   3 2025-12-01 3 2 2025-12-01 3
    """,
    "lost_batch_reextract": """
        domain id last_updated amount damaged_path was_missing
        PUR 1 2025-12-01 22 d  False
        PUR 4 2025-11-15 40 cc True
    """,
    "replayed_batches": """
        domain batch_path batch_rows replayed_rows differing_rows first_original_path
        PUR b 1 1 1 a
    """,
    "landing_lag_profile": """
        domain month versions median_lag p95_lag max_lag overtaken
        GRN 2025-10 2 60     120     120     0
        PUR 2025-10 2 86400  86400   86400   0
        PUR 2025-12 3 172800 3456000 3456000 1
    """,
    "superseded_version_overcount": """
        domain month currency_code rows_all rows_current amount_all amount_current overcount
        GRN - - 2 1 10 5  5
        PUR - - 6 3 74 31 43
    """,
    "row_version_history": """
        id version_no valid_from valid_to is_current bal_qty rate order_value
        1 1 2025-10-01 2025-11-01 False 10 2 20
        1 2 2025-11-01 2025-12-01 False 4  2 20
        1 3 2025-12-01 -          True  0  2 22
        2 1 2025-10-01 -          True  1  4 4
        3 1 2025-12-01 -          True  NA 1 5
    """,
    "column_change_log": """
        id changed_at column_name old_value new_value
        7 2025-10-02 net_amount 5 5.0
        7 2025-10-02 um         - ''
    """,
    "silver_current_state": """
        id net_amount um last_updated versions
        7 5.0 '' 2025-10-02 2
    """,
    "open_orders_at_month_ends": """
        month currency_code known_lines open_lines open_value
        2025-10 - 2 2 24
        2025-11 - 2 2 12
        2025-12 - 3 1 4
    """,
    "stream_supplier_master": """
        supplier_code supplier_name first_seen last_seen
        S1 'Acme Ltd' 2025-10-01 2025-12-01
        S2 -          2025-10-01 2025-10-01
    """,
}


def parse_text_table(text):
    header, *rows = map(shlex.split, text.strip().splitlines())
    return header, rows


def written(tables, folder):
    ledger_types = {
        "last_ts": pa.timestamp("us"),
        "last_id": pa.int64(),
        "record_count": pa.int64(),
    }
    schemas = {
        "cursor_ledger": pa.schema(
            {"domain": pa.string(), "batch_path": pa.string(), **ledger_types}
        ),
        "grn_intake": pa.schema(
            {"intake_id": pa.int64()} | dict.fromkeys(GRN.columns, pa.utf8())
        ),
    }
    for domain in DOMAINS:
        schemas[f"{domain.silver_table}_lines"] = to_arrow_schema(domain.schema)
        schemas[f"{domain.silver_table}_exports"] = to_arrow_schema(
            history_schema(domain)
        )
    for name, schema in schemas.items():
        header, rows = parse_text_table(tables.get(name, "id"))
        records = [
            {k: v for k, v in zip(header, row, strict=True) if v != "-"} for row in rows
        ]
        raw_table = pa.Table.from_pylist(
            records, pa.schema(dict.fromkeys(schema.names, pa.string()))
        )
        pq.write_table(raw_table.cast(schema), folder / f"{name}.parquet")
    return str(folder)


def shown(value):
    if isinstance(value, (Decimal, float)):
        return f"{value:.6f}".rstrip("0").rstrip(".")
    if isinstance(value, datetime) and value.time() == time():
        return str(value.date())
    return "-" if value is None else str(value)


@pytest.mark.parametrize("job", [*STORES_EXPECTED, *DELIVERIES_EXPECTED])
def test_job_returns_expected_rows(spark, tmp_path, job):
    folder = written(
        STORES_INPUTS if job in STORES_EXPECTED else DELIVERIES_INPUTS, tmp_path
    )
    columns, expected = parse_text_table((STORES_EXPECTED | DELIVERIES_EXPECTED)[job])
    result_df = discover_jobs()[job](spark, folder).select(*columns)
    assert sorted(list(map(shown, row)) for row in result_df.collect()) == sorted(
        expected
    )


def test_abc_thresholds_use_exact_comparison(spark):
    issues_df = lines(spark, ISSUE, "item_code value", ("X", "0.8171"), ("Y", "0.2030"))
    assert collect_sorted_rows(classify_abc(issues_df, 0.801, 0.95), "abc_class") == [
        ("A",),
        ("A",),
    ]


def test_stock_ageing_totals_match_positive_balances(spark, folder):
    ledger_df = discover_jobs()["stock_daily_balance"](spark, folder).where(
        "day <= DATE '2026-01-01'"
    )
    balances_df = ledger_df.groupBy("item_code").agg(
        max_by("balance", "day").alias("balance")
    )
    ageing_df = (
        discover_jobs()["stock_ageing"](spark, folder)
        .groupBy("item_code")
        .sum("stock_qty")
    )
    assert collect_sorted_rows(ageing_df) == collect_sorted_rows(
        balances_df.where("balance > 0")
    )
