from procure_spark.domains import DOMAINS, GRN, PUR
from procure_spark.plans.drills import run_with_failures
from procure_spark.plans.increment import alerts
from procure_spark.plans.jobs import increment_failure_isolation
from procure_spark.sources.dataset import Dataset
from procure_spark.sources.ledger import INITIAL_CURSOR, cursor_ledger
from tests.support import list_data_files, records, collect_sorted_rows


def test_failures_are_isolated_per_domain(spark, folder):
    pending_keys = {}
    for domain in DOMAINS:
        rows = records(folder, f"{domain.silver_table}_lines")
        cursor_keys = [(row["last_updated"], row["id"]) for row in rows]
        pending_keys[domain.name] = [
            key for key in cursor_keys if key[0] and key > INITIAL_CURSOR
        ]
    receipts = pending_keys["GRN"]
    issues = pending_keys["ISSUE"]

    report = collect_sorted_rows(increment_failure_isolation(spark, folder))
    assert [row[:-1] for row in report] == [
        ("GRN", "failed", "load", len(receipts), *max(receipts), 0),
        ("ISSUE", "loaded", None, len(issues), *max(issues), len(issues)),
        ("PUR", "failed", "extract", 0, *INITIAL_CURSOR, 0),
    ]
    assert [bool(row[-1]) for row in report] == [True, False, True]


def test_failures_record_alerts_and_leave_no_partial_writes(spark, lake, odd_folder):
    run_with_failures(
        lake, Dataset(spark, odd_folder), cannot_land=PUR, cannot_load=GRN
    )
    assert collect_sorted_rows(alerts(lake).read(), "domain stage") == [
        ("GRN", "load"),
        ("PUR", "extract"),
    ]
    assert collect_sorted_rows(cursor_ledger(lake).read(), "domain") == [
        ("GRN",),
        ("ISSUE",),
    ]
    assert not list_data_files(lake, "bronze", "PUR") | list_data_files(
        lake, "_staging"
    )
    assert not list_data_files(lake, "checkpoints", "grn_bookmark", "commits")
    assert list_data_files(lake, "checkpoints", "issue_bookmark", "commits")
