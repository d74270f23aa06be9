import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from procure_spark.domains import DOMAINS, GRN, ISSUE, PUR, Domain, configured_domains
from procure_spark.gold.views import publish_aliases
from procure_spark.plans.increment import alerts, raise_on_failure, run_increment
from procure_spark.plans.requests import (
    parse_requested_domains,
    run_request,
    validate_requests,
)
from procure_spark.session import create_local_dataframe, unique_name
from procure_spark.sources.changes import SparkTables
from procure_spark.sources.lake import Lake
from procure_spark.sources.ledger import cursor_ledger
from procure_spark.sources.silver import read_silver
from tests.support import at, list_data_files, lines, collect_sorted_rows


@pytest.fixture
def source(spark):
    rows = [(1, at("2025-01-01")), (2, at("2025-02-01"))]
    return SparkTables({d: lines(spark, d, "id last_updated", *rows) for d in DOMAINS})


@pytest.mark.parametrize("milestone", ["landed", "recorded", "written"])
def test_interrupted_run_resumes_on_restart(spark, lake, source, milestone):
    def exit_at_milestone(_, current_milestone):
        if current_milestone == milestone:
            raise SystemExit

    with pytest.raises(SystemExit):
        run_increment(
            lake,
            source,
            [PUR],
            run_time=at("2026-01-31"),
            on_progress=exit_at_milestone,
        )
    restarted_lake = Lake(spark, lake.path(), unique_name("test"))
    raise_on_failure(
        run_increment(restarted_lake, source, [PUR], run_time=at("2026-02-01"))
    )

    assert collect_sorted_rows(read_silver(restarted_lake, PUR), "id") == [(1,), (2,)]
    assert collect_sorted_rows(cursor_ledger(lake).read(), "last_id record_count") == [
        (2, 2)
    ]
    assert len(list_data_files(lake, "bronze")) == 1


def test_failures_are_reported_without_data_loss(lake, source):
    lake.files.write_text(lake.path("tables", "grn"), "")
    [blocking_file] = list_data_files(lake)
    report = run_increment(
        lake, SparkTables({d: source.tables[d] for d in (GRN, ISSUE)})
    )
    assert collect_sorted_rows(report, "domain status failed_stage record_count") == [
        ("GRN", "failed", "load", 2),
        ("ISSUE", "loaded", None, 2),
        ("PUR", "failed", "extract", 0),
    ]
    assert collect_sorted_rows(alerts(lake).read(), "domain stage") == [
        ("GRN", "load"),
        ("PUR", "extract"),
    ]
    with pytest.raises(RuntimeError, match="PUR failed: KeyError"):
        raise_on_failure(report)

    blocking_file.unlink()
    retry_report = run_increment(lake, source, [GRN, ISSUE])
    assert collect_sorted_rows(
        retry_report, "domain status has_new_data rows_loaded"
    ) == [
        ("GRN", "loaded", False, 2),
        ("ISSUE", "no_new_data", False, 0),
    ]


def test_repeated_domain_loads_two_pages_including_new_columns(lake, source):
    evolved_source = SparkTables(
        {PUR: source.tables[PUR].withColumn("approval_state", lit("open"))}
    )
    report = run_increment(lake, evolved_source, ["PUR", "PUR"], row_limit=1)
    assert collect_sorted_rows(report, "last_id record_count") == [(1, 1), (2, 1)]
    assert collect_sorted_rows(read_silver(lake, PUR), "id approval_state") == [
        (1, "open"),
        (2, "open"),
    ]


def test_new_domain_requires_only_a_declaration(spark, lake):
    returns_domain = Domain(
        name="RETURN",
        source_table="return_daily_main",
        columns=("id", "return_date", "item_code", "last_updated"),
        natural_key=("return_date", "item_code"),
        spellings={"business_date": "return_date"},
    )
    row = (1, at("2025-01-01"), "A", at("2025-01-02"))
    source = SparkTables(
        {
            returns_domain: lines(
                spark, returns_domain, " ".join(returns_domain.columns), row
            )
        }
    )
    raise_on_failure(run_increment(lake, source, [returns_domain]))
    assert collect_sorted_rows(
        read_silver(lake, returns_domain).select(*returns_domain.columns)
    ) == [row]


def test_unknown_domain_fails_before_any_write(lake, source):
    with pytest.raises(ValueError, match="unknown domain 'grn'"):
        run_increment(lake, source, ["PUR", "grn"])
    assert run_increment(lake, source, []).isEmpty()
    assert not list_data_files(lake)


def test_request_parsing_returns_domains_and_rejects_invalid_names(spark):
    request = '{"processes": [{"process": "ISSUE"}, {"process": "GRN"}]}'
    assert parse_requested_domains(spark, request) == ["ISSUE", "GRN"]
    with pytest.raises(ValueError, match="invalid_process at entry 2"):
        parse_requested_domains(spark, request.replace("GRN", "grn"))


def test_request_validation_allows_duplicate_keys_and_rejects_malformed_json(spark):
    cases = {
        '{"note":1,"note":2,"processes":[{"process":"GRN"}]}': ["accepted"],
        '{"processes":[{"process":"GRN"},{"x":1,"x":2}]}': [
            "accepted",
            "invalid_process",
        ],
        '{"processes":[{"process":"x","process":"\\u0047RN"}]}': ["accepted"],
        '{"processes":["{\\"process\\":\\"GRN\\"}", [{"process":"GRN"}]]}': [
            "invalid_process"
        ]
        * 2,
        '{"Processes":[]}': ["malformed"],
        '{"processes":[],"x":NaN}': ["malformed"],
        '{"processes":[],"x":[01]}': ["malformed"],
        '{"processes":[{"process":"GRN"},]}': ["malformed"],
        '{"processes":[]},{}': ["malformed"],
        '{"processes":[]}}': ["malformed"],
        '{"processes":[]}]}': ["malformed"],
    }
    requests = create_local_dataframe(
        spark, list(enumerate(cases)), "request_id bigint, payload string"
    )
    statuses = [row[-1] for row in collect_sorted_rows(validate_requests(requests))]
    assert statuses == sum(cases.values(), [])


def test_run_returns_report_when_journals_are_unavailable(lake, source, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("the storage went away")

    monkeypatch.setattr(Lake, "journal", raise_storage_error)
    report = run_increment(lake, source, [PUR])
    assert collect_sorted_rows(report, "status last_id error") == [
        ("failed", None, "OSError: the storage went away")
    ]


def test_configured_domain_uses_custom_keys_types_and_table_names(spark, lake):
    domain_config = {
        "name": "TOLLS",
        "source_table": "toll_main",
        "columns": {
            "no": "bigint",
            "km": "double",
            "fee": "decimal(9,2)",
            "paid": "timestamp_ntz",
        },
        "id_column": "no",
        "stamp_column": "paid",
        "target_database": f"Other_{lake.database}",
        "target_table": "Paid_Tolls",
    }
    domains = configured_domains([domain_config])
    tolls = domains[-1]
    request = '{"processes": [{"process": "TOLLS"}]}'
    rows = [
        (1, 0.1 + 0.2, Decimal("1.50"), at("2025-02-01")),
        (2, -math.inf, None, at("2025-01-01 00:00:00.000001")),
    ]
    source = SparkTables(
        {
            tolls: create_local_dataframe(
                spark, [*rows, (3, 1.0, None, None)], tolls.schema
            )
        }
    )
    with pytest.raises(ValueError, match="invalid_process"):
        run_request(lake, source, request)
    reports = [
        run_request(lake, source, request, domains, row_limit=1).first()
        for _ in range(3)
    ]
    assert [(report.last_id, report.rows_loaded) for report in reports] == [
        (2, 1),
        (1, 1),
        (1, 0),
    ]

    publish_aliases(lake, "latest", [tolls])
    for table_name in (f"other_{lake.database}.paid_tolls", "toll_main"):
        assert collect_sorted_rows(spark.table(table_name), "no km fee paid") == rows
    with pytest.raises(ValueError, match="share a name"):
        configured_domains([{**domain_config, "target_table": "GRN"}])
