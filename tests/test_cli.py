from pathlib import Path

import pytest

from procure_spark.cli import main, discover_jobs
from tests.support import get_dataset_path, records, collect_sorted_rows


def test_run_output_can_be_queried_published_and_compacted(spark, lake, tmp_path):
    lake_args = ["--lake", lake.path(), "--database", lake.database]
    source_args = ["--dataset", get_dataset_path("sf0.001")]
    request_args = [
        "--request",
        '{"processes": [{"process": "PUR"}]}',
        "--row-limit",
        "7",
    ]
    assert main(["run", *lake_args, *source_args, *request_args]) == 0
    assert main(["extract", *lake_args, *source_args, "--row-limit", "2", "PUR"]) == 0
    assert main(["load", *lake_args, "PUR"]) == 0
    assert main(["compact", *lake_args, "PUR"]) == 0

    output = str(tmp_path / "answer")
    assert (
        main(
            ["sql", *lake_args, "--output", output, "SELECT count(*) AS n FROM pur_grn"]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [(9,)]
    assert main(["publish", *lake_args, "--versions", "latest"]) == 0
    assert spark.table(f"{lake.database}.pur_grn").count() == 9


def test_failed_run_returns_exit_code_one(lake, tmp_path):
    lake_args = ["--lake", lake.path(), "--database", lake.database]
    assert (
        main(["run", *lake_args, "--dataset", str(tmp_path), "--domains", "GRN"]) == 1
    )


def test_jobs_are_listed_and_run_by_name(spark, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "run_request_validation" in capsys.readouterr().out

    folder = get_dataset_path("sf0.001")
    output = str(tmp_path / "answer")
    assert (
        main(["job", "run_request_validation", "--dataset", folder, "--output", output])
        == 0
    )
    requests = spark.read.parquet(output).select("request_id").distinct()
    assert requests.count() == len(records(folder, "run_requests"))


def test_every_job_is_documented():
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in job_docs] == []


@pytest.mark.parametrize("fault", [["--domains", "pur"], ["--row-limit", "0"]])
def test_rejects_invalid_arguments(fault):
    with pytest.raises(SystemExit):
        main(["run", "--lake", "lake", "--dataset", "tables", *fault])
