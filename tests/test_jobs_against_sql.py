"""Check that each job with a SQL equivalent matches its ``sql/NAME.sql`` run in DuckDB."""

from pathlib import Path

import pytest

import procure_spark
from procure_spark.cli import discover_jobs
from tests.support import assert_matches_sql

SQL_FILES = sorted(Path(procure_spark.__file__).parent.glob("*/sql/*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, folder, statement):
    result = discover_jobs()[statement.stem](spark, folder)
    assert_matches_sql(result, statement.read_text(encoding="utf-8"), folder)
