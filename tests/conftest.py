"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest

from procure_spark import build_session
from procure_spark.operators.skew import MIN_HOT_ROWS_SETTING
from procure_spark.session import unique_name
from procure_spark.sources.lake import Lake
from tests.odd_data import write_edge_case_dataset
from tests.support import get_dataset_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use time zones with daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/Berlin",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), database=unique_name("test"))


@pytest.fixture
def small_keys_are_hot(spark):
    """Lower the hot key threshold so that small inputs exercise skew handling."""
    spark.conf.set(MIN_HOT_ROWS_SETTING, "1")
    yield
    spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.fixture
def unmerged_shuffles(spark):
    """Plan small inputs like large ones: more partitions, no coalescing and no auto-broadcast."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_plan(request):
    if request.param == "hot keys":
        request.getfixturevalue("small_keys_are_hot")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    """Return the sample or edge case dataset path; the latter also lowers the hot key threshold."""
    if request.param == "sample":
        return get_dataset_path("sf0.01")
    request.getfixturevalue("small_keys_are_hot")
    return request.getfixturevalue("odd_folder")
