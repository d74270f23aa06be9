"""Recovery drills: inject faults into a run in a scratch lake.

Recovery depends on the file system's rename and listing semantics. Run the drills on any new
cluster or storage backend before using it for the daily run.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame

from procure_spark.domains import Domain
from procure_spark.plans.increment import (
    ProgressCallback,
    raise_on_failure,
    run_increment,
)
from procure_spark.sources.changes import ChangeSource
from procure_spark.sources.lake import Lake

MILESTONES = ("landed", "recorded", "written")


class SimulatedCrash(BaseException):
    """A simulated process kill. Extends ``BaseException`` to bypass the run's error handling."""


def run_with_failures(
    lake: Lake, source: ChangeSource, cannot_land: Domain, cannot_load: Domain
) -> DataFrame:
    """Run all feeds, forcing two to fail by placing regular files at their output directories."""
    lake.files.write_text(lake.path("bronze", cannot_land.name), "")
    lake.files.write_text(lake.path("tables", cannot_load.silver_table), "")
    return run_increment(lake, source, row_limit=None)


def run_with_crashes(lake: Lake, source: ChangeSource, domain: Domain) -> None:
    """Crash a feed's run at each milestone in turn, then run it to completion."""
    for milestone in MILESTONES:
        with suppress(SimulatedCrash):
            run_increment(
                lake, source, [domain], row_limit=None, on_progress=_crash_at(milestone)
            )
    raise_on_failure(run_increment(lake, source, [domain], row_limit=None))


def _crash_at(milestone: str) -> ProgressCallback:
    def on_progress(_: Domain, current_milestone: str) -> None:
        if current_milestone == milestone:
            raise SimulatedCrash(milestone)

    return on_progress
