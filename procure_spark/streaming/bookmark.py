"""Load each landed file exactly once, using the file stream's checkpoint as the bookmark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from procure_spark.domains import Domain
from procure_spark.plans.load import LoadReport, load_files
from procure_spark.sources.bronze import list_landed_files
from procure_spark.sources.lake import Lake
from procure_spark.streaming.batches import process_available_batches, file_stream


def load_new_files(
    lake: Lake, domain: Domain, on_written: Callable[[], None] = lambda: None
) -> list[LoadReport]:
    """Load all of the domain's unprocessed files in one batch, then advance the bookmark.

    A load that an earlier run left unfinished is completed first, so up to two reports are
    returned. ``on_written`` is called after each write, before its bookmark is committed.
    """
    if not lake.files.exists(lake.path("bronze", domain.name)):
        return []
    reports = []

    def load_batch(files_df: DataFrame, batch_key: str) -> None:
        reports.append(load_files(lake, domain, files_df, load_id=batch_key))
        on_written()

    new_files_df = list_landed_files(lake, domain, file_stream(lake))
    process_available_batches(
        new_files_df, lake, f"{domain.silver_table}_bookmark", load_batch
    )
    return reports
