"""Incremental extract: land a feed's new and changed rows as CSV, then advance its cursor."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, when

from procure_spark.domains import Domain, domain_named
from procure_spark.functions.parsing import to_id, to_time
from procure_spark.operators.conform import Feeds, union_feeds
from procure_spark.operators.ordered import number_rows
from procure_spark.session import create_local_dataframe
from procure_spark.sources.bronze import MAX_RECORDS_PER_FILE, read_csv, write_csv
from procure_spark.sources.changes import ChangeSource
from procure_spark.sources.lake import Lake
from procure_spark.sources.ledger import (
    CURSOR_ORDER,
    INITIAL_CURSOR,
    Cursor,
    cursor_ledger,
    get_latest_cursors,
    row_cursor,
)

DEFAULT_ROW_LIMIT = 100


@dataclass(frozen=True)
class Batch:
    """The result of one extract. An empty batch has no path and keeps the previous cursor."""

    cursor: Cursor
    path: str | None = None
    rows: int = 0
    files: int = 0
    bytes: int = 0


def check_row_limit(row_limit: int | None) -> None:
    if row_limit is not None and row_limit < 1:
        raise ValueError(
            f"row_limit must be positive, or None for no limit, not {row_limit}"
        )


def next_page(
    source: ChangeSource, domain: Domain, cursor: Cursor, row_limit: int | None
) -> DataFrame:
    """Return the first ``row_limit`` pending rows in cursor order.

    The page is sorted with one task per output file. If ``row_limit`` is None, all pending rows
    are returned without a shuffle, in cursor order within each file.
    """
    df = source.rows_after(domain, cursor, row_limit)
    if row_limit is not None:
        num_files = math.ceil(row_limit / MAX_RECORDS_PER_FILE)
        df = df.repartitionByRange(num_files, *domain.cursor_order)
    return df.sortWithinPartitions(*domain.cursor_order)


def read_cursor(lake: Lake, domain: Domain) -> Cursor:
    return get_latest_cursors(cursor_ledger(lake).read(), [domain])[domain]


def extract(
    lake: Lake,
    source: ChangeSource,
    domain: str | Domain | None,
    row_limit: int | None = DEFAULT_ROW_LIMIT,
    run_time: datetime | None = None,
    on_landed: Callable[[], None] = lambda: None,
) -> Batch:
    """Land the domain's next page, then commit its cursor to the ledger.

    The batch is a folder under ``DOMAIN/year=YYYY/month=MM`` for ``run_time``, which defaults to
    the current UTC time. Its name includes the start cursor, so a run that finds a landed but
    uncommitted batch commits that batch instead of extracting its rows again.
    """
    domain = domain_named(domain)
    check_row_limit(row_limit)
    cursor = read_cursor(lake, domain)

    uncommitted = lake.files.glob(
        lake.path("bronze", _batch_path(domain, cursor, "*", "*", "*"))
    )
    if uncommitted:
        batch = _summarize_landed(lake, domain, uncommitted[0])
    else:
        now = run_time or datetime.now(timezone.utc)
        path = _batch_path(
            domain, cursor, f"{now:%Y}", f"{now:%m}", f"{now:%Y%m%dT%H%M%S}"
        )
        page_df = next_page(source, domain, cursor, row_limit)
        batch = land_batch(lake, domain, page_df, lake.path("bronze", path))
    if batch is None:
        return Batch(cursor)

    on_landed()
    cursor_ledger(lake).append_row(domain.name, *batch.cursor, batch.path, batch.rows)
    return batch


def read_batch(lake: Lake, domain: Domain, batch: Batch) -> DataFrame:
    """Read a landed batch from bronze using the domain's schema."""
    if batch.path is None:
        return create_local_dataframe(lake.spark, [], domain.schema)
    return read_csv(lake.spark, lake.path("bronze", batch.path), domain.schema)


def _batch_path(
    domain: Domain, start: Cursor, year: str, month: str, run_ts: str
) -> str:
    cursor_suffix = f"{start.last_ts:%Y%m%dT%H%M%S%f}_{start.last_id}"
    return (
        f"{domain.name}/year={year}/month={month}/dump_{run_ts}_after_{cursor_suffix}"
    )


def _batch_summary(cursor_cols: Sequence[str] = CURSOR_ORDER) -> list[Column]:
    return [count("*").alias("rows"), F.max(row_cursor(cursor_cols)).alias("cursor")]


def land_batch(
    lake: Lake, domain: Domain, page_df: DataFrame, folder: str
) -> Batch | None:
    """Write the page to a new folder of CSV files, or return None if it is empty.

    The row count and cursor are observed during the write, so they match the landed data even if
    the source changes concurrently.
    """
    observation = Observation()
    with lake.files.staging() as staging_dir:
        write_csv(
            page_df.observe(observation, *_batch_summary(domain.cursor_order)),
            staging_dir,
        )
        if not observation.get["rows"]:
            return None
        lake.files.move(staging_dir, folder)
    return _build_batch(lake, folder, **observation.get)


def _summarize_landed(lake: Lake, domain: Domain, folder: str) -> Batch:
    df = read_csv(lake.spark, folder, schema=None)
    keys_df = df.select(to_time(domain.stamp_column), to_id(domain.id_column)).toDF(
        *CURSOR_ORDER
    )
    return _build_batch(lake, folder, *keys_df.agg(*_batch_summary()).first())


def _build_batch(
    lake: Lake, folder: str, rows: int, cursor: tuple[datetime, int]
) -> Batch:
    path = folder.removeprefix(lake.path("bronze") + "/")
    return Batch(Cursor(*cursor), path, rows, *lake.files.usage(folder))


def plan_pages(feeds: Feeds, row_limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Compute, in one pass, every page that repeated extracts from an empty ledger would fetch.

    A page covers the rows from ``(from_ts, from_id)`` exclusive to ``(last_ts, last_id)``
    inclusive, so a backfill can fetch all pages in parallel.
    """
    check_row_limit(row_limit)
    keys_df = union_feeds(feeds, lambda _: CURSOR_ORDER).filter(
        INITIAL_CURSOR.pending()
    )
    numbered_df = number_rows(keys_df, CURSOR_ORDER, "n", keys=["domain"])
    page_no = expr(f"(n - 1) DIV {int(row_limit)} + 1").alias("page_no")
    pages_df = numbered_df.groupBy("domain", page_no).agg(*_batch_summary())

    # A page's end cursor is the next page's start. Emitting it twice avoids a window or a join.
    is_start = col("step") == 1
    bounds_df = (
        pages_df.withColumn("step", explode(lit([0, 1])))
        .groupBy("domain", (col("page_no") + col("step")).alias("page_no"))
        .agg(
            coalesce(
                F.max(when(is_start, col("cursor"))), INITIAL_CURSOR.literal()
            ).alias("start"),
            F.max(when(~is_start, col("cursor"))).alias("end"),
            F.max(when(~is_start, col("rows"))).alias("record_count"),
        )
    )
    return bounds_df.filter(col("end").isNotNull()).select(
        "domain",
        "page_no",
        col("start.last_ts").alias("from_ts"),
        col("start.last_id").alias("from_id"),
        "end.*",
        "record_count",
    )
