"""Scheduled incremental run: extract and load each feed independently."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from procure_spark.domains import DOMAINS, Domain, domain_named
from procure_spark.operators.conform import union_feeds
from procure_spark.plans.extract import Batch, check_row_limit, extract, read_cursor
from procure_spark.session import run_concurrently, create_local_dataframe
from procure_spark.sources.changes import ChangeSource
from procure_spark.sources.lake import Lake
from procure_spark.sources.ledger import Cursor
from procure_spark.sources.silver import PARTITION_COLUMNS, read_silver
from procure_spark.sources.tables import Journal
from procure_spark.streaming.bookmark import load_new_files

SCHEDULED_ROW_LIMIT = 5_000
ALERTS_SCHEMA = "raised_at timestamp_ntz, domain string, stage string, cause string"
REPORT_SCHEMA = (
    "domain string, status string, failed_stage string, has_new_data boolean, "
    "record_count bigint, last_ts timestamp_ntz, last_id bigint, batch_path string, "
    "rows_loaded bigint, error string"
)

ProgressCallback = Callable[[Domain, str], None]
logger = logging.getLogger(__name__)


class DomainResult(NamedTuple):
    """One row of the run report, including the final cursor unless the ledger is unreadable."""

    domain: str
    status: str
    failed_stage: str | None
    has_new_data: bool
    record_count: int
    last_ts: datetime | None
    last_id: int | None
    batch_path: str | None
    rows_loaded: int
    error: str | None


def alerts(lake: Lake) -> Journal:
    """Return the alerts journal, which holds one record per failure for downstream notifiers."""
    return lake.journal("alerts", ALERTS_SCHEMA)


def log_progress(domain: Domain, milestone: str) -> None:
    logger.info("%s: %s", domain.name, milestone)


def run_increment(
    lake: Lake,
    source: ChangeSource,
    domains: Iterable[str | Domain | None] = DOMAINS,
    row_limit: int | None = SCHEDULED_ROW_LIMIT,
    run_time: datetime | None = None,
    on_progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Extract one page per domain and load its new files; return one ``DomainResult`` row each.

    ``status`` is ``'loaded'``, ``'no_new_data'`` or ``'failed'``. A failure is reported and
    recorded as an alert without stopping the other domains. If a run is interrupted at any point,
    the next one resumes from stored state without losing or duplicating rows. ``on_progress`` is
    called at each domain's ``'landed'``, ``'recorded'`` and ``'written'`` milestones.
    """
    run_counts = Counter(domain_named(name) for name in domains)
    check_row_limit(row_limit)

    def process_pages(domain: Domain) -> list[DomainResult]:
        # A domain that is listed twice processes two pages sequentially.
        return [
            _run_domain(lake, source, domain, row_limit, run_time, on_progress)
            for _ in range(run_counts[domain])
        ]

    results = [
        r
        for runs in run_concurrently(lake.spark, process_pages, run_counts)
        for r in runs
    ]
    return create_local_dataframe(lake.spark, results, REPORT_SCHEMA)


def raise_on_failure(report_df: DataFrame) -> None:
    """Raise ``RuntimeError`` if the run report has failures, for callers that cannot continue."""
    failures = report_df.filter("status = 'failed'").collect()
    if failures:
        raise RuntimeError(
            "; ".join(f"{row.domain} failed: {row.error}" for row in failures)
        )


def with_silver_sizes(
    report_df: DataFrame, lake: Lake, domains: Iterable[Domain] = DOMAINS
) -> DataFrame:
    """Add the current ``silver_rows`` and ``silver_partitions`` counts for each domain's table."""
    tables = {domain: read_silver(lake, domain) for domain in domains}
    counts_df = (
        union_feeds(tables, lambda _: PARTITION_COLUMNS)
        .groupBy("domain", *PARTITION_COLUMNS)
        .count()
    )
    sizes_df = counts_df.groupBy("domain").agg(
        F.sum("count").alias("silver_rows"), count("*").alias("silver_partitions")
    )
    return report_df.join(sizes_df, "domain", "left").fillna(
        0, ["silver_rows", "silver_partitions"]
    )


def _run_domain(
    lake: Lake,
    source: ChangeSource,
    domain: Domain,
    row_limit: int | None,
    run_time: datetime | None,
    on_progress: ProgressCallback,
) -> DomainResult:
    batch = None
    rows_loaded = 0
    failed_stage = None
    cause = None
    try:
        batch = extract(
            lake,
            source,
            domain,
            row_limit,
            run_time,
            lambda: on_progress(domain, "landed"),
        )
        if batch.rows:
            on_progress(domain, "recorded")
        # Load even without a new page: an earlier run may have landed one and failed to load it.
        loads = load_new_files(lake, domain, lambda: on_progress(domain, "written"))
        rows_loaded = sum(load.rows_written for load in loads)
        status = "loaded" if any(load.records_read for load in loads) else "no_new_data"
    except Exception as error:
        status, failed_stage = "failed", "load" if batch else "extract"
        cause = _describe_failure(error)
        logger.exception("%s failed in the %s stage", domain.name, failed_stage)
        # The same fault may break these steps too, and the report must still be produced.
        with _log_and_suppress_errors(f"record the alert for {domain.name}"):
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            alerts(lake).append_row(now, domain.name, failed_stage, cause)
        with _log_and_suppress_errors(f"read the cursor of {domain.name}"):
            batch = batch or Batch(read_cursor(lake, domain))
        batch = batch or Batch(Cursor(None, None))
    return DomainResult(
        domain=domain.name,
        status=status,
        failed_stage=failed_stage,
        has_new_data=batch.rows > 0,
        record_count=batch.rows,
        last_ts=batch.cursor.last_ts,
        last_id=batch.cursor.last_id,
        batch_path=batch.path,
        rows_loaded=rows_loaded,
        error=cause,
    )


@contextmanager
def _log_and_suppress_errors(operation: str) -> Iterator[None]:
    try:
        yield
    except Exception:
        logger.exception("could not %s", operation)


def _describe_failure(error: Exception) -> str:
    """Format the error's type and messages, omitting stack frames (the indented lines)."""
    messages = [
        line for line in str(error).splitlines() if line and not line[0].isspace()
    ]
    return " ".join([f"{type(error).__name__}:", *messages])
