"""Re-extract the cursor ranges of damaged (lost or truncated) batches.

The cursor has already advanced past these ranges, so incremental extracts never revisit them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    hour,
    lag,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from procure_spark.domains import Domain
from procure_spark.functions.times import (
    EPOCH,
    months_since,
    descending_time_key,
    timestamp_literal,
)
from procure_spark.operators.conform import Feeds, union_feeds
from procure_spark.operators.ordered import running_min, scan_large_groups
from procure_spark.plans.extract import Batch, land_batch
from procure_spark.session import materialize, run_concurrently, unique_name
from procure_spark.sources.lake import Lake
from procure_spark.sources.ledger import (
    CURSOR_ORDER,
    INITIAL_CURSOR,
    Cursor,
    row_cursor,
)


class ReextractResult(NamedTuple):
    lines: DataFrame
    """Each line's ``domain``, ``id``, ``last_updated`` and the ``damaged_path`` that covers it."""
    batches: dict[Domain, Batch]
    """The batch written for each feed. It has no path if there was nothing to re-extract."""


def reextract_damaged(
    lake: Lake,
    lines: Feeds,
    histories: Feeds,
    ledger: DataFrame,
    run_time: datetime | None = None,
) -> ReextractResult:
    """Re-extract the source lines currently in a damaged batch's range, as one batch per feed.

    The next load picks the files up as new. The ledger and its cursors are not modified.
    """
    affected_lines = materialize(lines_in_damaged_ranges(lines, histories, ledger))
    now = run_time or datetime.now(timezone.utc)

    def reextract_feed(domain: Domain) -> Batch:
        ids = affected_lines.filter(col("domain") == domain.name)
        # Extract every row of an affected id, even if its timestamp is outside the damaged ranges.
        timestamps = lines[domain].select(*CURSOR_ORDER).join(ids, "id", "semi")
        rows = prefilter_by_timestamps(lines[domain], timestamps).join(
            ids, "id", "semi"
        )
        name = unique_name(f"year={now:%Y}/month={now:%m}/redo_{now:%Y%m%dT%H%M%S}")
        return land_batch(
            lake, domain, rows, lake.path("bronze", domain.name, name)
        ) or Batch(INITIAL_CURSOR)

    return ReextractResult(
        affected_lines,
        dict(zip(lines, run_concurrently(lake.spark, reextract_feed, lines))),
    )


def lines_in_damaged_ranges(
    lines: Feeds, histories: Feeds, ledger: DataFrame
) -> DataFrame:
    """Return lines in the range of any batch with fewer distinct ids than its ledger record count.

    A line belongs to the first ledger record whose cursor is at or after it. Lines and records are
    unioned and scanned in descending cursor order to avoid comparing each line with many ranges.
    Lines with timestamps far from any damaged range are filtered out first.
    """
    batch_key = ["domain", "batch_path"]
    exported = union_feeds(histories, lambda _: ["batch_path", "id"])
    landed_counts = exported.groupBy(*batch_key).agg(
        count_distinct("id").alias("landed")
    )
    is_damaged = coalesce("landed", lit(0)) < col("record_count")
    ledger = ledger.filter(col("domain").isin([domain.name for domain in lines]))
    damaged_path = when(is_damaged, col("batch_path")).alias("damaged_path")
    records = ledger.join(landed_counts, batch_key, "left").select(
        "domain",
        col("last_ts").alias("last_updated"),
        col("last_id").alias("id"),
        struct("last_ts", "last_id", damaged_path).alias("record"),
    )
    records = materialize(records)

    min_cursors = dict(
        ledger.groupBy("domain")
        .agg(F.min(row_cursor(["last_ts", "last_id"])))
        .collect()
    )
    eligible_lines = {
        domain: rows.filter(
            min(
                INITIAL_CURSOR, Cursor(*min_cursors.get(domain.name, INITIAL_CURSOR))
            ).pending()
        )
        for domain, rows in lines.items()
    }
    candidates = {
        domain: _prefilter_by_damaged_ranges(
            rows, records.filter(col("domain") == domain.name)
        )
        for domain, rows in eligible_lines.items()
    }
    descending_keys = {
        "age": descending_time_key(col("last_updated")),
        "falling_id": bitwise_not("id"),
        "is_line": col("record").isNull(),
    }
    line_keys = union_feeds(candidates, lambda _: CURSOR_ORDER)
    timeline = line_keys.unionByName(records, allowMissingColumns=True).withColumns(
        descending_keys
    )
    scans = {"next": running_min("record")}
    matched = scan_large_groups(
        timeline, ["domain"], list(descending_keys), scans
    ).filter("is_line")
    return matched.select("domain", "id", "last_updated", "next.damaged_path").dropna()


def prefilter_by_timestamps(rows: DataFrame, reference: DataFrame) -> DataFrame:
    """Prefilter ``rows`` without a shuffle, keeping at least those with a ``reference`` timestamp."""
    ts = _null_safe_timestamp()
    ranges = reference.groupBy(_epoch_hour(ts)).agg(
        F.min(ts).alias("start"), F.max(ts).alias("end")
    )
    return _filter_by_time_ranges(rows, ranges, _epoch_hour)


def _prefilter_by_damaged_ranges(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Prefilter a feed's lines without a shuffle, keeping at least those in a damaged range.

    Each hour's damaged ranges fall between the last earlier record and its last damaged record.
    """
    ts = col("last_updated")
    is_damaged = col("record.damaged_path").isNotNull()
    hourly_bounds = records.groupBy("domain", _epoch_hour(ts)).agg(
        F.min(ts).alias("first"),
        F.max(ts).alias("last"),
        F.max(when(is_damaged, ts)).alias("end"),
    )
    previous_ts = lag("last").over(Window.partitionBy("domain").orderBy("last"))
    start = coalesce(
        previous_ts, least("first", timestamp_literal(INITIAL_CURSOR.last_ts))
    ).alias("start")
    return _filter_by_time_ranges(
        rows, hourly_bounds.select(start, "end").dropna(), partial(months_since, EPOCH)
    )


def _filter_by_time_ranges(
    rows: DataFrame, ranges: DataFrame, to_period: Callable[[Column], Column]
) -> DataFrame:
    """Keep rows between any range's ``start`` and ``end``, using a range join binned by period.

    There is at most one range per hour, so the broadcast size is bounded by the time span covered,
    regardless of the number of lines and batches.
    """
    ts = _null_safe_timestamp()
    start = col("_start")
    end = col("_end")
    bounds = ranges.select("start", "end").toDF("_start", "_end")
    binned_ranges = bounds.withColumn(
        "_period", explode(sequence(to_period(start), to_period(end)))
    )
    join_condition = (to_period(ts) == col("_period")) & ts.between(start, end)
    return rows.join(broadcast(binned_ranges), join_condition, "semi")


def _null_safe_timestamp() -> Column:
    """Return ``last_updated``, defaulting to the epoch so that null timestamps match each other."""
    return coalesce("last_updated", timestamp_literal(EPOCH))


def _epoch_hour(ts: Column) -> Column:
    return unix_date(ts.cast("date")).cast("bigint") * 24 + hour(ts)
