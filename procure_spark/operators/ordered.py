"""Window functions over ordered groups of any size, up to a whole table.

A standard window sorts each group in a single task. Here a large group is range-partitioned into
slices of roughly equal size. The window runs within each slice, and per-slice summaries supply
the carry-over from the other slices. Groups that are not skewed use a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from procure_spark.operators.skew import HotKeys
from procure_spark.session import materialize, shuffle_partitions

_GROUP = "_group"
_SLICE = "_slice"
_CARRY = "_carry"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into steps that can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over the ordered rows of one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into a summary value, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the carry-over from other slices using the group's ordered summaries."""
    merge: Callable[[Column, Column], Column]
    """Combines the slice-local value with the carry-over; either may be null."""


def _running_scan(
    agg_fn: Callable, merge_fn: Callable, value: Column | str
) -> WindowScan:
    return WindowScan(
        within=lambda window: agg_fn(value).over(window.rowsBetween(_START, 0)),
        summary=lambda _: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(_START, -1)
        ),
        merge=merge_fn,
    )


def running_sum(value: Column | str) -> WindowScan:
    """Return a scan for the group's cumulative sum, including the current row."""
    return _running_scan(
        F.sum, lambda local, carry: coalesce(local + carry, local, carry), value
    )


def running_min(value: Column | str) -> WindowScan:
    """Return a scan for the minimum non-null value up to and including the current row."""
    return _running_scan(F.min, least, value)


def running_max(value: Column | str) -> WindowScan:
    """Return a scan for the maximum non-null value up to and including the current row."""
    return _running_scan(F.max, greatest, value)


def position() -> WindowScan:
    """Return a scan for the 1-based row number within the group, as a ``bigint``."""
    return running_sum(lit(1))


def _group_scan(agg_fn: Callable, value: Column | str) -> WindowScan:
    return WindowScan(
        within=lambda window: agg_fn(value).over(window.rowsBetween(_START, _END)),
        summary=lambda _: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(_START, _END)
        ),
        merge=lambda _, carry: carry,
    )


def group_sum(value: Column | str) -> WindowScan:
    """Return a scan for the sum over all rows of the group."""
    return _group_scan(F.sum, value)


def group_min(value: Column | str) -> WindowScan:
    """Return a scan for the minimum non-null value in the group."""
    return _group_scan(F.min, value)


def _offset_scan(
    shift: Callable, boundary: Callable, columns: Sequence[Column | str]
) -> WindowScan:
    row = struct(*columns)
    return WindowScan(
        within=lambda window: shift(row).over(window),
        summary=lambda sort_key: boundary(row, sort_key),
        across=lambda summary, window: shift(summary).over(window),
        merge=coalesce,
    )


def previous_row(*columns: Column | str) -> WindowScan:
    """Return a scan for the previous row's columns as a struct; null on the group's first row."""
    return _offset_scan(lag, max_by, columns)


def next_row(*columns: Column | str) -> WindowScan:
    """Return a scan for the next row's columns as a struct; null on the group's last row."""
    return _offset_scan(lead, min_by, columns)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, WindowScan],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per scan, with each group sorted by ``order_by`` ascending, nulls first.

    ``order_by`` must be unique within a group. Pass ``hot`` to use hot keys detected on a
    DataFrame that is cheaper to compute than ``df``.
    """
    hot = HotKeys.find(df, keys) if hot is None else hot
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_cols = {name: scan.within(window) for name, scan in scans.items()}
    if not hot:
        return df.withColumns(window_cols)
    non_hot_df = df.filter(~hot.match()).withColumns(window_cols)
    return non_hot_df.unionByName(
        scan_large_groups(df.filter(hot.match()), keys, order_by, scans)
    )


def scan_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    """Apply scans like ``scan_groups`` to a few large groups, or the whole table if no keys.

    Range boundaries are sampled, so the partitioned rows are materialized to ensure that the
    summaries and the windows see the same slices. The broadcast has at most one row per slice
    plus one per group.
    """
    slice_count = shuffle_partitions(df.sparkSession)
    partitioned_df = materialize(
        df.repartitionByRange(slice_count, *keys, *order_by).withColumns(
            _slice_columns(keys)
        )
    )

    summary_df = partitioned_df.groupBy(_GROUP, _SLICE).agg(
        *[scan.summary(struct(*order_by)).alias(name) for name, scan in scans.items()]
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carry = struct(
        *[scan.across(col(n), group_window).alias(n) for n, scan in scans.items()]
    )
    carry_df = summary_df.select(_GROUP, _SLICE, carry.alias(_CARRY))

    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    return (
        partitioned_df.repartitionById(slice_count, _SLICE)
        .withColumns({name: scan.within(slice_window) for name, scan in scans.items()})
        .join(broadcast(carry_df), [_GROUP, _SLICE])
        .select(
            *df.columns,
            *[scan.merge(col(n), col(_CARRY)[n]).alias(n) for n, scan in scans.items()],
        )
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    after: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers across a table by ``order_by``, starting at ``after + 1``.

    With ``keys``, each of a few large groups is numbered independently. Only one sort is needed:
    rows are numbered within each slice, then offset by the row count of the preceding slices.
    The broadcast has at most one row per slice plus one per group.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {**_slice_columns(keys), name: monotonically_increasing_id()}
        )
    )
    summary_df = sorted_df.groupBy(_GROUP, _SLICE).agg(
        count("*").alias("_rows"), F.max(name).alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(_GROUP).orderBy(_SLICE))
    offsets_df = summary_df.select(
        _GROUP, _SLICE, (running_count - col("_last")).alias(_CARRY)
    )
    return (
        sorted_df.join(broadcast(offsets_df), [_GROUP, _SLICE])
        .withColumn(name, col(name) + col(_CARRY) + lit(after))
        .drop(_GROUP, _SLICE, _CARRY)
    )


def _slice_columns(keys: Sequence[str]) -> dict[str, Column]:
    """Return the group key, as a struct for null-safe joins, and the row's partition id."""
    return {_GROUP: struct(*keys) if keys else lit(0), _SLICE: spark_partition_id()}
