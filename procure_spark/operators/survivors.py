"""Deduplicate to one complete row per key.

These operators use map-side partial aggregation, so each task shuffles only one row per key,
however many rows the key has. The selected row is packed into a struct, which prevents column
pruning, so select the columns you need first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, max_by, struct

# Sort columns that determine the latest exported row for an id.
RECENCY_ORDER = ("last_updated", "batch_path")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    max_row = max_by(struct(*value_cols), struct(*order_by)).alias("_best")
    return (
        df.groupBy(*keys)
        .agg(max_row)
        .select(*[name if name in keys else f"_best.{name}" for name in df.columns])
    )


def get_latest_records(
    history_df: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the latest row per key by update timestamp, then by greatest batch path."""
    return greatest_per_key(history_df, keys, RECENCY_ORDER)


def deduplicate_versions(history_df: DataFrame) -> DataFrame:
    """Deduplicate on id and update timestamp, keeping the row with the greatest batch path."""
    return greatest_per_key(history_df, ("id", "last_updated"), ("batch_path",))


def longest_names(*name_cols: str) -> Column:
    """Return an aggregate that selects the row with the longest names, as a struct holding them.

    All lengths are compared first, in column order, and ties go to the names that sort first.
    Lengths count code points, including padding, and null is shorter than the empty string.
    """
    length_ranks = [coalesce(-length(c), lit(1)).alias(f"_{c}_rank") for c in name_cols]
    return F.min(struct(*length_ranks, *name_cols))
