"""Derive current state, validity periods and column changes from an export history or silver.

A version is a distinct ``(id, last_updated)``. Versions exported more than once are deduplicated
by keeping the row with the greatest ``batch_path``, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, max_by, posexplode, struct

from procure_spark.domains import Domain
from procure_spark.functions.times import format_timestamp
from procure_spark.operators.ordered import (
    WindowScan,
    next_row,
    position,
    previous_row,
    scan_groups,
)
from procure_spark.operators.skew import HotKeys
from procure_spark.operators.survivors import RECENCY_ORDER, deduplicate_versions


def current_state(history: DataFrame) -> DataFrame:
    """Return the full latest record for each id, with its version count in ``versions``.

    Exports do not capture deletes, so records deleted at the source are retained.
    """
    latest_record = max_by(struct(*history.drop("id").columns), struct("last_updated"))
    lines = (
        deduplicate_versions(history)
        .groupBy("id")
        .agg(latest_record.alias("newest"), count("last_updated").alias("versions"))
    )
    return lines.select("id", "newest.*", "versions")


def _scan_versions(history: DataFrame, scans: Mapping[str, WindowScan]) -> DataFrame:
    hot_keys = HotKeys.find(history, ["id"])
    versions = deduplicate_versions(history).drop("batch_path")
    return scan_groups(versions, ["id"], ["last_updated"], scans, hot_keys)


def validity_periods(history: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per version, valid over ``[valid_from, valid_to)``."""
    tracked_columns = [
        name for name in history.columns if name not in ("id", *RECENCY_ORDER)
    ]
    versions = _scan_versions(
        history, {"version_no": position(), "next": next_row("last_updated")}
    )
    return versions.select(
        "id",
        col("version_no").cast("int"),
        col("last_updated").alias("valid_from"),
        col("next.last_updated").alias("valid_to"),
        col("next").isNull().alias("is_current"),
        *tracked_columns,
    )


def column_changes(history: DataFrame, domain: Domain) -> DataFrame:
    """Return one row per column changed between consecutive versions, comparing raw values."""
    column_names = domain.business_columns
    values = [
        format_timestamp(col(name)) if name in domain.time_columns else name
        for name in column_names
    ]
    packed = history.select("id", *RECENCY_ORDER, array(*values).alias("values"))
    with_previous = _scan_versions(packed, {"before": previous_row("values")})
    exploded = with_previous.filter(col("before.values") != col("values")).select(
        "id",
        col("last_updated").alias("changed_at"),
        "before",
        posexplode("values").alias("index", "new_value"),
    )
    changes = exploded.select(
        "id",
        "changed_at",
        lit(list(column_names))[col("index")].alias("column_name"),
        col("before.values")[col("index")].alias("old_value"),
        "new_value",
    )
    return changes.filter("old_value IS DISTINCT FROM new_value")
