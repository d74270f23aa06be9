"""As-of join: match each row to the latest event at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from procure_spark.operators.ordered import group_min, running_max, scan_groups


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    else_next: bool = False,
) -> DataFrame:
    """Add the struct ``output_col`` with the key's latest event at or before each row's time.

    If there is no such event, the struct is null, or the key's first event with ``else_next``.
    Both inputs must have ``keys``, ``time_col`` and ``id``; the highest id breaks timestamp ties.
    Events with a null key or time never match. The inputs are unioned into one timeline per key
    and scanned once, which avoids joining each row to all of its earlier events.
    """
    payload_cols = [
        column for column in events.columns if column not in (*keys, time_col, "id")
    ]
    event_structs = events.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, "id", struct(time_col, "id", *payload_cols).alias("_event")
    )
    timeline = df.unionByName(event_structs, allowMissingColumns=True).withColumn(
        "_is_row", col("_event").isNull()
    )
    scans = {"_latest": running_max("_event")}
    if else_next:
        scans["_first"] = group_min("_event")
    scanned = scan_groups(timeline, keys, [time_col, "_is_row", "id"], scans)
    return scanned.filter("_is_row").select(
        *df.columns, coalesce(*scans).alias(output_col)
    )
