"""Incrementally maintain daily receipt totals from a stream that includes corrections.

Spark's state store holds the latest version of each id. A micro-batch reads and writes state only
for its own ids, and emits the versions to add and retract. These deltas are applied to the totals
table, whose size is bounded by the date range, so the totals never need a full recompute.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    date_from_unix_date,
    expr,
    from_json,
    lit,
    struct,
    substring_index,
    to_json,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from procure_spark.functions.money import total
from procure_spark.functions.parsing import to_number
from procure_spark.functions.times import format_timestamp
from procure_spark.sources.lake import Lake
from procure_spark.streaming.batches import start_update_query, is_first_batch

TOTALS_TABLE = "receipt_daily_totals"
# Consecutive ids share a state key, which avoids most calls into Python.
IDS_PER_STATE_KEY = 512

_TOTALS_SCHEMA = (
    "day date, currency_code string, receipt_lines bigint, net_total decimal(38,4), "
    "batch_key string"
)
_POSTING_SCHEMA = "day int, currency_code string, amount decimal(16,4)"


def start_daily_totals(
    lake: Lake, receipts: DataFrame, available_now: bool = True
) -> StreamingQuery:
    """Start a query that maintains the line count and net amount per receipt day and currency.

    Only the latest version of each id is counted. The totals record the key of the last applied
    micro-batch, which makes retries idempotent.
    """
    table = lake.table(TOTALS_TABLE)

    def apply_batch(batch_df: DataFrame, batch_key: str) -> None:
        totals = table.read(if_absent=_TOTALS_SCHEMA).where(
            lit(not is_first_batch(batch_key))
        )
        if totals.where(col("batch_key") == batch_key).isEmpty():
            updated_totals = _apply_changes_to_totals(
                totals.drop("batch_key"), batch_df
            )
            table.replace(updated_totals.withColumn("batch_key", lit(batch_key)))

    changes = _get_version_changes(_versions(receipts))
    return start_update_query(changes, lake, TOTALS_TABLE, apply_batch, available_now)


def read_daily_totals(lake: Lake) -> DataFrame:
    return lake.table(TOTALS_TABLE).read(if_absent=_TOTALS_SCHEMA).drop("batch_key")


def _versions(receipts: DataFrame) -> DataFrame:
    """Encode each row as a NUL-delimited string that sorts by recency and ends in its JSON posting."""
    posting = struct(
        unix_date(col("grn_date").cast("date")).alias("day"),
        "currency_code",
        to_number("net_amount").alias("amount"),
    )
    parts = array(format_timestamp(col("last_updated")), "batch_path", to_json(posting))
    return receipts.select(
        "id", array_join(parts, "\0", null_replacement="").alias("version")
    )


def _get_version_changes(versions: DataFrame) -> DataFrame:
    """Emit the new and previous version of each id whose latest version changes in a micro-batch.

    The helpers are nested so that they are serialized by value and shipped to the executors.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest_versions = (
                pa.table(batch).group_by("id").aggregate([("version", "max")])
            )
            yield from latest_versions.rename_columns(batch.column_names).to_batches()

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_versions = dict(zip(*state.get)) if state.exists else {}
        latest_versions = dict(previous_versions)
        for chunk in chunks:
            for line_id, version in zip(
                chunk["id"].tolist(), chunk["version"].tolist()
            ):
                latest_versions[line_id] = max(
                    version, latest_versions.get(line_id, "")
                )
        version_pairs = (
            (version, previous_versions.get(line_id))
            for line_id, version in latest_versions.items()
        )
        changes = [(new, old) for new, old in version_pairs if new != old]
        if changes:
            state.update((list(latest_versions), list(latest_versions.values())))
            yield pd.DataFrame(changes, columns=["counted", "withdrawn"])

    pre_aggregated = versions.mapInArrow(pre_aggregate, versions.schema)
    state_groups = pre_aggregated.withColumn(
        "entry", expr(f"id DIV {IDS_PER_STATE_KEY}")
    ).groupBy("entry")
    return state_groups.applyInPandasWithState(
        update_state,
        outputStructType="counted string, withdrawn string",
        stateStructType="ids array<bigint>, versions array<string>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def _apply_changes_to_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    def build_deltas(version_col: str, sign: int) -> DataFrame:
        posting = from_json(substring_index(version_col, "\0", -1), _POSTING_SCHEMA)
        return (
            changes.dropna(subset=version_col)
            .withColumn("posting", posting)
            .select(
                date_from_unix_date("posting.day").alias("day"),
                "posting.currency_code",
                lit(sign).alias("receipt_lines"),
                (col("posting.amount") * sign).alias("net_total"),
            )
        )

    return (
        totals.unionByName(build_deltas("counted", 1))
        .unionByName(build_deltas("withdrawn", -1))
        .groupBy("day", "currency_code")
        .agg(
            F.sum("receipt_lines").alias("receipt_lines"),
            total("net_total").alias("net_total"),
        )
        .where("receipt_lines > 0")
    )
