"""Incrementally maintain the supplier list from streaming exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from procure_spark.operators.conform import Feeds, union_conformed
from procure_spark.operators.survivors import longest_names
from procure_spark.sources.lake import Lake
from procure_spark.streaming.batches import start_update_query, is_first_batch

SUPPLIERS_TABLE = "suppliers"

_SUPPLIERS_SCHEMA = "supplier_code string, supplier_name string, first_seen timestamp_ntz, last_seen timestamp_ntz"


def start_supplier_list(
    lake: Lake, exports: Feeds, available_now: bool = True
) -> StreamingQuery:
    """Start a query that tracks each supplier's longest name and first and last update times.

    Spark's state store holds the aggregates by supplier code, and each micro-batch appends only
    the suppliers it affects. Once small files accumulate, the table is compacted to one row per
    supplier.
    """
    table = lake.table(SUPPLIERS_TABLE)
    supplier_records = union_conformed(
        exports, ["supplier_code", "supplier_name", "last_updated"]
    ).select(
        "supplier_code",
        "supplier_name",
        col("last_updated").alias("first_seen"),
        col("last_updated").alias("last_seen"),
    )

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        if is_first_batch(batch_key):
            table.replace(batch_df.hint("rebalance"))
        elif table.append(
            batch_df.hint("rebalance"), load_id=batch_key
        ) and table.fragmented([()]):
            table.replace(read_supplier_list(lake))

    suppliers = _aggregate_suppliers(
        supplier_records.filter(col("supplier_code").isNotNull())
    )
    return start_update_query(
        suppliers, lake, SUPPLIERS_TABLE, write_batch, available_now
    )


def read_supplier_list(lake: Lake) -> DataFrame:
    return _aggregate_suppliers(
        lake.table(SUPPLIERS_TABLE).read(if_absent=_SUPPLIERS_SCHEMA)
    )


def _aggregate_suppliers(supplier_records: DataFrame) -> DataFrame:
    """Aggregate by supplier code using only min and max, so duplicate or late rows are safe."""
    return supplier_records.groupBy("supplier_code").agg(
        longest_names("supplier_name")["supplier_name"].alias("supplier_name"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
