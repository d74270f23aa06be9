"""Materialized DataFrames with size estimates, so that small ones are cheap to read and join.

A checkpoint keeps one partition per task that wrote it, regardless of row count, and Spark has no
size statistics for it. A multi-step job then launches a full set of tasks for every read and
shuffles both sides of every join, even when little data remains.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    StringType,
    StructType,
)

from procure_spark.session import materialize

# Smaller partitions are coalesced, as long as every core still gets a task.
TASK_BYTES = 4 << 20
# Matches Spark's default broadcast threshold for tables with size statistics.
MAX_BROADCAST_BYTES = 10 << 20

_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_HEADER_BYTES = 16


@dataclass(frozen=True)
class MaterializedFrame:
    rows: DataFrame
    size: int
    """Estimated in-memory size in bytes; 0 only if there are no rows."""

    @property
    def lookup(self) -> DataFrame:
        """Return the rows for a join, with a broadcast hint if small and the session allows it.

        Use this only with a single integer join key. With any other key, even a tiny broadcast
        holds a full memory page on every executor until long after the join has finished.
        """
        broadcast_enabled = not self.rows.sparkSession.conf.get(
            _BROADCAST_SETTING
        ).startswith("-")
        return (
            broadcast(self.rows)
            if broadcast_enabled and self.size <= MAX_BROADCAST_BYTES
            else self.rows
        )


def materialize_with_stats(df: DataFrame) -> MaterializedFrame:
    """Materialize ``df``, estimate its size in the same pass and coalesce small partitions."""
    observation = Observation()
    row_size = _estimate_bytes(struct(*df.columns), df.schema)
    materialized = materialize(
        df.observe(observation, F.sum(lit(row_size)).alias("size"))
    )
    size = observation.get["size"] or 0
    cores = df.sparkSession.sparkContext.defaultParallelism
    return MaterializedFrame(
        materialized.coalesce(cores * (size // (cores * TASK_BYTES) + 1)), size
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size of ``value`` in bytes, returning a plain int for fixed-width types."""
    if isinstance(data_type, StructType):
        return _HEADER_BYTES + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value).cast("bigint")
    elif not isinstance(data_type, ArrayType):
        return 4 if isinstance(data_type, IntegerType) else 8
    elif isinstance(
        element_bytes := _estimate_bytes(value[0], data_type.elementType), int
    ):
        payload_bytes = array_size(value).cast("bigint") * element_bytes
    else:
        zero = lit(0).cast("bigint")
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    return _HEADER_BYTES + coalesce(payload_bytes, lit(0))
