"""Silver layer: one append-only table per feed, partitioned by the change timestamp's month.

In addition to the source columns, each row records its source file (``batch_path``) and that
file's landing time (``landed_at``). Silver tables therefore have the columns of an export
history and work with everything in ``procure_spark.history``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from procure_spark.domains import Domain
from procure_spark.functions.times import format_month, format_year
from procure_spark.sources.catalog import Partition
from procure_spark.sources.lake import Lake
from procure_spark.sources.tables import LakeTable

LINEAGE_COLUMNS = ("batch_path", "landed_at")
PARTITION_COLUMNS = ("year", "month")


def history_schema(domain: Domain) -> StructType:
    return domain.schema.add("batch_path", StringType()).add(
        "landed_at", TimestampNTZType()
    )


def silver_schema(domain: Domain) -> StructType:
    return history_schema(domain).add("year", StringType()).add("month", StringType())


def with_partitions(df: DataFrame, ts_col: str = "last_updated") -> DataFrame:
    """Add ``year`` and ``month`` from ``ts_col`` as zero-padded strings, null if it is null."""
    return df.withColumns({"year": format_year(ts_col), "month": format_month(ts_col)})


def collect_partitions(df: DataFrame) -> set[Partition]:
    """Collect the distinct partition values in ``df``: at most one per calendar month."""
    return {tuple(row) for row in df.select(*PARTITION_COLUMNS).distinct().collect()}


def in_partitions(partitions: Iterable[Partition]) -> Column:
    """Return a filter on the partition columns only, so Spark prunes all other partitions."""
    months = ["-".join(filter(None, partition)) for partition in partitions]
    return concat_ws("-", *PARTITION_COLUMNS).isin(months)


def silver_table(lake: Lake, domain: Domain) -> LakeTable:
    return lake.table(domain.silver_table, PARTITION_COLUMNS, domain.target_database)


def read_silver(lake: Lake, domain: Domain) -> DataFrame:
    """Read the silver table. Before its first load, return no rows with the declared schema."""
    return silver_table(lake, domain).read(if_absent=silver_schema(domain))
