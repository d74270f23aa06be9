"""Rebuild and compact silver tables. Each job writes a new generation of its table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, trunc, xxhash64

from procure_spark.domains import Domain
from procure_spark.functions.money import total
from procure_spark.functions.parsing import to_number
from procure_spark.functions.times import format_year_month
from procure_spark.operators.conform import Feeds
from procure_spark.operators.skew import HotKeys
from procure_spark.operators.survivors import (
    RECENCY_ORDER,
    greatest_per_key,
    get_latest_records,
)
from procure_spark.session import materialize, run_concurrently
from procure_spark.sources.lake import Lake
from procure_spark.sources.silver import (
    PARTITION_COLUMNS,
    read_silver,
    silver_table,
    with_partitions,
)


def _rebuild(
    lake: Lake, histories: Feeds, build_clustered_rows: Callable[[Domain], DataFrame]
) -> dict[Domain, DataFrame]:
    def write(domain: Domain) -> DataFrame:
        return silver_table(lake, domain).replace(
            build_clustered_rows(domain), clustered=True
        )

    return dict(zip(histories, run_concurrently(lake.spark, write, histories)))


def _reduce_in_ranges(
    rows: DataFrame,
    keys: Sequence[Column | str],
    deduplicate: Callable[[DataFrame], DataFrame],
    hot_keys: HotKeys,
) -> DataFrame:
    """Range-partition by ``keys`` and apply ``deduplicate``, which drops rows within each key.

    When the keys start with the partition columns, the write reuses this shuffle: each task holds
    few table partitions, and large partitions are split across tasks. Hot keys are also
    deduplicated before the shuffle to avoid skewed tasks.
    """
    if hot_keys:
        rows = rows.filter(~hot_keys.match()).unionByName(
            deduplicate(rows.filter(hot_keys.match()))
        )
    return deduplicate(rows.repartitionByRange(*keys))


def _sorted_distinct(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Drop duplicate rows using a sort that starts with ``keys`` and is reused by the write.

    ``distinct()`` would hold the rows in two hash tables in addition to the write's sort.
    """
    window = Window.partitionBy(*keys, *rows.columns).orderBy(lit(0))
    return (
        rows.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def import_history(lake: Lake, histories: Feeds) -> dict[Domain, DataFrame]:
    """Overwrite each feed's silver table with the distinct rows of its export history."""

    def get_distinct_rows(domain: Domain) -> DataFrame:
        rows = with_partitions(histories[domain])
        version_key = [domain.id_column, *RECENCY_ORDER]
        # The hash lets an id with many versions be split across range partitions.
        keys = [*PARTITION_COLUMNS, domain.id_column, xxhash64(*version_key)]
        deduplicate = partial(_sorted_distinct, keys=keys)
        return _reduce_in_ranges(
            rows, keys, deduplicate, HotKeys.find(rows, version_key)
        )

    return _rebuild(lake, histories, get_distinct_rows)


def append_history(lake: Lake, histories: Feeds) -> None:
    """Append the distinct rows of newly landed exports to each feed's silver table."""

    def append(domain: Domain) -> int:
        return silver_table(lake, domain).append(
            with_partitions(histories[domain].distinct())
        )

    run_concurrently(lake.spark, append, histories)


def backfill_by_month(lake: Lake, histories: Feeds) -> dict[Domain, DataFrame]:
    """Rebuild silver as if one load had run per landing month.

    Full rows are shuffled once, to their target partition, and ranked there. If a load has a newer
    row for the same id in another partition, a marker row represents it in the ranking.
    """
    keys = [*PARTITION_COLUMNS, "id"]

    def get_latest_per_load(rows: DataFrame) -> DataFrame:
        with_load_month = rows.withColumn("load_month", format_year_month("landed_at"))
        return get_latest_records(with_load_month, [*keys, "load_month"]).drop(
            "load_month"
        )

    def build_monthly_loads(domain: Domain) -> DataFrame:
        history = histories[domain]
        markers = materialize(_latest_in_other_partitions(history)).withColumn(
            "_marker", lit(True)
        )
        rows = with_partitions(history).unionByName(markers, allowMissingColumns=True)
        latest = _reduce_in_ranges(
            rows, keys, get_latest_per_load, HotKeys.find(history, ["id"])
        )
        return latest.filter(col("_marker").isNull()).drop("_marker")

    return _rebuild(lake, histories, build_monthly_loads)


def _latest_in_other_partitions(history: DataFrame) -> DataFrame:
    """Return each id's latest timestamp per monthly load, once per other partition with that id.

    Only partitions in the same load count. ``landed_at`` is truncated to the load's month.
    """

    def truncate_to_month(column: str) -> Column:
        return trunc(col(column).cast("date"), "month").cast("timestamp_ntz")

    dedup_key = ["id", "landed_at"]
    with_load_month = history.withColumn("landed_at", truncate_to_month("landed_at"))
    monthly_max = with_load_month.groupBy(
        *dedup_key, truncate_to_month("last_updated")
    ).agg(F.max("last_updated").alias("stamp"))
    latest_ts = F.max("stamp").over(Window.partitionBy(*dedup_key))
    superseded = monthly_max.withColumn("last_updated", latest_ts).filter(
        "stamp IS DISTINCT FROM last_updated"
    )
    return with_partitions(superseded, "stamp").select(
        *dedup_key, *PARTITION_COLUMNS, "last_updated"
    )


def compact(lake: Lake, domain: Domain) -> DataFrame:
    """Compact a silver table into few files per partition, keeping the latest row per id.

    Returns the row count and total amount of each original partition, before and after. Do not
    run concurrently with a load of the same domain.
    """

    def summarize_partitions(rows: DataFrame, suffix: str) -> DataFrame:
        value = total(to_number(domain.column("amount"))).alias(f"value_{suffix}")
        return rows.groupBy(*PARTITION_COLUMNS).agg(
            count("*").alias(f"rows_{suffix}"), value
        )

    stored = read_silver(lake, domain)
    before = materialize(summarize_partitions(stored, "before"))
    latest = greatest_per_key(
        stored, [domain.id_column], [domain.stamp_column, "batch_path"]
    )
    after = summarize_partitions(silver_table(lake, domain).replace(latest), "after")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            *[
                total(name, "bigint").alias(name)
                for name in ("rows_before", "rows_after")
            ],
            *[total(name).alias(name) for name in ("value_before", "value_after")],
        )
    )
