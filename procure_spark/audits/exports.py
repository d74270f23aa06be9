"""Audit export histories for replayed batches, ingestion lag and double counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from procure_spark.domains import Domain
from procure_spark.functions.money import total
from procure_spark.functions.parsing import to_number
from procure_spark.functions.rows import fingerprint
from procure_spark.functions.times import (
    descending_time_key,
    seconds_between,
    format_year_month,
)
from procure_spark.operators.conform import Feeds, conformed_columns, union_feeds
from procure_spark.operators.ordered import group_min, running_min, scan_groups
from procure_spark.operators.quantiles import cumulative_histogram, percentile
from procure_spark.operators.skew import HotKeys
from procure_spark.operators.survivors import RECENCY_ORDER, get_latest_records


def replayed_batches(histories: Feeds) -> DataFrame:
    """Find batches that replay previously exported row versions and count value mismatches."""
    version_keys = ["domain", "id", "last_updated"]
    history_df = union_feeds(
        histories,
        lambda d: ["id", *RECENCY_ORDER, fingerprint(d.columns).alias("values")],
    )
    window_aggs = {"first": group_min(struct("batch_path", "values"))}
    hot_keys = HotKeys.find(history_df, version_keys)
    versions = scan_groups(
        history_df.distinct(), version_keys, ["batch_path"], window_aggs, hot_keys
    )

    is_replay = col("batch_path") != col("first.batch_path")
    is_mismatch = col("values") != col("first.values")
    batch_stats = versions.groupBy("domain", "batch_path").agg(
        count("*").alias("batch_rows"),
        count_if(is_replay).alias("replayed_rows"),
        count_if(is_mismatch).alias("differing_rows"),
        F.min(when(is_replay, col("first.batch_path"))).alias("first_original_path"),
    )
    return batch_stats.filter("replayed_rows > 0")


def ingestion_lag_stats(histories: Feeds) -> DataFrame:
    """Compute exact quantiles of ingestion lag, in seconds, per feed and arrival month.

    ``overtaken`` counts out-of-order versions, which arrived after a newer one of the same line.
    """
    line_keys = ["domain", "id"]
    month_keys = ["domain", "month"]
    last_updated = col("last_updated")
    landed_at = col("landed_at")
    month = format_year_month(landed_at).alias("month")
    history_df = union_feeds(histories, lambda _: ["id", last_updated, landed_at])

    versions = history_df.groupBy(*line_keys, last_updated).agg(
        F.min(landed_at).alias("landed_at")
    )
    versions_with_age = versions.withColumn("age", descending_time_key(last_updated))
    window_aggs = {"earliest_of_newer": running_min(landed_at)}
    lags = scan_groups(
        versions_with_age,
        line_keys,
        ["age"],
        window_aggs,
        HotKeys.find(history_df, line_keys),
    ).select(
        "domain",
        month,
        seconds_between(last_updated, landed_at).alias("lag"),
        (col("earliest_of_newer") < landed_at).alias("overtaken"),
    )

    hot_month_keys = HotKeys.find(history_df.select("domain", month), month_keys)
    extra_aggs = [count_if("overtaken").alias("overtaken")]
    return (
        cumulative_histogram(lags, month_keys, "lag", extra_aggs, hot_month_keys)
        .groupBy(*month_keys)
        .agg(
            F.sum("frequency").alias("versions"),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
            F.sum("overtaken").alias("overtaken"),
        )
    )


def superseded_overcount(histories: Feeds) -> DataFrame:
    """Compare row counts and amounts of all versions with current ones, per month and currency."""
    group_keys = ["domain", "month", "currency_code"]

    def select_columns(domain: Domain) -> list[Column | str]:
        return [
            "id",
            *RECENCY_ORDER,
            format_year_month(domain.column("business_date")).alias("month"),
            *conformed_columns(domain, ["currency_code"]),
            to_number(domain.column("amount")).alias("amount"),
        ]

    history_df = union_feeds(histories, select_columns).distinct()
    combined_df = history_df.withColumn("current", lit(False)).unionByName(
        get_latest_records(history_df, ["domain", "id"]).withColumn(
            "current", lit(True)
        )
    )
    is_current = col("current")
    amount = col("amount")
    return combined_df.groupBy(*group_keys).agg(
        count_if(~is_current).alias("rows_all"),
        count_if(is_current).alias("rows_current"),
        total(when(~is_current, amount)).alias("amount_all"),
        total(when(is_current, amount)).alias("amount_current"),
        total(when(is_current, -amount).otherwise(amount)).alias("overcount"),
    )
