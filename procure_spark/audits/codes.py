"""Data quality checks for the codes, names and other text columns used to build master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, struct, trim, when

from procure_spark.functions.parsing import to_number
from procure_spark.functions.text import plain_code
from procure_spark.gold.masters import MASTERS
from procure_spark.operators.conform import Feeds, union_conformed, union_all
from procure_spark.operators.skew import lookup
from procure_spark.session import materialize, create_local_dataframe


def _code_name_pairs(feeds: Feeds) -> DataFrame:
    """Return ``(master, code, name)`` per line and master list, keying items by item code only."""
    return union_all(
        union_conformed(feeds, [master.codes[-1], master.names[-1]])
        .toDF("code", "name")
        .withColumn("master", lit(master.kind))
        for master in MASTERS
    )


def find_name_conflicts(feeds: Feeds) -> DataFrame:
    """Find codes with multiple names and report the longest and the most frequent name.

    The longest name is the one shown in the master list.
    """
    name_counts = (
        _code_name_pairs(feeds).dropna().groupBy("master", "code", "name").count()
    )
    longest = F.min(struct(-length("name"), "name", "count"))
    most_frequent = F.min(struct(-col("count"), "name", "count"))
    code_stats = name_counts.groupBy("master", "code").agg(
        count("*").alias("name_count"),
        F.sum("count").alias("line_count"),
        longest["name"].alias("longest_name"),
        longest["count"].alias("longest_lines"),
        most_frequent["name"].alias("commonest_name"),
        most_frequent["count"].alias("commonest_lines"),
    )
    return code_stats.filter("name_count > 1")


def find_code_variants(feeds: Feeds) -> DataFrame:
    """Find codes that differ only in case or padding and map each to its most frequent variant."""
    group_keys = ["master", "plain_code"]
    code_counts = (
        _code_name_pairs(feeds)
        .groupBy("master", "code")
        .agg(count("*").alias("line_count"))
    )
    normalized_codes = materialize(code_counts).withColumn(
        "plain_code", plain_code("code")
    )
    normalized_codes = normalized_codes.filter("plain_code != ''")
    variant_groups = normalized_codes.groupBy(*group_keys).agg(
        count("*").alias("spellings"),
        F.min(struct(-col("line_count"), "code"))["code"].alias("usual_code"),
    )
    variants = lookup(
        normalized_codes, variant_groups.filter("spellings > 1"), group_keys, "inner"
    )
    return variants.select("master", "code", "plain_code", "line_count", "usual_code")


def profile_columns(feeds: Feeds) -> DataFrame:
    """Profile nulls, blanks, padding, cardinality and numeric values per text column in one scan.

    Values are counted first, so each check runs once per distinct value.
    """
    group_keys = ["domain", "column_name"]
    unpivoted_df = union_all(
        feed_df.select(lit(domain.name).alias("domain"), *domain.text_columns).unpivot(
            "domain", list(domain.text_columns), "column_name", "text"
        )
        for domain, feed_df in feeds.items()
    )
    # Add a zero-count row per column so that empty tables still appear in the profile.
    zero_counts = create_local_dataframe(
        unpivoted_df.sparkSession,
        [
            (domain.name, name, None, 0)
            for domain in feeds
            for name in domain.text_columns
        ],
        "domain string, column_name string, text string, count bigint",
    )
    value_counts = (
        unpivoted_df.groupBy(*group_keys, "text").count().unionByName(zero_counts)
    )

    text = col("text")
    checks = {
        "null_count": text.isNull(),
        "blank_count": trim(text) == "",
        "padded_count": (trim(text) != "") & (trim(text) != text),
        "number_count": to_number(text).isNotNull(),
    }
    return value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("row_count"),
        *[
            F.sum(when(check, col("count")).otherwise(0)).alias(name)
            for name, check in checks.items()
        ],
        count(text).alias("distinct_count"),
        F.max(length(text)).alias("max_length"),
    )
