"""Predict an item's category from its name."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log2,
    struct,
)

from procure_spark.functions.text import trim_to_null, words
from procure_spark.functions.times import timestamp_literal
from procure_spark.operators.skew import lookup
from procure_spark.session import materialize

# Added to each word's total weight, so a single observation cannot yield a fully reliable rule.
RELIABILITY_SMOOTHING = 1


def predict_categories(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict categories for named lines that are unlabelled, undated or not before ``cutoff``.

    The model is a decision list trained on the remaining lines: each word maps to its most
    common category, and a name is classified by its most reliable word. A brand or part number
    thus overrides a generic noun, and names with no known words get the majority category.
    """
    lines = orders.filter("trim(item_name) != ''").withColumn(
        "given_category", trim_to_null("item_category_code")
    )
    is_before_cutoff = coalesce(
        col("order_date") < timestamp_literal(cutoff), lit(False)
    )
    is_training = is_before_cutoff & col("given_category").isNotNull()
    scoring_lines = lines.filter(~is_training).select(
        "id", "given_category", "item_name"
    )

    name_words = materialize(scoring_lines.select("item_name").distinct()).withColumn(
        "word", _explode_words()
    )
    matched_rules = lookup(
        name_words, _learn_rules(lines.filter(is_training)), ["word"], "inner"
    )
    best_category = F.max(struct("reliability", "category"))["category"]
    predictions = matched_rules.groupBy("item_name").agg(
        best_category.alias("predicted_category")
    )
    return lookup(scoring_lines, predictions, ["item_name"]).drop("item_name")


def _explode_words() -> Column:
    """Explode the item name into words, plus an empty token that all names share as a fallback."""
    return explode(concat(words("item_name"), lit([""])))


def _learn_rules(training_lines: DataFrame) -> DataFrame:
    """Return one ``(word, category, reliability)`` rule per word.

    Names are weighted by the log of their line count, so one frequently ordered item cannot
    dominate common words. Integer weights keep sums, and therefore ties, deterministic.
    """
    name_weights = training_lines.groupBy(
        "item_name", col("given_category").alias("category")
    ).agg(ceil(log2(count("*") + 1)).alias("weight"))
    word_weights = (
        name_weights.withColumn("word", _explode_words())
        .groupBy("word", "category")
        .agg(F.sum("weight").alias("weight"))
    )
    return word_weights.groupBy("word").agg(
        F.max(struct("weight", "category"))["category"].alias("category"),
        (F.max("weight") / (F.sum("weight") + RELIABILITY_SMOOTHING)).alias(
            "reliability"
        ),
    )
