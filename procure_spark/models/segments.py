"""Segment suppliers by order volume, item range and order value."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from procure_spark.domains import PUR
from procure_spark.functions.money import PRODUCT_TYPE, line_value, total
from procure_spark.session import materialize

FEATURE_COLUMNS = ("order_lines", "distinct_items", "ordered_value")
SEED = 7
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02


def segment_suppliers(orders: DataFrame, num_segments: int) -> DataFrame:
    """Return each supplier's features and ``segment``, numbered by ascending supplier size.

    Segments are k-means clusters of the log-transformed, standardised features.
    """
    line_values = orders.select(
        "supplier_code", "item_code", line_value(PUR).alias("value")
    )
    suppliers = materialize(
        line_values.filter("supplier_code IS NOT NULL AND value > 0")
        .groupBy("supplier_code")
        .agg(
            count("*").alias("order_lines"),
            count_distinct("item_code").alias("distinct_items"),
            total("value", PRODUCT_TYPE).alias("ordered_value"),
        )
    )
    log_features = [log1p(feature) for feature in FEATURE_COLUMNS]
    stats = suppliers.agg(
        *[struct(avg(x), stddev_pop(x)) for x in log_features]
    ).first()
    z_scores = [
        (x - mean) / stddev for x, (mean, stddev) in zip(log_features, stats) if stddev
    ]
    if not z_scores:
        return suppliers.withColumn("segment", lit(1))

    features = suppliers.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(k=num_segments, seed=SEED, tol=TOLERANCE).fit(features)
    centroid_sums = [sum(centroid) for centroid in model.clusterCenters()]
    sorted_clusters = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment_ids = lit(
        [sorted_clusters.index(cluster) + 1 for cluster in range(len(centroid_sums))]
    )
    return model.transform(features).select(
        *suppliers.columns, segment_ids[col("prediction")].alias("segment")
    )
