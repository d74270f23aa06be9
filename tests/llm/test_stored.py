from pyspark.sql.functions import array, array_repeat, col, lit, struct

from procure_spark.llm.stored import MAX_BROADCAST_BYTES, materialize_with_stats
from tests.llm.samples import get_query_plan


def test_small_table_is_coalesced_to_default_parallelism(spark):
    materialized = materialize_with_stats(spark.range(100, numPartitions=32))
    assert (
        materialized.rows.rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert sorted(row.id for row in materialized.rows.collect()) == list(range(100))


def test_size_is_zero_only_for_empty_table(spark):
    nulls_df = spark.range(1).select(lit(None).cast("array<string>").alias("words"))
    assert materialize_with_stats(nulls_df).size > 0
    assert (
        materialize_with_stats(nulls_df.repartition(4).filter("size(words) > 0")).size
        == 0
    )


def test_table_with_few_large_rows_is_not_coalesced_or_broadcast(spark):
    large_array = array(struct(array_repeat(col("id"), 1 << 20).alias("words")))
    materialized = materialize_with_stats(
        spark.range(8, numPartitions=8).withColumn("nested", large_array)
    )
    assert materialized.size > 64 << 20 > MAX_BROADCAST_BYTES
    assert (
        materialized.lookup is materialized.rows
        and materialized.rows.rdd.getNumPartitions() == 8
    )


def test_small_table_is_broadcast_unless_disabled_in_session(
    spark, unmerged_shuffles, capsys
):
    materialized = materialize_with_stats(spark.range(1000))
    assert "Broadcast" not in get_query_plan(
        spark.range(10_000).join(materialized.lookup, "id"), capsys
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "Broadcast" in get_query_plan(
        spark.range(10_000).join(materialized.lookup, "id"), capsys
    )
