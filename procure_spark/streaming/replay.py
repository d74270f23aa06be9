"""Replay historical exports through a streaming job to bootstrap its state before it goes live."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from procure_spark.domains import Domain
from procure_spark.functions.times import timestamp_literal
from procure_spark.operators.conform import Feeds, union_feeds
from procure_spark.session import run_concurrently
from procure_spark.sources.lake import Lake
from procure_spark.streaming.batches import file_stream

DEFAULT_DELIVERY_COUNT = 3


def read_export_stream(lake: Lake, domain: Domain, schema: StructType) -> DataFrame:
    """Read the Parquet exports in the domain's feed directory as a stream."""
    feed_dir = lake.path("feeds", domain.name)
    lake.files.make_folder(feed_dir)
    return file_stream(lake).schema(schema).parquet(feed_dir, recursiveFileLookup=True)


def replay(
    lake: Lake,
    histories: Feeds,
    start_query: Callable[[Feeds], StreamingQuery],
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay the histories in equal intervals of landing time, one micro-batch per interval.

    ``start_query`` starts a long-running query on the given streams. The query is restarted
    halfway through to exercise checkpoint recovery.
    """
    _stage_deliveries(lake, histories, delivery_count)
    streams = {
        d: read_export_stream(lake, d, history.schema)
        for d, history in histories.items()
    }
    midpoint = (delivery_count + 1) // 2
    for delivery_ids in (range(midpoint), range(midpoint, delivery_count)):
        query = None
        try:
            for delivery_id in delivery_ids:
                _move_delivery_to_feeds(lake, histories, delivery_id)
                query = query or start_query(streams)
                query.processAllAvailable()
        finally:
            if query:
                query.stop()


def _stage_deliveries(lake: Lake, histories: Feeds, delivery_count: int) -> None:
    landing_times = union_feeds(histories, lambda _: ["landed_at"])
    min_ts, max_ts = landing_times.agg(F.min("landed_at"), F.max("landed_at")).first()
    if min_ts is None:
        return
    boundaries = [
        min_ts + (max_ts - min_ts) * i / delivery_count
        for i in range(1, delivery_count)
    ]
    delivery_id = sum(
        ((col("landed_at") > timestamp_literal(ts)).cast("int") for ts in boundaries),
        lit(0),
    )

    def stage_domain(domain: Domain) -> None:
        writer = histories[domain].withColumn("delivery", delivery_id).write
        writer.partitionBy("delivery").parquet(lake.path("undelivered", domain.name))

    run_concurrently(lake.spark, stage_domain, histories)


def _move_delivery_to_feeds(lake: Lake, histories: Feeds, delivery_id: int) -> None:
    for domain in histories:
        staging_dir = lake.path("undelivered", domain.name, f"delivery={delivery_id}")
        if lake.files.exists(staging_dir):
            lake.files.move(
                staging_dir, lake.path("feeds", domain.name, f"delivery_{delivery_id}")
            )
