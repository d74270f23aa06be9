"""Helpers for running streaming queries with a ``foreachBatch`` handler."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from procure_spark.session import unique_name
from procure_spark.sources.lake import Lake

BatchHandler = Callable[[DataFrame, str], None]

# PySpark starts its callback server on first use, and that initialization is not thread-safe.
_QUERY_START_LOCK = threading.Lock()


def file_stream(lake: Lake) -> DataStreamReader:
    """Return a reader for files of any age. The default skips any a week older than the newest."""
    return lake.spark.readStream.option("maxFileAge", "100000d")


def start_batch_query(
    df: DataFrame,
    lake: Lake,
    name: str,
    handler: BatchHandler,
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_key)`` on each micro-batch, checkpointing under ``name``.

    Progress is committed only after ``handler`` returns. An interrupted batch is replayed with
    the same key, so ``handler`` must use it as the idempotency key for its writes. With
    ``available_now`` the query ends once it has caught up; otherwise it runs until stopped.
    """
    checkpoint = lake.path("checkpoints", name)
    # Batch ids restart if the checkpoint is reset, so keys include a token stored in it.
    token_file = f"{checkpoint}/token"
    if not lake.files.exists(token_file):
        lake.files.write_text(token_file, unique_name("stream"))
    token = lake.files.read_text(token_file)

    writer = df.writeStream.outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _QUERY_START_LOCK:
        writer = writer.foreachBatch(
            lambda batch, batch_id: handler(batch, f"{token}_{batch_id}")
        )
    return writer.start(checkpointLocation=checkpoint)


def start_update_query(
    updates_df: DataFrame,
    lake: Lake,
    name: str,
    handler: BatchHandler,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``start_batch_query`` in update mode, emitting the state keys each micro-batch updates.

    Evaluating a batch updates the state store, so each batch is first materialized to staging.
    This evaluates it exactly once and in full, however often ``handler`` reads it.
    """

    def stage_and_handle(batch_df: DataFrame, batch_key: str) -> None:
        with lake.files.staging() as staging_path:
            batch_df.write.parquet(staging_path)
            handler(
                lake.spark.read.schema(batch_df.schema).parquet(staging_path), batch_key
            )

    return start_batch_query(
        updates_df, lake, name, stage_and_handle, available_now, "update"
    )


def is_first_batch(batch_key: str) -> bool:
    """Return whether the batch is the first for its checkpoint.

    The first batch starts with empty state and all input is replayed, so it must replace any
    previously stored output.
    """
    return batch_key.endswith("_0")


def process_available_batches(
    df: DataFrame, lake: Lake, name: str, handler: BatchHandler
) -> None:
    """Process all available batches, re-raising any exception from ``handler``.

    Only ``Exception`` subclasses propagate to Spark. It would hang on a handler that raises, for
    example, ``SystemExit``, so every failure is reported to it as a ``RuntimeError``.
    """
    errors = []

    def guarded_handler(batch_df: DataFrame, batch_key: str) -> None:
        try:
            handler(batch_df, batch_key)
        except BaseException as exc:
            errors.append(exc)
            raise RuntimeError(f"batch {batch_key} of {name} did not finish") from None

    try:
        start_batch_query(df, lake, name, guarded_handler).awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    if errors:
        raise errors[0]
