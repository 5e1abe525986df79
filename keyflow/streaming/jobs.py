"""Building blocks for resumable Structured Streaming jobs.

Every job writes through a checkpointed sink, so a stopped job restarted with
the same checkpoint continues after the last committed micro-batch: the file
sink commits each batch's files once, and ``foreachBatch`` writers key their
output by batch id so a replayed batch overwrites instead of duplicating.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyflow.streaming.processors import STATE_STORE_PROVIDER


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors keep their state in RocksDB (spills to disk, checkpointed)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def run_available_now(query_builder, timeout: int | None = None) -> None:
    """Start a query with the available-now trigger and wait for it to finish.

    With a ``timeout`` in seconds the query is stopped after it, with an error.
    """
    query = query_builder.trigger(availableNow=True).start()
    try:
        finished = query.awaitTermination(timeout) if timeout else query.awaitTermination()
        if timeout and not finished:
            query.stop()
            raise TimeoutError(f"streaming query did not finish within {timeout} s")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(stream: DataFrame, path: str, checkpoint: str, timeout: int | None = None) -> None:
    """Append a stream to a Parquet table exactly once (file sink plus checkpoint)."""
    run_available_now(
        stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append"),
        timeout,
    )


def for_each_batch(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    timeout: int | None = None,
) -> None:
    """Run ``write(batch_df, batch_id)`` per micro-batch, resumable from ``checkpoint``."""
    run_available_now(
        stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode(output_mode),
        timeout,
    )
