"""Shared streaming helpers for reading sources, starting queries and writing micro-batches exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardscore.feeds import Feed
from wardscore.sources.lakehouse import Lakehouse
from wardscore.sources.table import Table


def read_raw_stream(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Stream a feed's raw rows from Parquet files as they appear in `folder`."""
    return spark.readStream.schema(feed.raw_schema).parquet(folder)


def start(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `write_batch`, checkpointed in `lake` under `name`.

    With a trigger `interval` such as '1 minute', the query runs until stopped. Without one, it processes
    the data available at startup and then terminates.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", lake.folder(f"checkpoints/{name}")
    ).start()


def append_once(table: Table, rows: DataFrame, name: str, batch_no: int) -> None:
    """Append a micro-batch of the stream `name`, skipping it if it was already committed.

    Spark replays the micro-batch that was in progress when a query stopped. The batch ID is committed
    atomically with its rows, which makes the append idempotent.
    """
    last_batch_key = f"last_micro_batch_of_{name}"
    if batch_no > table.notes().get(last_batch_key, -1):
        table.append(rows, notes={last_batch_key: batch_no})
