"""Running streaming queries to completion over the data available now.

Streams read files (the stand-in for topics) with the ``availableNow``
trigger, so a run processes everything present, checkpoints its progress,
and stops; a later run picks up from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_table_stream(spark: SparkSession, pattern: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files matching ``pattern`` (a folder or a glob)."""
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def await_done(query: StreamingQuery, timeout: int | None = None) -> None:
    """Wait until the query has read everything, or at most ``timeout`` seconds."""
    if timeout is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    if query.exception() is not None:
        raise query.exception()


def run_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = ()) -> None:
    """Append the stream's rows to files under ``path``."""
    writer = (stream.writeStream.format(fmt).option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    await_done(writer.start(path))


def run_batches(stream: DataFrame, checkpoint: str,
                handle: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Hand every micro-batch to ``handle(batch, batch_id)``."""
    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    await_done(query)
