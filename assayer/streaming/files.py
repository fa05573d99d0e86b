"""Helpers for reading file streams and starting ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``input_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its batch ID.

    A batch may be replayed after a failure. The query runs until it is stopped or, if
    ``available_now`` is set, until all available files have been processed.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(batch_handler).start()
