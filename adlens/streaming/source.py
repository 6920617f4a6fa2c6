"""The ad log as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.layout import log_schema


def event_stream(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of typed events arriving under ``path`` as a stream.

    ``path`` is a folder or a pattern; ``max_files_per_trigger`` bounds the
    size of one micro-batch.
    """
    reader = spark.readStream.schema(log_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(writer, trigger_available_now: bool = True):
    """Start a stream writer; with ``trigger_available_now`` process what has
    arrived and stop, otherwise keep running (the caller owns the query)."""
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
