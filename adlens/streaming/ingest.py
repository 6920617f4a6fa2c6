"""Raw log lines typed and quarantined as their files arrive.

Each micro-batch writes folders of its own, named by its number, so a batch
that is repeated after a stop replaces its output and every line is written
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.raw_log import rejected_lines, type_log
from adlens.streaming.source import run_until_caught_up


def text_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """``(file_name, line)`` of the text files arriving under ``path``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                    F.col("value").alias("line"))


def raw_line_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` of the Parquet files arriving under ``path``.

    ``path`` is a folder or a pattern.
    """
    reader = spark.readStream.schema("file_name string, line_no bigint, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_ingest(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Write typed events to ``ad_events`` and short lines to ``rejected_lines``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        for rows, table in ((type_log(batch), "ad_events"),
                            (rejected_lines(batch), "rejected_lines")):
            rows.write.mode("overwrite").parquet(f"{out_dir}/{table}/batch={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    return run_until_caught_up(writer, available_now)
