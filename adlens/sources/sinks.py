"""Writers for reports and profiles, and the text forms they are written in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.measures import MEASURES
from adlens.functions.text import java_double_text


def key_text(name: str):
    """A key column as report text; a NULL key prints as ``null``."""
    return F.coalesce(F.col(name).cast("string"), F.lit("null"))


def report_lines(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``line``: the keys, then the nine measures as doubles, comma-separated."""
    parts = [key_text(k) for k in keys] + [java_double_text(F.col(m)) for m in MEASURES]
    return report.withColumn("line", F.concat_ws(",", *parts))


def write_text(df: DataFrame, path: str, column: str = "line") -> None:
    """One text line per row (no header, no quoting)."""
    df.select(F.col(column).cast("string")).write.mode("overwrite").text(path)


def clustered_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash-partition rows by the output folder columns before a partitioned write.

    Each task then writes the folders of its own keys only: the output has
    about one file per folder (instead of one per task and folder) and the
    folders are written by all tasks in parallel.  The partition count is explicit so that adaptive execution keeps the
    parallelism even for small outputs.
    """
    keys = [F.col(c) for c in columns]
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = (clustered_by(df, partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """JSON lines; with ``partition_by`` one directory level per column."""
    writer = (clustered_by(df, partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_partitioned_json(spark: SparkSession, path: str, schema: str,
                          partition_by: Sequence[str]) -> DataFrame:
    """Read back a partitioned JSON output.

    An empty partition value is stored as the default-partition directory
    and reads back as NULL; it is restored to ''.
    """
    df = spark.read.schema(schema).json(path)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in partition_by})


def append_jdbc(df: DataFrame, url: str, table: str,
                properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table; Spark batches the inserts per task."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def write_keyed_text(df: DataFrame, path: str, record: str = "record") -> None:
    """Write each record as a text line into a directory named by the record."""
    rows = df.select(F.col(record).alias("value"), F.col(record).alias(record))
    clustered_by(rows, [record]).write.mode("overwrite").partitionBy(record).text(path)
