"""Per-region event counts written to JSON, a database table and keyed text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.counts import keyed_records, region_counts
from adlens.session import run_dir
from adlens.sources.sinks import (append_jdbc, read_partitioned_json, write_json,
                                  write_keyed_text, write_parquet)
from adlens.sources.tables import AD_EVENTS, read_table

REGION_COUNTS_SCHEMA = "ct bigint, provincename string, cityname string"
REGION_KEYS = ["provincename", "cityname"]

REGION_COUNTS_SQL = """
SELECT count(cityname) AS ct, provincename, cityname
FROM ad_events GROUP BY provincename, cityname"""

REGION_COUNTS_TEXT_SQL = """
SELECT CAST(count(cityname) AS VARCHAR) AS ct, provincename, cityname
FROM ad_events GROUP BY provincename, cityname"""

REGION_COUNTS_KEYED_SQL = """
SELECT '[' || CAST(count(cityname) AS VARCHAR) || ',' || provincename || ',' || cityname || ']'
           AS record,
       count(cityname) AS ct, provincename, cityname
FROM ad_events GROUP BY provincename, cityname"""

# Session setting holding the JDBC URL of the database the counts go to.
JDBC_URL_CONF = "spark.adlens.jdbc.url"


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_counts(read_table(spark, data_dir, AD_EVENTS))


def region_counts_export(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Counts as JSON lines, and as JSON split into province and city folders."""
    out_dir = out_dir or run_dir(spark, "region_counts_export")
    write_json(_counts(spark, data_dir), f"{out_dir}/json")
    written = spark.read.schema(REGION_COUNTS_SCHEMA).json(f"{out_dir}/json")
    write_json(written, f"{out_dir}/by_region", partition_by=REGION_KEYS)
    return written


def read_region_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read the province/city-partitioned output back, with '' restored."""
    return read_partitioned_json(spark, path, REGION_COUNTS_SCHEMA, REGION_KEYS).select(
        "ct", "provincename", "cityname")


def region_counts_to_database(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                              table: str = "ad",
                              properties: dict[str, str] | None = None) -> DataFrame:
    """Append the counts, all three values as text, to the database table ``table``.

    The database is named by ``jdbc_url`` or the session setting
    ``spark.adlens.jdbc.url``; without either, the rows are only returned.
    """
    rows = _counts(spark, data_dir).select(F.col("ct").cast("string").alias("ct"),
                                           "provincename", "cityname")
    url = jdbc_url or spark.conf.get(JDBC_URL_CONF, None)
    if url:
        append_jdbc(rows, url, table, properties)
    return rows


def region_counts_keyed_text(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Each count record written as text into a folder named by the record."""
    out_dir = out_dir or run_dir(spark, "region_counts_keyed_text")
    write_parquet(keyed_records(_counts(spark, data_dir)), f"{out_dir}/records_table")
    records = spark.read.parquet(f"{out_dir}/records_table")
    write_keyed_text(records, f"{out_dir}/records")
    return records
