"""Locating the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AD_EVENTS = "ad_events"
RAW_LOG_LINES = "raw_log_lines"
GEO_RESPONSES = "geo_responses"
PROFILE_SNAPSHOT = "profile_snapshot"
PROFILE_DAYS = "profile_days"
APP_DICT_LINES = "app_dict_lines"
STOP_WORDS = "stop_words"
GEO_CELLS = "geo_cells"
APP_LOOKUP = "app_lookup"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A path pattern that only the table matches, for reading it as a file stream.

    A stream takes a plain path for a folder, but a table can also be a single
    file; what a pattern matches may be either.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``.

    Nothing is selected here: each operator selects the columns it needs and
    Catalyst prunes the scan to them.
    """
    return spark.read.parquet(table_path(data_dir, name))
