"""Ingest of raw log lines into the typed ad log, and the report built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.kpi import kpi_report
from adlens.plans.reports import STRICT_MEASURES_SQL, publish_report
from adlens.session import run_dir
from adlens.sources.layout import log_fields
from adlens.sources.raw_log import field_quality, rejected_lines, split_raw_fields, type_log
from adlens.sources.sinks import write_parquet
from adlens.sources.tables import RAW_LOG_LINES, read_table

REJECTED_LINES_SQL = """
SELECT file_name, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS field_count
FROM raw_log_lines WHERE len(string_split(line, ',')) < 85"""

SPLIT_RAW_FIELDS_SQL = """
SELECT file_name, line_no, string_split(line, ',') AS fields,
       CAST(len(string_split(line, ',')) AS INTEGER) AS field_count
FROM raw_log_lines"""


# Lenient JVM-style numbers as SQL: a plain signed integer in range, or a
# double (blanks trimmed, optional d/f suffix, exactly NaN or Infinity).
_INT = "coalesce(CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') THEN TRY_CAST(f[{i}] AS INTEGER) END, 0)"
_DOUBLE = ("coalesce(CASE WHEN regexp_full_match(trim(f[{i}], chr(9) || chr(10) || chr(13) || ' '), "
           "'[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') "
           "THEN TRY_CAST(regexp_replace(trim(f[{i}], chr(9) || chr(10) || chr(13) || ' '), "
           "'[fFdD]$', '') AS DOUBLE) END, 0.0)")
_REGION_FIELDS = {"provincename": (24, None), "cityname": (25, None), "adorderid": (2, _INT),
                  "requestmode": (8, _INT), "iseffective": (30, _INT), "isbilling": (31, _INT),
                  "processnode": (35, _INT), "isbid": (39, _INT), "winprice": (41, _DOUBLE),
                  "iswin": (42, _INT), "adpayment": (75, _DOUBLE)}
_TYPED_REGION_FIELDS = ", ".join(
    (f"f[{pos + 1}]" if kind is None else kind.format(i=pos + 1)) + f" AS {name}"
    for name, (pos, kind) in _REGION_FIELDS.items())

RAW_LOG_REGION_REPORT_SQL = f"""
SELECT provincename, cityname, {STRICT_MEASURES_SQL} FROM (
  SELECT {_TYPED_REGION_FIELDS}
  FROM (SELECT string_split(line, ',') AS f FROM raw_log_lines)
  WHERE len(f) >= 85)
GROUP BY provincename, cityname"""

_KINDS = ", ".join(f"('{name}', '{kind}')" for name, kind in log_fields())

RAW_LOG_QUALITY_SQL = f"""
WITH layout AS (SELECT name, kind, row_number() OVER () AS pos FROM (VALUES {_KINDS}) t(name, kind)),
kept AS (SELECT file_name, string_split(line, ',') AS f FROM raw_log_lines
         WHERE len(string_split(line, ',')) >= 85),
fields AS (SELECT file_name, unnest(f[1:85]) AS field, generate_subscripts(f[1:85], 1) AS pos
           FROM kept)
SELECT file_name, name AS column_name, count(*) AS line_count,
       count(*) FILTER (WHERE field = '') AS empty,
       count(*) FILTER (WHERE field <> '' AND CASE kind
         WHEN 'int' THEN NOT regexp_full_match(field, '[+-]?[0-9]+')
                         OR TRY_CAST(field AS INTEGER) IS NULL
         WHEN 'double' THEN NOT regexp_full_match(field, '[\\x00-\\x20]*[+-]?(NaN|Infinity|'
           || '([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\\x00-\\x20]*')
         ELSE false END) AS unreadable
FROM fields JOIN layout USING (pos) GROUP BY ALL"""


def ingest_raw_log(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed log and its quarantine table side by side.

    Returns the paths of the typed events and of the rejected lines.  Both
    writes are map-only jobs over the raw lines (no shuffle).
    """
    events_path, rejected_path = f"{out_dir}/ad_events", f"{out_dir}/rejected_lines"
    write_parquet(type_log(lines), events_path)
    write_parquet(rejected_lines(lines), rejected_path)
    return events_path, rejected_path


def split_raw_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its comma-separated fields, as ingest reads them."""
    return split_raw_fields(read_table(spark, data_dir, RAW_LOG_LINES))


def rejected_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw lines and return the quarantined (too short) ones."""
    out_dir = out_dir or run_dir(spark, "ingest")
    _, rejected_path = ingest_raw_log(spark, read_table(spark, data_dir, RAW_LOG_LINES), out_dir)
    return spark.read.parquet(rejected_path).select("file_name", "line_no", "field_count")


def raw_log_region_report(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Raw lines -> typed Parquet log -> strict region report (Parquet and text lines)."""
    out_dir = out_dir or run_dir(spark, "raw_log_region_report")
    events_path, _ = ingest_raw_log(spark, read_table(spark, data_dir, RAW_LOG_LINES), out_dir)
    report = kpi_report(spark.read.parquet(events_path), ["provincename", "cityname"])
    return publish_report(spark, report, ["provincename", "cityname"], out_dir)


def raw_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file and column: how many values are empty, or lost when the log is typed."""
    return field_quality(read_table(spark, data_dir, RAW_LOG_LINES))
