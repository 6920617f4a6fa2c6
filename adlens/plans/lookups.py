"""Dictionary, stop-list and app-lookup jobs, and the media report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.labels import OTHER
from adlens.operators.kpi import kpi_report
from adlens.operators.lookups import backfill_app_name, publish_app_lookup
from adlens.plans.reports import STRICT_MEASURES_SQL, publish_report
from adlens.session import run_dir
from adlens.sources.dictionaries import load_stopwords, parse_app_dict
from adlens.sources.sinks import write_parquet
from adlens.sources.tables import (AD_EVENTS, APP_DICT_LINES, APP_LOOKUP, STOP_WORDS,
                                   read_table, table_path)

# The parsed dictionary as SQL: field 4 is the id, field 1 the name
# (zero-based), lines of five or more tab-separated fields, last line wins.
APP_DICT_SQL = """
SELECT appid, arg_max(appname, line_no) AS appname FROM (
  SELECT line_no, string_split(line, chr(9))[5] AS appid,
         string_split(line, chr(9))[2] AS appname
  FROM app_dict_lines WHERE len(string_split(line, chr(9))) >= 5)
GROUP BY appid"""

STOPWORDS_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

PUBLISHED_LOOKUP_SQL = f"""
SELECT appid, appname FROM app_lookup
WHERE appid NOT IN (SELECT appid FROM ({APP_DICT_SQL}))
UNION ALL SELECT appid, appname FROM ({APP_DICT_SQL})"""

BACKFILL_APP_NAME_SQL = f"""
SELECT e.sessionid, e.appid,
       CASE WHEN e.appname <> '' THEN e.appname ELSE d.appname END AS app_name
FROM ad_events e LEFT JOIN ({APP_DICT_SQL}) d ON e.appid = d.appid"""

MEDIA_REPORT_SQL = f"""
SELECT appname, {STRICT_MEASURES_SQL} FROM (
  SELECT CASE WHEN e.appname <> '' THEN e.appname ELSE d.appname END AS appname,
         e.* EXCLUDE (appname)
  FROM ad_events e LEFT JOIN ({PUBLISHED_LOOKUP_SQL}) d ON e.appid = d.appid)
GROUP BY appname"""

MEDIA_REPORT_OTHER_FALLBACK_SQL = f"""
SELECT appname, {STRICT_MEASURES_SQL} FROM (
  SELECT coalesce(CASE WHEN e.appname <> '' THEN e.appname ELSE d.appname END, '其他')
             AS appname,
         e.* EXCLUDE (appname)
  FROM ad_events e LEFT JOIN ({APP_DICT_SQL}) d ON e.appid = d.appid)
GROUP BY appname"""


# All seven strict reports as one table: report name, group key as text.
_MEDIA_NAME = "CASE WHEN e.appname <> '' THEN e.appname ELSE d.appname END"
_DIMENSION_KEYS = {
    "region": "e.provincename || ',' || e.cityname",
    "carrier": "e.ispname",
    "network": "e.networkmannername",
    "device_type": "CASE e.devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END",
    "os": "CASE e.client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END",
    "media": _MEDIA_NAME,
    "channel": "CAST(e.adplatformproviderid AS VARCHAR)",
}
KPI_ALL_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS report, dim_value, {STRICT_MEASURES_SQL}
FROM (SELECT {key} AS dim_value, e.* FROM ad_events e
      LEFT JOIN ({PUBLISHED_LOOKUP_SQL}) d ON e.appid = d.appid)
GROUP BY dim_value""" for name, key in _DIMENSION_KEYS.items())

REPORT_TOTALS_SQL = f"""
SELECT report, CAST(sum(raw_requests) AS BIGINT) AS raw_requests,
       CAST(sum(valid_requests) AS BIGINT) AS valid_requests,
       CAST(sum(ad_requests) AS BIGINT) AS ad_requests, CAST(sum(bids) AS BIGINT) AS bids,
       CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, sum(win_amount) AS win_amount,
       sum(payment_amount) AS payment_amount
FROM ({KPI_ALL_DIMENSIONS_SQL}) GROUP BY report"""


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_app_dict(read_table(spark, data_dir, APP_DICT_LINES))


def load_app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One app name per app id from the raw tab-separated dictionary."""
    return app_dictionary(spark, data_dir)


def stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop words for filtering tokens (repeats kept; an anti-join ignores them)."""
    return load_stopwords(read_table(spark, data_dir, STOP_WORDS), distinct=False)


def load_stopwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword stop list as a set of exact words."""
    return load_stopwords(read_table(spark, data_dir, STOP_WORDS))


def write_app_lookup(spark: SparkSession, lookup_in: str, dictionary: DataFrame,
                     lookup_out: str) -> DataFrame:
    """Publish ``dictionary`` into the lookup at ``lookup_in`` as a new version.

    The result goes to ``lookup_out``, never over the files being read; a
    rerun overwrites ``lookup_out`` with the same rows.
    """
    if lookup_out.rstrip("/") == lookup_in.rstrip("/"):
        raise ValueError("the new lookup version must not overwrite the one being read")
    write_parquet(publish_app_lookup(spark.read.parquet(lookup_in), dictionary), lookup_out)
    return spark.read.parquet(lookup_out)


def publish_app_lookup_job(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Upsert the parsed dictionary into the app lookup, written as a new version."""
    out_dir = out_dir or run_dir(spark, "publish_app_lookup")
    return write_app_lookup(spark, table_path(data_dir, APP_LOOKUP),
                            app_dictionary(spark, data_dir), f"{out_dir}/app_lookup")


def backfill_app_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's app name, empty logged names filled from the dictionary."""
    events = read_table(spark, data_dir, AD_EVENTS).select("sessionid", "appid", "appname")
    filled = backfill_app_name(events, app_dictionary(spark, data_dir))
    return filled.select("sessionid", "appid", "app_name")


def media_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the dictionary to the lookup, then the strict report per app name.

    Empty logged names are filled from the published lookup; apps it does
    not know form one NULL group (printed ``null`` in the text lines).
    """
    out_dir = out_dir or run_dir(spark, "media_report")
    lookup = write_app_lookup(spark, table_path(data_dir, APP_LOOKUP),
                              app_dictionary(spark, data_dir), f"{out_dir}/app_lookup")
    events = backfill_app_name(read_table(spark, data_dir, AD_EVENTS), lookup)
    report = kpi_report(events.drop("appname").withColumnRenamed("app_name", "appname"),
                        ["appname"])
    return publish_report(spark, report, ["appname"], out_dir)


def media_report_other_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media report filled from the dictionary alone, unknown apps under '其他'."""
    events = backfill_app_name(read_table(spark, data_dir, AD_EVENTS),
                               app_dictionary(spark, data_dir), fallback=F.lit(OTHER))
    return kpi_report(events.drop("appname").withColumnRenamed("app_name", "appname"),
                      ["appname"])
