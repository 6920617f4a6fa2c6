"""KPI report jobs over the typed ad log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.labels import device_type_label, os_label
from adlens.operators.kpi import (all_dimensions_report, event_measures, kpi_report,
                                  report_totals)
from adlens.operators.lookups import backfill_app_name, publish_app_lookup
from adlens.session import run_dir
from adlens.sources.dictionaries import parse_app_dict
from adlens.sources.sinks import report_lines, write_parquet, write_text
from adlens.streaming.reports import event_hour
from adlens.sources.tables import (AD_EVENTS, APP_DICT_LINES, APP_LOOKUP,
                                   read_table)

# The inclusive region report as SQL; ``{ad_events}`` names the log.
REGION_REPORT_SQL = """
SELECT provincename, cityname,
       count_if(requestmode = 1 AND processnode >= 1) AS original_request,
       count_if(requestmode = 1 AND processnode >= 2) AS valid_request,
       count_if(requestmode = 1 AND processnode = 3) AS advertisement_request,
       count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS participating_bidding_num,
       count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0)
           AS successful_bidding_num,
       count_if(iseffective = 1 AND requestmode = 2) AS show_num,
       count_if(iseffective = 1 AND requestmode = 3) AS click_num,
       sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
                THEN adpayment ELSE 0.0 END) / 1000.0 AS dsp_advertising_cost,
       sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
                THEN winprice ELSE 0.0 END) / 1000.0 AS dsp_advertising_consumption
FROM {ad_events}
GROUP BY provincename, cityname
"""


# Strict measures as SQL aggregates, in report order.
STRICT_MEASURES_SQL = """
       count_if(requestmode = 1 AND processnode IN (1, 2, 3)) AS raw_requests,
       count_if(requestmode = 1 AND processnode IN (2, 3)) AS valid_requests,
       count_if(requestmode = 1 AND processnode = 3) AS ad_requests,
       count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS bids,
       count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1
                AND adorderid <> 0) AS wins,
       count_if(iseffective = 1 AND requestmode = 2) AS impressions,
       count_if(iseffective = 1 AND requestmode = 3) AS clicks,
       sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
                THEN winprice ELSE 0.0 END) / 1000.0 AS win_amount,
       sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
                THEN adpayment ELSE 0.0 END) / 1000.0 AS payment_amount"""

STRICT_REGION_REPORT_SQL = f"""
SELECT provincename, cityname, {STRICT_MEASURES_SQL}
FROM ad_events GROUP BY provincename, cityname"""

STRICT_CARRIER_REPORT_SQL = f"""
SELECT ispname, {STRICT_MEASURES_SQL} FROM ad_events GROUP BY ispname"""

STRICT_NETWORK_REPORT_SQL = f"""
SELECT networkmannername, {STRICT_MEASURES_SQL} FROM ad_events GROUP BY networkmannername"""

STRICT_DEVICE_TYPE_REPORT_SQL = f"""
SELECT CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_type,
       {STRICT_MEASURES_SQL}
FROM ad_events GROUP BY 1"""

STRICT_OS_REPORT_SQL = f"""
SELECT CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END AS os,
       {STRICT_MEASURES_SQL}
FROM ad_events GROUP BY 1"""

STRICT_CHANNEL_REPORT_SQL = f"""
SELECT adplatformproviderid, {STRICT_MEASURES_SQL} FROM ad_events GROUP BY adplatformproviderid"""

STRICT_APP_ISP_REPORT_SQL = f"""
SELECT appid, ispname, {STRICT_MEASURES_SQL} FROM ad_events GROUP BY appid, ispname"""

STRICT_REGION_REPORT_WITH_RATES_SQL = f"""
SELECT *, CASE WHEN bids = 0 THEN NULL ELSE wins / bids END AS win_rate,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS click_rate
FROM ({STRICT_REGION_REPORT_SQL})"""

EVENT_MEASURES_SQL = """
SELECT sessionid,
       CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END AS raw_request,
       CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END AS valid_request,
       CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS ad_request,
       CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END AS bid,
       CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1
            AND adorderid <> 0 THEN 1 ELSE 0 END AS win,
       CASE WHEN iseffective = 1 AND requestmode = 2 THEN 1 ELSE 0 END AS impression,
       CASE WHEN iseffective = 1 AND requestmode = 3 THEN 1 ELSE 0 END AS click,
       CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
            THEN winprice / 1000.0 ELSE 0.0 END AS win_amount,
       CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
            THEN adpayment / 1000.0 ELSE 0.0 END AS payment_amount
FROM ad_events"""

EVENT_DIMENSION_LABELS_SQL = """
SELECT sessionid,
       CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_type,
       CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END AS os
FROM ad_events"""


def publish_report(spark: SparkSession, report: DataFrame, keys: Sequence[str],
                   out_dir: str) -> DataFrame:
    """Write a report as Parquet and as text lines; return the written report.

    The aggregation runs once: the text lines are rendered from the written
    (small) report, and the returned frame reads it back.
    """
    write_parquet(report, f"{out_dir}/report")
    written = spark.read.parquet(f"{out_dir}/report")
    write_text(report_lines(written, keys), f"{out_dir}/lines")
    return written


def _report_job(spark: SparkSession, data_dir: str, name: str, dims: dict,
                out_dir: str | None) -> DataFrame:
    events = read_table(spark, data_dir, AD_EVENTS)
    report = kpi_report(events.withColumns(dims), list(dims))
    return publish_report(spark, report, list(dims), out_dir or run_dir(spark, name))


def daily_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict measures per UTC day and ad platform provider; rows without a valid time are left out."""
    day = F.date_from_unix_date((F.unix_timestamp(event_hour()) / 86400).cast("int"))
    events = read_table(spark, data_dir, AD_EVENTS).withColumn("day", day)
    return kpi_report(events.where(F.col("day").isNotNull()), ["day", "adplatformproviderid"])


def region_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict measures per (province, city), written as Parquet and text lines."""
    return _report_job(spark, data_dir, "region_report",
                       {"provincename": F.col("provincename"),
                        "cityname": F.col("cityname")}, out_dir)


def carrier_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict measures per raw carrier name."""
    return _report_job(spark, data_dir, "carrier_report", {"ispname": F.col("ispname")}, out_dir)


def network_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict measures per raw network type name."""
    return _report_job(spark, data_dir, "network_report",
                       {"networkmannername": F.col("networkmannername")}, out_dir)


def device_type_report(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Strict measures per device type label (phone, tablet, other)."""
    return _report_job(spark, data_dir, "device_type_report",
                       {"device_type": device_type_label()}, out_dir)


def os_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict measures per operating system label."""
    return _report_job(spark, data_dir, "os_report", {"os": os_label()}, out_dir)


def channel_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict measures per ad platform provider id (the reports' channel)."""
    return _report_job(spark, data_dir, "channel_report",
                       {"adplatformproviderid": F.col("adplatformproviderid")}, out_dir)


def region_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL form of the region report, under the inclusive rules."""
    return spark.sql(REGION_REPORT_SQL, ad_events=read_table(spark, data_dir, AD_EVENTS))


def kpi_report_lines(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """The strict region report rendered as text lines, written as text."""
    keys = ["provincename", "cityname"]
    written = region_report(spark, data_dir, out_dir or run_dir(spark, "kpi_report_lines"))
    return report_lines(written, keys).select(*keys, "line")


def kpi_report_any_key(spark: SparkSession, data_dir: str,
                       keys: Sequence[str] = ("appid", "ispname")) -> DataFrame:
    """Strict measures for any chosen grouping columns of the log."""
    return kpi_report(read_table(spark, data_dir, AD_EVENTS), list(keys))


def kpi_report_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict region report with win rate and click-through rate."""
    return kpi_report(read_table(spark, data_dir, AD_EVENTS), ["provincename", "cityname"],
                      with_rates=True)


def event_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event strict flags and amounts."""
    return event_measures(read_table(spark, data_dir, AD_EVENTS))


def event_dimension_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device type and operating system labels of each event."""
    return read_table(spark, data_dir, AD_EVENTS).select(
        "sessionid", device_type_label().alias("device_type"), os_label().alias("os"))


def published_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app lookup after publishing the dictionary into it (not written)."""
    dictionary = parse_app_dict(read_table(spark, data_dir, APP_DICT_LINES))
    return publish_app_lookup(read_table(spark, data_dir, APP_LOOKUP), dictionary)


def kpi_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven strict reports from one scan and one shuffle of the log."""
    events = backfill_app_name(read_table(spark, data_dir, AD_EVENTS),
                               published_lookup(spark, data_dir))
    return all_dimensions_report(events, F.col("app_name"))


def report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the nine measures per report; all rows should agree."""
    return report_totals(kpi_all_dimensions(spark, data_dir))
