"""Approximate reports: distinct users per region and app, price quantiles, top keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.functions.measures import spend_condition
from adlens.operators.approx import approx_distinct, approx_quantiles, top_tokens
from adlens.operators.identity import identified_events
from adlens.operators.lookups import backfill_app_name
from adlens.operators.tags import keyword_tag_rows
from adlens.plans.lookups import stop_list
from adlens.plans.reports import published_lookup
from adlens.sources.tables import AD_EVENTS, read_table

TOP_KEYWORDS = 100

# Exact distinct primary users per province and city, the quantity the
# estimate approximates.
EXACT_USERS_BY_REGION_SQL = """
SELECT provincename, cityname, CAST(count(DISTINCT user_id) AS DOUBLE) AS users_estimate FROM (
  SELECT provincename, cityname,
         coalesce(CASE WHEN imei <> '' THEN 'IM:' || imei END,
                  CASE WHEN mac <> '' THEN 'MC:' || mac END,
                  CASE WHEN idfa <> '' THEN 'ID:' || idfa END,
                  CASE WHEN openudid <> '' THEN 'OP:' || openudid END,
                  CASE WHEN androidid <> '' THEN 'AD:' || androidid END) AS user_id
  FROM ad_events)
WHERE user_id IS NOT NULL
GROUP BY provincename, cityname"""


def _identified_users(spark: SparkSession, data_dir: str) -> DataFrame:
    events = identified_events(read_table(spark, data_dir, AD_EVENTS))
    return events.withColumn("user_id", primary_user_id())


def approx_distinct_users_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct primary users per province and city."""
    return approx_distinct(_identified_users(spark, data_dir), ["provincename", "cityname"],
                           "user_id", "users_estimate")


def approx_distinct_users_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct primary users per back-filled app name (NULL is a group)."""
    events = backfill_app_name(_identified_users(spark, data_dir),
                               published_lookup(spark, data_dir))
    return approx_distinct(events.withColumn("appname", F.col("app_name")), ["appname"],
                           "user_id", "users_estimate")


def approx_winprice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of winning prices per channel."""
    events = read_table(spark, data_dir, AD_EVENTS)
    won = events.where(spend_condition() & ~F.isnan(F.col("winprice")))
    return approx_quantiles(won, ["adplatformproviderid"], "winprice",
                            {"p50": 0.5, "p95": 0.95}, count_name="won_rows")


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent kept keyword tokens of the whole log."""
    rows = keyword_tag_rows(read_table(spark, data_dir, AD_EVENTS),
                            stop_list(spark, data_dir), keep=())
    tokens = rows.select(F.substring(F.col("tag"), 2, 1 << 20).alias("token"))
    return top_tokens(tokens, "token", TOP_KEYWORDS)
