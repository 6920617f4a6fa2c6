"""Audience jobs: whom advertisers reach, what brings clicks, and users who are alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.attribution import credited_clicks
from adlens.operators.audience import (advertiser_clickers, clicking_users, reach_by_frequency,
                                       seed_vector, similarity_to_seeds, tag_affinity,
                                       with_seed_mark)
from adlens.operators.segments import segment_users, unit_vectors
from adlens.plans.profiles import (DEVICE_ID_COMPONENTS_SQL, FIRST_ID_SQL, USER_PROFILES_SQL,
                                   build_user_profiles, write_components)
from adlens.session import run_dir
from adlens.sources.sinks import write_parquet
from adlens.sources.tables import AD_EVENTS, read_table

# The advertiser whose audience is widened unless the caller names another.
ADVERTISER = 100000

SEGMENTS = 8

ADVERTISER_REACH_SQL = f"""
WITH seen AS (
  SELECT e.advertisersid, c.component, count(*) AS frequency
  FROM (SELECT advertisersid, {FIRST_ID_SQL} AS id FROM ad_events
        WHERE iseffective = 1 AND requestmode = 2) e
  JOIN ({DEVICE_ID_COMPONENTS_SQL}) c ON e.id = c.id
  GROUP BY ALL)
SELECT advertisersid, frequency, count(*) AS people FROM seen GROUP BY ALL"""

LOOKALIKE_AUDIENCE_SQL = f"""
WITH profiles AS ({USER_PROFILES_SQL}),
seeds AS (
  SELECT DISTINCT {FIRST_ID_SQL} AS user_id
  FROM ad_events WHERE advertisersid = {ADVERTISER} AND iseffective = 1 AND requestmode = 3),
lengths AS (SELECT user_id, sqrt(sum(weight * weight)) AS length FROM profiles GROUP BY user_id),
vector AS (SELECT tag, sum(weight / length) AS pull
           FROM profiles JOIN lengths USING (user_id) JOIN seeds USING (user_id) GROUP BY tag)
SELECT user_id, coalesce(sum(weight * pull) / (any_value(length) * (SELECT sqrt(sum(pull * pull))
                                                                   FROM vector)), 0.0) AS similarity
FROM profiles JOIN lengths USING (user_id) LEFT JOIN vector USING (tag)
WHERE user_id NOT IN (SELECT user_id FROM seeds WHERE user_id IS NOT NULL)
GROUP BY user_id"""

# Every click joined with all impressions before it (fine for checking only).
CLICK_ATTRIBUTION_SQL = f"""
WITH seen AS (
  SELECT row_number() OVER () AS n, e.*, c.component
  FROM (SELECT advertisersid, adplatformproviderid, requestmode, requestdate, {FIRST_ID_SQL} AS id
        FROM ad_events WHERE iseffective = 1 AND requestmode IN (2, 3)
          AND regexp_full_match(requestdate, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
          AND try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL) e
  JOIN ({DEVICE_ID_COMPONENTS_SQL}) c ON e.id = c.id),
shares AS (
  SELECT k.advertisersid, i.adplatformproviderid, 1.0::DOUBLE / count(*) OVER (PARTITION BY k.n) AS share
  FROM (FROM seen WHERE requestmode = 3) k LEFT JOIN (FROM seen WHERE requestmode = 2) i
    ON k.advertisersid = i.advertisersid AND k.component = i.component
       AND i.requestdate <= k.requestdate)
SELECT advertisersid, adplatformproviderid, sum(share) AS credit FROM shares GROUP BY ALL"""

CLICKER_TAG_AFFINITY_SQL = f"""
WITH profiles AS ({USER_PROFILES_SQL}),
clickers AS (
  SELECT DISTINCT advertisersid, {FIRST_ID_SQL} AS user_id FROM ad_events
  WHERE iseffective = 1 AND requestmode = 3 AND {FIRST_ID_SQL} IS NOT NULL),
audience AS (SELECT advertisersid, count(*) AS total FROM clickers GROUP BY ALL),
everyone AS (SELECT tag, count(*) / (SELECT count(DISTINCT user_id) FROM profiles) AS share
             FROM profiles GROUP BY tag)
SELECT advertisersid, tag, count(*) AS clickers, count(*) / any_value(total) AS clicker_share,
       count(*) / any_value(total) / any_value(share) AS affinity
FROM profiles JOIN clickers USING (user_id) JOIN audience USING (advertisersid)
     JOIN everyone USING (tag)
GROUP BY advertisersid, tag"""


def advertiser_reach(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """People per advertiser and number of impressions seen, linked device ids being one person."""
    people = write_components(spark, data_dir, out_dir or run_dir(spark, "advertiser_reach"))
    return reach_by_frequency(read_table(spark, data_dir, AD_EVENTS), people)


def lookalike_audience(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       advertiser: int = ADVERTISER) -> DataFrame:
    """How much every other user's tags resemble those of the users who clicked ``advertiser``."""
    out_dir = out_dir or run_dir(spark, "lookalike_audience")
    profiles = build_user_profiles(spark, data_dir, out_dir)
    seeds = clicking_users(read_table(spark, data_dir, AD_EVENTS), advertiser)
    write_parquet(with_seed_mark(profiles, seeds), f"{out_dir}/users")
    users = spark.read.parquet(f"{out_dir}/users")
    # Written down before the join, so that tags which nearly all users have can be split.
    write_parquet(seed_vector(profiles, users), f"{out_dir}/seed_vector")
    return similarity_to_seeds(profiles, users, spark.read.parquet(f"{out_dir}/seed_vector"))


def click_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks of each advertiser, credited to the platforms of the impressions seen before."""
    people = write_components(spark, data_dir, out_dir or run_dir(spark, "click_attribution"))
    return credited_clicks(read_table(spark, data_dir, AD_EVENTS), people)


def clicker_tag_affinity(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Tags of each advertiser's clickers, and how much commoner they are than among all users."""
    profiles = build_user_profiles(spark, data_dir,
                                   out_dir or run_dir(spark, "clicker_tag_affinity"))
    return tag_affinity(profiles, advertiser_clickers(read_table(spark, data_dir, AD_EVENTS)))


def audience_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      segments: int = SEGMENTS) -> DataFrame:
    """Every user's segment, and how much the user's tags resemble those of the segment."""
    out_dir = out_dir or run_dir(spark, "audience_segments")
    write_parquet(unit_vectors(build_user_profiles(spark, data_dir, out_dir)),
                  f"{out_dir}/unit_vectors")
    return segment_users(spark.read.parquet(f"{out_dir}/unit_vectors"), segments)
