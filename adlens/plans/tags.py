"""Tagging jobs: each built-in family on its own, all of them, and custom families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.lookups import backfill_app_name
from adlens.operators.tags import (LOG_FAMILIES, LOOKUP_FAMILIES, ad_space_tags, app_tags,
                                   channel_tags, device_tags, enrich_for_tags, event_tag_rows,
                                   family_rows, keyword_tag_rows, region_tags, tag, tags_of)
from adlens.plans.lookups import app_dictionary, stop_list
from adlens.plans.profiles import (FIRST_ID_SQL, USER_PROFILES_SQL, unified_profiles,
                                   user_profiles, write_components)
from adlens.session import run_dir
from adlens.sources.tables import AD_EVENTS, GEO_CELLS, read_table

TAG_REGION_SQL = """
SELECT sessionid, 'ZP' || provincename AS tag, 1 AS weight FROM ad_events
UNION ALL
SELECT sessionid, 'ZC' || CASE WHEN cityname = '' THEN '未知' ELSE cityname END, 1
FROM ad_events"""

TAG_CHANNEL_SQL = """
SELECT sessionid,
       CASE WHEN adplatformproviderid = 0 THEN 'CN未知'
            ELSE 'CN' || CAST(adplatformproviderid AS VARCHAR) END AS tag,
       1 AS weight
FROM ad_events"""

TAG_DEVICE_SQL = """
SELECT sessionid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002'
                  WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag, 1 AS weight
FROM ad_events
UNION ALL
SELECT sessionid, CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
                  WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END, 1
FROM ad_events
UNION ALL
SELECT sessionid, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
                  WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END, 1
FROM ad_events"""

TAG_AD_SPACE_SQL = """
SELECT sessionid, 'LC' || lpad(CAST(adspacetype AS VARCHAR), 2, '0') AS tag, 1 AS weight
FROM ad_events WHERE adspacetype > 0 AND adspacetype < 10
UNION ALL
SELECT sessionid, 'LC' || CAST(adspacetype AS VARCHAR), 1 FROM ad_events WHERE adspacetype >= 10
UNION ALL
SELECT sessionid, 'LN' || adspacetypename, 1 FROM ad_events WHERE adspacetypename <> ''"""

TAG_KEYWORDS_SQL = """
SELECT sessionid, 'K' || token AS tag, 1 AS weight FROM (
  SELECT sessionid, unnest(string_split(keywords, '|')) AS token FROM ad_events)
WHERE length(token) + length(regexp_replace(token, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))
      BETWEEN 3 AND 8
  AND token NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)"""


TAG_APP_SQL = """
SELECT e.sessionid,
       'APP' || coalesce(CASE WHEN e.appname <> '' THEN e.appname ELSE d.appname END, '未知')
           AS tag,
       1 AS weight
FROM ad_events e LEFT JOIN (
  SELECT appid, arg_max(appname, line_no) AS appname FROM (
    SELECT line_no, string_split(line, chr(9))[5] AS appid,
           string_split(line, chr(9))[2] AS appname
    FROM app_dict_lines WHERE len(string_split(line, chr(9))) >= 5)
  GROUP BY appid) d ON e.appid = d.appid"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_EVENTS)


def tag_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city tags of each event."""
    return family_rows(_events(spark, data_dir), region_tags())


def tag_ad_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad slot type code and name tags of each event."""
    return family_rows(_events(spark, data_dir), ad_space_tags())


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad platform provider (channel) tag of each event."""
    return family_rows(_events(spark, data_dir), channel_tags())


def tag_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded operating system, network and carrier tags of each event."""
    return family_rows(_events(spark, data_dir), device_tags())


def tag_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """App name tag of each event, back-filled from the dictionary, else unknown."""
    events = backfill_app_name(_events(spark, data_dir).select("sessionid", "appid", "appname"),
                               app_dictionary(spark, data_dir))
    return family_rows(events, app_tags(F.col("app_name")))


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags of 3 to 8 characters that are not stop words."""
    return keyword_tag_rows(_events(spark, data_dir),
                            stop_list(spark, data_dir))


def event_tags(spark: SparkSession, data_dir: str, extra: Sequence[Column] = (),
               cells: DataFrame | None = None) -> DataFrame:
    """All seven tag families of every event (plus ``extra`` families), repeats kept.

    Lookups too large to broadcast have events shuffled to them.  So the families
    that need no lookup are made in a pass of their own, and only the few columns
    that the others read are shuffled.
    """
    events, stop_words = _events(spark, data_dir), stop_list(spark, data_dir)
    enriched = enrich_for_tags(events, app_dictionary(spark, data_dir),
                               cells if cells is not None
                               else read_table(spark, data_dir, GEO_CELLS))
    return (event_tag_rows(events, stop_words, without=LOOKUP_FAMILIES)
            .unionByName(event_tag_rows(enriched, stop_words, extra=extra, without=LOG_FAMILIES)))


# An example user-defined family: the hour of day the event was requested
# (``H00`` to ``H23``) and a heavier tag for effective clicks.
CLICK_WEIGHT = 3


def daypart_engagement_tags() -> Column:
    """``H`` + request hour (when the time is well formed); ``EGclick`` weighted 3."""
    time = F.col("requestdate")
    hour = F.when(time.rlike(r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
                  F.substring(time, 12, 2))
    clicked = (F.col("iseffective") == 1) & (F.col("requestmode") == 3)
    return tags_of(F.when(hour.isNotNull(), tag(F.concat(F.lit("H"), hour))),
                   F.when(clicked, tag(F.lit("EGclick"), CLICK_WEIGHT)))


CUSTOM_TAG_PROFILES_SQL = f"""
SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM (
  FROM ({USER_PROFILES_SQL}) UNION ALL
  SELECT {FIRST_ID_SQL}, 'DM' || device, 2 FROM ad_events WHERE device <> '')
WHERE user_id IS NOT NULL GROUP BY user_id, tag"""


def device_model_tags() -> Column:
    """``DM`` + device model as logged, weighted 2; none for an empty model."""
    return tags_of(F.when(F.col("device") != "", tag(F.concat(F.lit("DM"), F.col("device")), 2)))


def custom_tag_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """The day's user profiles with device models as a family of their own.

    The profiles are merged into the profile store, and the unified profiles
    are built from them, so both hold the same tags.
    """
    out_dir = out_dir or run_dir(spark, "custom_tag_profiles")
    components = write_components(spark, data_dir, out_dir)
    users = user_profiles(spark, data_dir, out_dir, extra=[device_model_tags()],
                          components=components)
    unified_profiles(spark, data_dir, out_dir, users=users, components=components)
    return users.select("user_id", "tag", "weight")


def custom_tag_family(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """User profiles with a user-defined tag family beside the seven built-in ones."""
    return user_profiles(spark, data_dir, out_dir, extra=[daypart_engagement_tags()])
