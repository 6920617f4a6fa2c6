"""Profile jobs: per-user and per-component tag profiles, their store and text forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.operators.identity import (attach_components, component_members,
                                       identity_edges, identity_vertices, with_ids)
from adlens.operators.components import connected_components
from adlens.operators.profiles import (decayed_profiles, frequent_keys, profile_pairs_text,
                                       profile_tab_text, sum_gathered, unify_profiles)
from adlens.operators.tags import enrich_for_tags, event_tag_rows
from adlens.plans.geo import CELL_SQL, REFRESHED_CACHE_SQL, write_refreshed_cache
from adlens.plans.lookups import APP_DICT_SQL, app_dictionary, stop_list
from adlens.session import run_dir
from adlens.sources.profile_store import TAGS_TYPE, merge_day, merge_day_rows
from adlens.sources.sinks import write_parquet, write_text
from adlens.sources.tables import (AD_EVENTS, GEO_CELLS, PROFILE_DAYS, PROFILE_SNAPSHOT,
                                   read_table, table_path)

# The day the profile jobs store their profiles under.
PROFILE_DAY = "2026-11-07"


def identified_tag_rows(spark: SparkSession, data_dir: str, cells: DataFrame,
                        extra: Sequence[Column] = ()) -> DataFrame:
    """``(first_id, tag, weight)``: every tag of every identified event.

    ``extra`` adds user-defined tag families, as in ``event_tag_rows``.

    The first id of an event is its primary user id.
    """
    events = with_ids(read_table(spark, data_dir, AD_EVENTS))
    enriched = enrich_for_tags(events, app_dictionary(spark, data_dir), cells)
    return event_tag_rows(enriched, stop_list(spark, data_dir),
                          keep=("first_id",), extra=extra)


def build_user_profiles(spark: SparkSession, data_dir: str, out_dir: str,
                        extra: Sequence[Column] = (), components: DataFrame | None = None
                        ) -> DataFrame:
    """Refresh the business-area cache, tag identified events, sum per user.

    Writes the refreshed cache and the profiles under ``out_dir`` and returns
    the written profiles ``(user_id, tag, weight)``.  Given the identity
    ``components``, the profiles also have a ``component`` column.
    """
    cells = write_refreshed_cache(spark, data_dir, table_path(data_dir, GEO_CELLS),
                                  f"{out_dir}/geo_cells")
    events = with_ids(read_table(spark, data_dir, AD_EVENTS)).withColumnRenamed(
        "first_id", "user_id")
    enriched = enrich_for_tags(events, app_dictionary(spark, data_dir), cells)
    stop_words = stop_list(spark, data_dir)
    labels, keep = None, ("user_id",)
    if components is not None:
        labels = components.select(F.col("id").alias("user_id"), "component")
        keep = ("user_id", "component")
    profiles = sum_gathered(
        enriched, "user_id", frequent_keys(events, "user_id"),
        lambda rows: event_tag_rows(rows, stop_words, keep=keep, extra=extra), labels)
    write_parquet(profiles, f"{out_dir}/user_profiles")
    return spark.read.parquet(f"{out_dir}/user_profiles")


def user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  store: str | None = None, day: str = PROFILE_DAY, run_id: str | None = None,
                  extra: Sequence[Column] = (), components: DataFrame | None = None
                  ) -> DataFrame:
    """Per-user profiles of the identified events, merged into the store for ``day``.

    ``store`` defaults to one under ``out_dir`` that takes over the day's rows
    of the earlier profile snapshot.  ``extra`` adds user-defined tag families,
    identity ``components`` a ``component`` column.
    """
    out_dir = out_dir or run_dir(spark, "user_profiles")
    profiles = build_user_profiles(spark, data_dir, out_dir, extra, components)
    earlier = read_table(spark, data_dir, PROFILE_SNAPSHOT) if store is None else None
    merge_day(spark, store or f"{out_dir}/profile_store", profiles, "user_id", day,
              f"{out_dir}/staging/profile_store", run_id, earlier)
    return profiles


def profile_store_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        day: str = PROFILE_DAY) -> DataFrame:
    """The profile store after upserting the day's user profiles into the snapshot.

    Only that day is written; the other days are the snapshot's own rows.
    """
    out_dir = out_dir or run_dir(spark, "profile_store_merge")
    store = f"{out_dir}/profile_store"
    earlier = read_table(spark, data_dir, PROFILE_SNAPSHOT).select(
        "user_id", "day", F.col("tags").cast(TAGS_TYPE))
    profiles = build_user_profiles(spark, data_dir, out_dir)
    today = F.col("day").eqNullSafe(F.lit(day).cast("date"))
    merged = merge_day(spark, store, profiles, "user_id", day,
                       f"{out_dir}/staging/profile_store", earlier=earlier).where(today)
    return merged.select("user_id", "day", "tags").unionByName(
        earlier.where(~today).dropDuplicates(["user_id", "day"]))


def profile_store_history(spark: SparkSession, data_dir: str, decay: float = 0.9) -> DataFrame:
    """Tag weights of every user over all stored days, older days counting less."""
    return decayed_profiles(read_table(spark, data_dir, PROFILE_DAYS), "user_id", decay)


def profile_text_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Each user profile as ``(tag,weight)`` pairs sorted by tag."""
    out_dir = out_dir or run_dir(spark, "profile_text_pairs")
    return profile_pairs_text(build_user_profiles(spark, data_dir, out_dir))


def profile_text_tab(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Each user profile as one ``user<TAB>tag:weight ...`` line, written as text."""
    out_dir = out_dir or run_dir(spark, "profile_text_tab")
    lines = profile_tab_text(build_user_profiles(spark, data_dir, out_dir))
    write_parquet(lines, f"{out_dir}/profile_lines_table")
    written = spark.read.parquet(f"{out_dir}/profile_lines_table")
    write_text(written, f"{out_dir}/profile_lines")
    return written


# ---------------------------------------------------------------- identity

# Present device ids of each event, prefixed, in priority order.
ALL_USER_IDS_SQL = """
SELECT sessionid, list_filter([
    CASE WHEN imei <> '' THEN 'IM:' || imei END, CASE WHEN mac <> '' THEN 'MC:' || mac END,
    CASE WHEN idfa <> '' THEN 'ID:' || idfa END,
    CASE WHEN openudid <> '' THEN 'OP:' || openudid END,
    CASE WHEN androidid <> '' THEN 'AD:' || androidid END], lambda x: x IS NOT NULL) AS user_ids
FROM ad_events"""

PRIMARY_USER_ID_SQL = f"""
SELECT sessionid, coalesce(user_ids[1], '未知') AS user_id FROM ({ALL_USER_IDS_SQL})"""

IDENTITY_VERTICES_SQL = f"""
SELECT id, CAST(count(*) FILTER (WHERE pos = 1) AS BIGINT) AS first_events FROM (
  SELECT unnest(user_ids) AS id, generate_subscripts(user_ids, 1) AS pos
  FROM ({ALL_USER_IDS_SQL}) WHERE len(user_ids) > 0)
GROUP BY id"""

IDENTITY_EDGES_SQL = f"""
SELECT DISTINCT user_ids[1] AS src, unnest(user_ids) AS dst
FROM ({ALL_USER_IDS_SQL}) WHERE len(user_ids) > 0"""


# Components by reachability over the undirected edges, labelled by the
# smallest reachable id (a closure; fine for checking, quadratic per component).
DEVICE_ID_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS (
  SELECT src AS a, dst AS b FROM ({IDENTITY_EDGES_SQL})
  UNION SELECT dst, src FROM ({IDENTITY_EDGES_SQL})),
reach(id, other) AS (
  SELECT a, a FROM links
  UNION
  SELECT r.id, l.b FROM reach r JOIN links l ON r.other = l.a)
SELECT id, min(other) AS component FROM reach GROUP BY id"""

ATTACH_COMPONENT_SQL = f"""
SELECT e.sessionid, e.user_ids[1] AS first_id, c.component
FROM ({ALL_USER_IDS_SQL}) e JOIN ({DEVICE_ID_COMPONENTS_SQL}) c ON e.user_ids[1] = c.id
WHERE len(e.user_ids) > 0"""

COMPONENT_MEMBERS_SQL = f"""
SELECT component, list_sort(list(id)) AS members, CAST(count(*) AS BIGINT) AS size
FROM ({DEVICE_ID_COMPONENTS_SQL}) GROUP BY component"""


_IDENTIFIED = "(imei <> '' OR mac <> '' OR idfa <> '' OR openudid <> '' OR androidid <> '')"
FIRST_ID_SQL = ("coalesce(CASE WHEN imei <> '' THEN 'IM:' || imei END, "
               "CASE WHEN mac <> '' THEN 'MC:' || mac END, "
               "CASE WHEN idfa <> '' THEN 'ID:' || idfa END, "
               "CASE WHEN openudid <> '' THEN 'OP:' || openudid END, "
               "CASE WHEN androidid <> '' THEN 'AD:' || androidid END)")

# Every tag of every identified event, keyed by its primary user id, with
# business areas from the refreshed cache.
IDENTIFIED_TAG_ROWS_SQL = f"""
WITH ev AS (SELECT *, {FIRST_ID_SQL} AS k, {CELL_SQL} AS cell FROM ad_events WHERE {_IDENTIFIED}),
dict AS ({APP_DICT_SQL}),
cache AS ({REFRESHED_CACHE_SQL})
SELECT k, 'LC' || CASE WHEN adspacetype < 10 THEN lpad(CAST(adspacetype AS VARCHAR), 2, '0')
                       ELSE CAST(adspacetype AS VARCHAR) END AS tag
FROM ev WHERE adspacetype > 0
UNION ALL SELECT k, 'LN' || adspacetypename FROM ev WHERE adspacetypename <> ''
UNION ALL SELECT ev.k, 'APP' || coalesce(CASE WHEN ev.appname <> '' THEN ev.appname
                                              ELSE d.appname END, '未知')
FROM ev LEFT JOIN dict d ON ev.appid = d.appid
UNION ALL SELECT k, CASE WHEN adplatformproviderid = 0 THEN 'CN未知'
                         ELSE 'CN' || CAST(adplatformproviderid AS VARCHAR) END FROM ev
UNION ALL SELECT k, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002'
                    WHEN 3 THEN 'D00010003' ELSE 'D00010004' END FROM ev
UNION ALL SELECT k, CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
                    WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END FROM ev
UNION ALL SELECT k, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
                    WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END FROM ev
UNION ALL SELECT k, 'K' || token FROM (SELECT k, unnest(string_split(keywords, '|')) AS token FROM ev)
WHERE length(token) + length(regexp_replace(token, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))
      BETWEEN 3 AND 8
  AND token NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
UNION ALL SELECT k, 'ZP' || provincename FROM ev
UNION ALL SELECT k, 'ZC' || CASE WHEN cityname = '' THEN '未知' ELSE cityname END FROM ev
UNION ALL SELECT k, tag FROM (
  SELECT ev.k, unnest(string_split(c.areas, ',')) AS tag
  FROM ev JOIN cache c ON ev.cell = c.geohash WHERE c.areas <> '')
WHERE tag <> ''"""

USER_PROFILES_SQL = f"""
SELECT k AS user_id, tag, CAST(count(*) AS BIGINT) AS weight
FROM ({IDENTIFIED_TAG_ROWS_SQL}) GROUP BY k, tag"""

PROFILE_TEXT_PAIRS_SQL = f"""
SELECT user_id, string_agg('(' || tag || ',' || CAST(weight AS VARCHAR) || ')', ',' ORDER BY tag)
           AS profile
FROM ({USER_PROFILES_SQL}) GROUP BY user_id"""

PROFILE_TEXT_TAB_SQL = f"""
SELECT user_id, user_id || chr(9) || string_agg(tag || ':' || CAST(weight AS VARCHAR), ' '
                                                 ORDER BY tag) AS line
FROM ({USER_PROFILES_SQL}) GROUP BY user_id"""

UNIFIED_PROFILES_SQL = f"""
WITH comps AS ({DEVICE_ID_COMPONENTS_SQL})
SELECT component, tag, CAST(sum(weight) AS BIGINT) AS weight FROM (
  SELECT c.component, u.tag, u.weight FROM ({USER_PROFILES_SQL}) u JOIN comps c ON u.user_id = c.id
  UNION ALL SELECT component, id, 0 FROM comps)
GROUP BY component, tag"""


# Tag weights over all days, each day counting 0.9 times the next one.
PROFILE_STORE_HISTORY_SQL = """
SELECT user_id, t.tag AS tag,
       sum(t.weight * pow(0.9, date_diff('day', day, (SELECT max(day) FROM profile_days)))) AS weight
FROM (SELECT user_id, day, unnest(tags) AS t FROM profile_days)
WHERE t.tag IS NOT NULL AND t.weight IS NOT NULL GROUP BY ALL"""

PROFILE_STORE_MERGE_SQL = f"""
WITH fresh AS (
  SELECT user_id, DATE '{PROFILE_DAY}' AS day,
         list({{'tag': tag, 'weight': weight}} ORDER BY tag) AS tags
  FROM ({USER_PROFILES_SQL}) GROUP BY user_id),
old AS (SELECT DISTINCT user_id, day, tags FROM profile_snapshot)
SELECT user_id, day, tags FROM old
WHERE day <> DATE '{PROFILE_DAY}' OR user_id NOT IN (SELECT user_id FROM fresh)
UNION ALL SELECT user_id, day, tags FROM fresh"""

PROFILE_WEIGHT_CHECK_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({IDENTIFIED_TAG_ROWS_SQL})) AS tag_occurrences,
       (SELECT CAST(sum(weight) AS BIGINT) FROM ({USER_PROFILES_SQL})) AS user_weight,
       (SELECT CAST(sum(weight) AS BIGINT) FROM ({UNIFIED_PROFILES_SQL})) AS unified_weight,
       (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM ({USER_PROFILES_SQL})) AS users,
       (SELECT CAST(count(DISTINCT component) AS BIGINT) FROM ({UNIFIED_PROFILES_SQL}))
           AS components"""


def primary_user_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's primary user id: the first present device id, prefixed."""
    return read_table(spark, data_dir, AD_EVENTS).select(
        "sessionid", primary_user_id().alias("user_id"))


def all_user_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's present device ids, prefixed, in priority order."""
    return read_table(spark, data_dir, AD_EVENTS).select(
        "sessionid", all_user_ids().alias("user_ids"))



def identity_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct device id of identified events, with the events it heads."""
    return identity_vertices(read_table(spark, data_dir, AD_EVENTS))


def identity_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links from each identified event's first id to each of its ids."""
    return identity_edges(read_table(spark, data_dir, AD_EVENTS))


def write_components(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Connected components of the device ids, written under ``out_dir``."""
    edges = identity_edges(read_table(spark, data_dir, AD_EVENTS))
    write_parquet(edges, f"{out_dir}/identity_edges")
    components = connected_components(spark.read.parquet(f"{out_dir}/identity_edges"))
    write_parquet(components, f"{out_dir}/components")
    return spark.read.parquet(f"{out_dir}/components")


def device_id_components(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """``(id, component)``: ids seen together, labelled by their smallest id."""
    return write_components(spark, data_dir, out_dir or run_dir(spark, "device_id_components"))


def attach_component(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Each identified event with the component of its first id."""
    components = device_id_components(spark, data_dir, out_dir)
    events = with_ids(read_table(spark, data_dir, AD_EVENTS)).select("sessionid", "first_id")
    return attach_components(events, components).select("sessionid", "first_id", "component")


def component_members_job(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """The sorted member ids and size of every component."""
    return component_members(device_id_components(spark, data_dir, out_dir))


def build_unified_profiles(spark: SparkSession, data_dir: str, out_dir: str,
                           extra: Sequence[Column] = (), users: DataFrame | None = None,
                           components: DataFrame | None = None) -> DataFrame:
    """Per-component profiles, written under ``out_dir``.

    ``users`` are the finished user profiles of the same events and ``components``
    their identity components, if there are any.
    """
    if components is None:
        components = write_components(spark, data_dir, out_dir)
    if users is None:
        users = build_user_profiles(spark, data_dir, out_dir, extra, components)
    write_parquet(unify_profiles(users, components), f"{out_dir}/unified_profiles")
    return spark.read.parquet(f"{out_dir}/unified_profiles")


def unified_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     store: str | None = None, day: str = PROFILE_DAY,
                     run_id: str | None = None, extra: Sequence[Column] = (),
                     users: DataFrame | None = None,
                     components: DataFrame | None = None) -> DataFrame:
    """Profiles summed per identity component, member ids as zero-weight tags.

    Stored for ``day`` in their own store keyed by component (created under
    ``out_dir`` unless ``store`` is given), replacing only the components written.
    """
    out_dir = out_dir or run_dir(spark, "unified_profiles")
    unified = build_unified_profiles(spark, data_dir, out_dir, extra, users, components)
    merge_day_rows(spark, store or f"{out_dir}/component_store", unified, "component", day,
                   f"{out_dir}/staging/component_store", run_id)
    return unified


def profile_weight_check(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Total tag weight of the tagged events, the user profiles and the unified ones."""
    out_dir = out_dir or run_dir(spark, "profile_weight_check")
    unified = build_unified_profiles(spark, data_dir, out_dir)
    users = spark.read.parquet(f"{out_dir}/user_profiles")
    cells = spark.read.parquet(f"{out_dir}/geo_cells")
    occurrences = identified_tag_rows(spark, data_dir, cells).select(
        F.lit("t").alias("src"), F.lit(None).cast("string").alias("key"),
        F.lit(1).cast("long").alias("weight"))
    sides = occurrences.unionByName(
        users.select(F.lit("u").alias("src"), F.col("user_id").alias("key"), "weight"))
    sides = sides.unionByName(
        unified.select(F.lit("c").alias("src"), F.col("component").alias("key"), "weight"))
    src = F.col("src")
    return sides.agg(
        F.count_if(src == "t").alias("tag_occurrences"),
        F.coalesce(F.sum(F.when(src == "u", F.col("weight"))), F.lit(0)).alias("user_weight"),
        F.coalesce(F.sum(F.when(src == "c", F.col("weight"))), F.lit(0)).alias("unified_weight"),
        F.count_distinct(F.when(src == "u", F.col("key"))).alias("users"),
        F.count_distinct(F.when(src == "c", F.col("key"))).alias("components"))
