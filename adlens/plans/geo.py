"""Geographic enrichment jobs: cells, stored replies, cache refresh and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.geo import (area_names, extract_business_areas, lookup_areas,
                                  refresh_cache, with_cell)
from adlens.session import run_dir
from adlens.sources.sinks import write_parquet
from adlens.sources.tables import (AD_EVENTS, GEO_CELLS, GEO_RESPONSES, read_table,
                                   table_path)


# The 6-character geohash of a text position as SQL: plain decimal text within
# range, 15-bit grid indexes, bits interleaved longitude first.
_X = ("least(floor((CAST(long AS DOUBLE) + 180) / 360 * 32768), 32767)::BIGINT")
_Y = ("least(floor((CAST(lat AS DOUBLE) + 90) / 180 * 32768), 32767)::BIGINT")
_CHAR = ("substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + {bits}, 1)")


def _cell_sql() -> str:
    chars = []
    for k in range(6):
        terms = []
        for j in range(5):
            bit = 5 * k + j
            axis = _X if bit % 2 == 0 else _Y
            terms.append(f"((({axis}) >> {14 - bit // 2}) & 1) * {1 << (4 - j)}")
        chars.append(_CHAR.format(bits=" + ".join(terms)))
    valid = ("regexp_full_match(long, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') AND "
             "regexp_full_match(lat, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') AND "
             "CAST(long AS DOUBLE) BETWEEN -180 AND 180 AND CAST(lat AS DOUBLE) BETWEEN -90 AND 90")
    return f"CASE WHEN {valid} THEN {' || '.join(chars)} END"


EXTRACT_BUSINESS_AREAS_SQL = """
SELECT long, lat,
  CASE WHEN response IS NULL OR NOT json_valid(response) THEN NULL
       WHEN json_extract_string(response, '$.status') IS NULL
            OR json_extract_string(response, '$.status') = '0' THEN ''
       ELSE coalesce(array_to_string(list_filter(
              json_extract_string(response, '$.regeocode.addressComponent.businessAreas[*].name'),
              lambda n: n IS NOT NULL), ','), '')
  END AS areas
FROM geo_responses"""

CELL_SQL = _cell_sql()

GEOHASH_CELLS_SQL = f"SELECT sessionid, long, lat, {CELL_SQL} AS geohash FROM ad_events"

# The cache after refreshing the cells of events from the best stored replies.
REFRESHED_CACHE_SQL = f"""
WITH replies AS (
  SELECT long, lat, areas, {CELL_SQL} AS geohash FROM ({EXTRACT_BUSINESS_AREAS_SQL})
  WHERE areas IS NOT NULL AND areas <> ''),
best AS (
  SELECT geohash, min({{'long': long, 'lat': lat, 'areas': areas}}).areas AS areas
  FROM replies WHERE geohash IS NOT NULL GROUP BY geohash),
needed AS (
  SELECT DISTINCT geohash FROM ({GEOHASH_CELLS_SQL}) WHERE geohash IS NOT NULL
  EXCEPT SELECT geohash FROM geo_cells WHERE areas <> ''),
resolved AS (SELECT b.geohash, b.areas FROM best b JOIN needed n ON b.geohash = n.geohash)
SELECT geohash, areas FROM geo_cells WHERE geohash NOT IN (SELECT geohash FROM resolved)
UNION ALL SELECT geohash, areas FROM resolved"""

LOOKUP_BUSINESS_AREA_SQL = f"""
SELECT e.sessionid, e.geohash, nullif(c.areas, '') AS areas
FROM ({GEOHASH_CELLS_SQL}) e LEFT JOIN geo_cells c ON e.geohash = c.geohash"""

TAG_BUSINESS_AREA_SQL = f"""
SELECT sessionid, tag, 1 AS weight FROM (
  SELECT sessionid, unnest(string_split(areas, ',')) AS tag
  FROM ({LOOKUP_BUSINESS_AREA_SQL}) WHERE areas IS NOT NULL)
WHERE tag <> ''"""




def geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its 6-character geohash cell (NULL without a valid position)."""
    events = read_table(spark, data_dir, AD_EVENTS).select("sessionid", "long", "lat")
    return with_cell(events)


def extract_business_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-joined business-area names of each stored geocoding reply."""
    return extract_business_areas(read_table(spark, data_dir, GEO_RESPONSES))


def write_refreshed_cache(spark: SparkSession, data_dir: str, cache_in: str,
                          cache_out: str) -> DataFrame:
    """Refresh the cache read from ``cache_in`` and write it to ``cache_out``.

    The new cache is a complete new version; it never overwrites the files
    being read, and a rerun overwrites ``cache_out`` with the same rows.
    """
    if cache_out.rstrip("/") == cache_in.rstrip("/"):
        raise ValueError("the new cache version must not overwrite the one being read")
    fresh = refresh_cache(read_table(spark, data_dir, AD_EVENTS).select("long", "lat"),
                          spark.read.parquet(cache_in),
                          read_table(spark, data_dir, GEO_RESPONSES))
    write_parquet(fresh, cache_out)
    return spark.read.parquet(cache_out)


def refresh_geo_cache(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing or empty cells of event positions from the stored replies."""
    out_dir = out_dir or run_dir(spark, "refresh_geo_cache")
    return write_refreshed_cache(spark, data_dir, table_path(data_dir, GEO_CELLS),
                                 f"{out_dir}/geo_cells")


def lookup_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its cell and the business areas cached for it."""
    events = read_table(spark, data_dir, AD_EVENTS).select("sessionid", "long", "lat")
    return lookup_areas(events, read_table(spark, data_dir, GEO_CELLS)).select(
        "sessionid", "geohash", "areas")


def tag_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tag row per cached business-area name of each event's cell."""
    looked_up = lookup_business_area(spark, data_dir)
    return looked_up.select("sessionid", F.explode(area_names(F.col("areas"))).alias("tag"),
                            F.lit(1).alias("weight"))
