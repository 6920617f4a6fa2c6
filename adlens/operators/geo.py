"""Business areas of event positions, from stored reverse-geocoding replies.

Replies are parsed once per reply with ``try_parse_json`` (a malformed
reply is NULL, not an error) and read with variant paths, so one reply with
odd elements does not spoil the others.  The business-area cache is keyed
by 6-character geohash cell; events reach it through an equi-join on the
cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import NO_CELL, cell_key, geohash6

AREAS_PATH = "$.regeocode.addressComponent.businessAreas"


def business_areas(response: Column) -> Column:
    """Comma-joined business-area names of one reply.

    NULL for a NULL or malformed reply; '' when ``status`` is absent or 0,
    when a level is missing, or when no name remains.  Elements that are not
    objects or have no ``name`` are skipped.
    """
    # The parser stops after the first value, so text or a second reply behind it
    # would pass unseen; as one of two elements a reply must be whole.
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), response, F.lit(",0]"))),
                             "$", "array<variant>")
    reply = F.when(F.size(pair) == 2, F.get(pair, F.lit(0)))
    status = F.try_variant_get(reply, "$.status", "string")
    elements = F.try_variant_get(reply, AREAS_PATH, "array<variant>")
    names = F.filter(F.transform(elements, lambda e: F.try_variant_get(e, "$.name", "string")),
                     lambda n: n.isNotNull())
    return (F.when(reply.isNull(), F.lit(None).cast("string"))
            .when(status.isNull() | (status == "0"), F.lit(""))
            .otherwise(F.coalesce(F.array_join(names, ","), F.lit(""))))


def extract_business_areas(replies: DataFrame) -> DataFrame:
    """``(long, lat, response)`` to ``(long, lat, areas)``, one row per reply.

    Of a key that a reply repeats, the last value counts; the session setting
    that allows this is switched on.
    """
    replies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return replies.select("long", "lat", business_areas(F.col("response")).alias("areas"))


def with_cell(events: DataFrame, name: str = "geohash") -> DataFrame:
    """Add the cell of each row's position (NULL without a valid position)."""
    return events.withColumn(name, geohash6(F.col("long"), F.col("lat")))


def best_replies(replies: DataFrame) -> DataFrame:
    """``(geohash, areas)``: per cell, the non-empty reply smallest by ``(long, lat, areas)``."""
    return (extract_business_areas(replies)
            .where(F.col("areas").isNotNull() & (F.col("areas") != ""))
            .withColumn("geohash", cell_key(F.col("long"), F.col("lat")))
            .where(F.col("geohash") != NO_CELL)
            .groupBy("geohash")
            .agg(F.min(F.struct("long", "lat", "areas")).getField("areas").alias("areas")))


def _fill(cells: DataFrame, replies_by_cell: DataFrame) -> DataFrame:
    """Cache rows with non-empty areas kept; other cells take their reply if any."""
    cache = cells.select("geohash", F.col("areas").alias("_cached"))
    fresh = replies_by_cell.select("geohash", F.col("areas").alias("_reply"))
    merged = cache.join(fresh, "geohash", "full_outer")
    cached = F.col("_cached")
    areas = F.when(cached.isNotNull() & (cached != ""), cached).otherwise(
        F.coalesce(F.col("_reply"), cached))
    return merged.select("geohash", areas.alias("areas"))


def refresh_cache(events: DataFrame, cells: DataFrame, replies: DataFrame) -> DataFrame:
    """The business-area cache with missing or empty cells of events resolved.

    Needed cells are the distinct cells of events that the cache lacks or
    holds as ''.  A reply belongs to the cell of its own position; a needed
    cell with replies of non-empty areas takes the reply smallest by
    ``(long, lat, areas)``.  Other cache rows are kept as they are.

    Plan: the best reply per cell (one aggregation over the replies), kept
    for cells that events fall in (a semi-join with the distinct event
    cells), then one full outer join with the cache.
    """
    event_cells = events.select(cell_key(F.col("long"), F.col("lat")).alias("geohash")).distinct()
    needed_replies = best_replies(replies).join(event_cells, "geohash", "left_semi")
    return _fill(cells, needed_replies)


def lookup_areas(events: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``geohash`` and ``areas`` (NULL without a cell, a cache row, or areas).

    The cache is bounded by the number of cells; Catalyst broadcasts it when
    its estimate is small and shuffles both sides on the cell otherwise.
    """
    cache = cells.select(F.col("geohash").alias("_cell"), F.col("areas").alias("_areas"))
    keyed = events.withColumn("_key", cell_key(F.col("long"), F.col("lat")))
    joined = keyed.join(cache, F.col("_key") == F.col("_cell"), "left")
    return (joined.withColumns({"geohash": F.nullif(F.col("_key"), F.lit(NO_CELL)),
                                "areas": F.nullif(F.col("_areas"), F.lit(""))})
            .drop("_key", "_cell", "_areas"))


def area_names(areas: Column) -> Column:
    """The non-empty names of a comma-joined areas text (empty array for NULL)."""
    return F.filter(F.split(F.coalesce(areas, F.lit("")), ",", -1), lambda n: n != "")


def resolve_cells(cells: DataFrame, replies: DataFrame) -> DataFrame:
    """Business areas of every known cell, for lookups by events not yet seen.

    A cell keeps its non-empty cached areas; otherwise it takes the non-empty
    reply smallest by ``(long, lat, areas)`` among the replies in the cell.
    For every cell an event falls in, this equals the cache after
    ``refresh_cache``, which is what lets a stream tag events as they come.
    """
    return _fill(cells, best_replies(replies))
