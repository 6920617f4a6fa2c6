"""App-name lookups: back-filling empty logged names and publishing the lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with the same keys.

    Both sides must be unique on ``keys``.  The anti join shuffles (or
    broadcasts, when Catalyst finds one side small) on the keys only.
    """
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates)


def publish_app_lookup(current: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The new app lookup: dictionary names replace old ones, other ids stay."""
    return upsert(current.select("appid", "appname"),
                  dictionary.select("appid", "appname"), ["appid"])


def backfill_app_name(events: DataFrame, lookup: DataFrame, name: str = "app_name",
                      fallback: Column | None = None) -> DataFrame:
    """Add ``name``: the logged ``appname`` unless it is '', else the lookup's
    name for the ``appid`` (possibly ''), else ``fallback`` (NULL by default).

    The lookup holds one row per app id, a table bounded by the number of
    apps; Catalyst broadcasts it when its size estimate is under the
    broadcast threshold and falls back to a shuffle join above it.
    """
    names = lookup.select(F.col("appid").alias("_lookup_appid"),
                          F.col("appname").alias("_lookup_name"))
    joined = events.join(names, events["appid"] == names["_lookup_appid"], "left")
    filled = F.when(F.col("appname") != "", F.col("appname")).otherwise(
        F.col("_lookup_name"))
    if fallback is not None:
        filled = F.coalesce(filled, fallback)
    return joined.withColumn(name, filled).drop("_lookup_appid", "_lookup_name")
