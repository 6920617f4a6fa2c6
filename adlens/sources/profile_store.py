"""A profile store: Parquet partitioned by ``day``, one row per key and day.

A day is rewritten as a whole partition: the merged rows are first written
to a staging copy in the run's own folder (so the job never overwrites files
it is reading), then the staged copy replaces that one ``day`` partition
with a dynamic partition overwrite; other days are not touched.

Every merge stages its copy in a folder of its own, named by day and run.  A
caller that repeats a stopped run with the same ``run_id`` finishes from the
staged copy once it is committed, instead of merging again from a store whose
day partition the stop may have left half replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adlens.operators.profiles import merge_store_day

TAGS_TYPE = "array<struct<tag:string,weight:bigint>>"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_store(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """The store at ``path`` as ``(key, day, tags)``, or None when it does not exist."""
    stored = _stored(spark, path)
    return None if stored is None else stored.select(key, "day", F.col("tags").cast(TAGS_TYPE))


def seed_store(spark: SparkSession, rows: DataFrame, path: str, key: str) -> None:
    """Create a store at ``path`` from ``(key, day, tags)`` rows (exact copies dropped)."""
    # Range partitioning by (day, key) gives each task a contiguous slice of
    # days and keys, so a large store is written with few files per day.
    (rows.dropDuplicates([key, "day"]).select(key, F.col("tags").cast(TAGS_TYPE), "day")
     .repartitionByRange("day", key)
     .write.mode("overwrite").partitionBy("day").parquet(path))


def _committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{folder}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def _replace_day(rows: DataFrame, path: str) -> None:
    """Put the rows of a day in the place of that day's partition."""
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def merge_day(spark: SparkSession, path: str, profiles: DataFrame, key: str, day: str,
              staging: str, run_id: str | None = None, earlier: DataFrame | None = None
              ) -> DataFrame:
    """Upsert one day's long-form ``profiles`` (``key, tag, weight``) into the store.

    Keys written that day replace their stored rows; other keys of the day
    stay, and other days are neither read nor written.  Creates the store if
    it does not exist.  ``earlier`` holds rows of a former store; those of the
    day whose keys this store lacks are taken over.

    ``staging`` is a folder for unfinished merges.  Only a repeated
    ``run_id`` resumes one; by default every call is a run of its own.
    Returns the store as it is afterwards.
    """
    staged = f"{staging}/{day}-{run_id or uuid.uuid4().hex}"
    if not _committed(spark, staged):
        today = F.col("day") == F.lit(day).cast("date")
        stored = read_store(spark, path, key)
        if stored is None:
            stored = spark.createDataFrame([], f"{key} string, day date, tags {TAGS_TYPE}")
        store_day = stored.where(today)
        if earlier is not None:
            former = earlier.where(today).select(key, "day", F.col("tags").cast(TAGS_TYPE))
            store_day = store_day.unionByName(former.join(store_day.select(key), key, "left_anti"))
        merged = merge_store_day(store_day, profiles, [key], day)
        (merged.select(key, F.col("tags").cast(TAGS_TYPE), "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("day").parquet(staged))
    _replace_day(spark.read.parquet(staged), path)
    return read_store(spark, path, key)


def merge_day_rows(spark: SparkSession, path: str, profiles: DataFrame, key: str, day: str,
                   staging: str, run_id: str | None = None) -> DataFrame:
    """``merge_day`` for a store with a row for each tag: ``key, tag, weight, day``.

    No profile is ever held in one row, so a key may have any number of tags.
    """
    staged = f"{staging}/{day}-{run_id or uuid.uuid4().hex}"
    if not _committed(spark, staged):
        today = F.lit(day).cast("date")
        rows = profiles.select(key, "tag", "weight", today.alias("day"))
        stored = _stored(spark, path)
        if stored is None:
            # A new store has no earlier rows that a stop could lose, so nothing is staged.
            _replace_day(rows, path)
            return spark.read.parquet(path)
        # Written down before the join, so that the rows of a large key can be split.
        fresh = profiles.select(key).distinct().checkpoint()
        rows = rows.unionByName(
            stored.where(F.col("day") == today).join(fresh, key, "left_anti"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("day").parquet(staged))
    _replace_day(spark.read.parquet(staged), path)
    return spark.read.parquet(path)
