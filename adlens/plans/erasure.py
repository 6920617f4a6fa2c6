"""Erasing people from the ad log and the profile stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.erasure import (held_rows, ids_of_people, log_without,
                                      merged_profiles_without)
from adlens.plans.profiles import write_components
from adlens.session import run_dir
from adlens.sources.sinks import write_parquet
from adlens.sources.tables import (AD_EVENTS, PROFILE_DAYS, PROFILE_SNAPSHOT, read_table,
                                   table_path)


def erase_people(spark: SparkSession, data_dir: str, asked: DataFrame, unified_store: str,
                 out_dir: str | None = None) -> DataFrame:
    """Write all tables without the people who ``asked(userid)`` to be deleted.

    A person is everyone behind a group of linked device ids.  The log and the
    profile stores are written to ``out_dir`` under their own names, and the
    merged profiles of ``unified_store`` to ``out_dir/component_store``; the
    inputs stay as they are, so a run that stopped can simply be repeated.
    Returns per erased id how many rows each table held.
    """
    out_dir = out_dir or run_dir(spark, "erase_people")
    people = write_components(spark, data_dir, f"{out_dir}/people")
    log = read_table(spark, data_dir, AD_EVENTS)
    asked = asked.select("userid").distinct()
    write_parquet(ids_of_people(log, people, asked), f"{out_dir}/erased_ids")
    erased = spark.read.parquet(f"{out_dir}/erased_ids")

    write_parquet(log_without(log, erased, asked), table_path(out_dir, AD_EVENTS))
    stores = {PROFILE_SNAPSHOT: "snapshot_rows", PROFILE_DAYS: "history_rows"}
    for name in stores:
        rows = read_table(spark, data_dir, name)
        write_parquet(rows.join(erased, "user_id", "left_anti").select(*rows.columns),
                      table_path(out_dir, name))
    unified = spark.read.parquet(unified_store)
    merged_profiles_without(unified, erased).write.mode("overwrite").partitionBy("day").parquet(
        f"{out_dir}/component_store")
    return held_rows(log, {column: read_table(spark, data_dir, name)
                           for name, column in stores.items()}, erased)
