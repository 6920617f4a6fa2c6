"""Streaming jobs over the ad log: reports and profiles kept up to date.

Each job reads ``ad_events`` of a data folder as a file stream (or any
``source`` folder of typed event files), processes everything that has
arrived, and returns its current result.  Rerunning a job with the same
``out_dir`` resumes from its checkpoint: files already processed are not
read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.geo import resolve_cells
from adlens.plans.lookups import app_dictionary, stop_list, write_app_lookup
from adlens.plans.reports import STRICT_MEASURES_SQL
from adlens.session import run_dir
from adlens.sources.parts import MERGE_EVERY, PARTS
from adlens.sources.sinks import write_parquet
from adlens.sources.tables import (AD_EVENTS, APP_LOOKUP, GEO_CELLS, GEO_RESPONSES,
                                   RAW_LOG_LINES, read_table, table_path, table_pattern)
from adlens.streaming.ingest import raw_line_stream, start_ingest, text_line_stream
from adlens.streaming.profiles import (ProfileSideInputs, current_unified_profiles,
                                       current_user_profiles, start_profiles)
from adlens.streaming.reports import (final_hours, hourly_channel_stream, media_stream,
                                      region_stream, start_report)
from adlens.streaming.source import event_stream


# Final hourly measures as SQL (event time read in UTC, malformed times left out).
HOURLY_CHANNEL_KPI_SQL = f"""
SELECT date_trunc('hour', try_strptime(requestdate, '%Y-%m-%d %H:%M:%S')) AS hour,
       adplatformproviderid, {STRICT_MEASURES_SQL}
FROM ad_events
WHERE regexp_full_match(requestdate, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
  AND try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2"""


def _events(spark: SparkSession, data_dir: str, source: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    return event_stream(spark, source or table_pattern(data_dir, AD_EVENTS),
                        max_files_per_trigger)


def stream_region_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The strict region report kept up to date as events stream in."""
    out_dir = out_dir or run_dir(spark, "stream_region_report")
    events = _events(spark, data_dir, source, max_files_per_trigger)
    start_report(region_stream(events), f"{out_dir}/report", f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/report")


def stream_media_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The strict media report kept up to date, names from the published lookup."""
    out_dir = out_dir or run_dir(spark, "stream_media_report")
    lookup = write_app_lookup(spark, table_path(data_dir, APP_LOOKUP),
                              app_dictionary(spark, data_dir), f"{out_dir}/app_lookup")
    events = _events(spark, data_dir, source, max_files_per_trigger)
    start_report(media_stream(events, lookup), f"{out_dir}/report", f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/report")


def hourly_channel_kpi(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       source: str | None = None,
                       max_files_per_trigger: int | None = None,
                       complete_until: str | None = None) -> DataFrame:
    """Strict measures per channel and event hour; late rows count in their own hour.

    Hours that end by ``complete_until`` ('yyyy-MM-dd HH:mm:ss', UTC) are also
    written to ``final_hours``; by default the input counts as finished.
    """
    out_dir = out_dir or run_dir(spark, "hourly_channel_kpi")
    events = _events(spark, data_dir, source, max_files_per_trigger)
    start_report(hourly_channel_stream(events), f"{out_dir}/hours", f"{out_dir}/checkpoint")
    hours = spark.read.parquet(f"{out_dir}/hours")
    write_parquet(final_hours(hours, complete_until), f"{out_dir}/final_hours")
    return hours


def profile_side_inputs(spark: SparkSession, data_dir: str) -> ProfileSideInputs:
    """The side tables, written once so that no micro-batch has to parse them again."""
    out_dir = run_dir(spark, "profile-side-inputs")

    def written(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    areas = resolve_cells(read_table(spark, data_dir, GEO_CELLS),
                          read_table(spark, data_dir, GEO_RESPONSES))
    return ProfileSideInputs(written(app_dictionary(spark, data_dir), "dictionary"),
                             written(stop_list(spark, data_dir), "stop_words"),
                             written(areas, "areas"))


def stream_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None, parts: int = PARTS,
                         merge_every: int = MERGE_EVERY) -> DataFrame:
    """Per-user profiles in a store that every micro-batch brings up to date."""
    out_dir = out_dir or run_dir(spark, "stream_user_profiles")
    events = _events(spark, data_dir, source, max_files_per_trigger)
    start_profiles(events, profile_side_inputs(spark, data_dir), f"{out_dir}/profile_store",
                   f"{out_dir}/checkpoint", unified=False, parts=parts, merge_every=merge_every)
    return current_user_profiles(spark, f"{out_dir}/profile_store")


def stream_unified_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None,
                            max_files_per_trigger: int | None = None, parts: int = PARTS,
                            merge_every: int = MERGE_EVERY) -> DataFrame:
    """Identity-merged profiles, re-merged as new events link device ids."""
    out_dir = out_dir or run_dir(spark, "stream_unified_profiles")
    events = _events(spark, data_dir, source, max_files_per_trigger)
    start_profiles(events, profile_side_inputs(spark, data_dir), f"{out_dir}/profile_store",
                   f"{out_dir}/checkpoint", unified=True, parts=parts, merge_every=merge_every)
    return current_unified_profiles(spark, f"{out_dir}/profile_store")


def stream_raw_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines typed as they arrive; too short ones go to ``rejected_lines``.

    ``source`` is a folder of text files; by default the lines of the
    ``raw_log_lines`` table are read.
    """
    out_dir = out_dir or run_dir(spark, "stream_raw_log_ingest")
    lines = (text_line_stream(spark, source, max_files_per_trigger) if source
             else raw_line_stream(spark, table_pattern(data_dir, RAW_LOG_LINES),
                                  max_files_per_trigger))
    start_ingest(lines, out_dir, f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/ad_events").drop("batch")
