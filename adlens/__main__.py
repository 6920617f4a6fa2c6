"""Command line: run one adlens job over a data folder.

    python -m adlens JOB DATA_DIR [--out OUT_DIR] [--master URL] [--show N]
    python -m adlens ingest-text RAW_LOG_PATH OUT_DIR

``JOB`` is one of the names printed by ``python -m adlens --list``.  Jobs
that write outputs put them under ``--out`` (default: a fresh folder under
``spark.checkpoint.dir``).  ``ingest-text`` turns raw comma-separated log
files into the typed ``ad_events`` Parquet table and its quarantine table.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adlens.plans import (approx, audience, counts, geo, ingest, lookups, profiles, propensity,
                          reports, streams, tags)

JOBS = {
    "region_report": reports.region_report,
    "carrier_report": reports.carrier_report,
    "network_report": reports.network_report,
    "device_type_report": reports.device_type_report,
    "os_report": reports.os_report,
    "channel_report": reports.channel_report,
    "region_report_sql": reports.region_report_sql,
    "kpi_report_lines": reports.kpi_report_lines,
    "kpi_all_dimensions": reports.kpi_all_dimensions,
    "report_totals_check": reports.report_totals_check,
    "raw_log_region_report": ingest.raw_log_region_report,
    "rejected_log_lines": ingest.rejected_log_lines,
    "media_report": lookups.media_report,
    "publish_app_lookup": lookups.publish_app_lookup_job,
    "region_counts_export": counts.region_counts_export,
    "region_counts_to_database": counts.region_counts_to_database,
    "region_counts_keyed_text": counts.region_counts_keyed_text,
    "refresh_geo_cache": geo.refresh_geo_cache,
    "event_tags": tags.event_tags,
    "user_profiles": profiles.user_profiles,
    "profile_store_merge": profiles.profile_store_merge,
    "profile_text_tab": profiles.profile_text_tab,
    "device_id_components": profiles.device_id_components,
    "unified_profiles": profiles.unified_profiles,
    "profile_weight_check": profiles.profile_weight_check,
    "approx_distinct_users_by_region": approx.approx_distinct_users_by_region,
    "approx_distinct_users_by_app": approx.approx_distinct_users_by_app,
    "approx_winprice_quantiles": approx.approx_winprice_quantiles,
    "approx_top_keywords": approx.approx_top_keywords,
    "stream_region_report": streams.stream_region_report,
    "stream_media_report": streams.stream_media_report,
    "hourly_channel_kpi": streams.hourly_channel_kpi,
    "stream_user_profiles": streams.stream_user_profiles,
    "stream_unified_profiles": streams.stream_unified_profiles,
    "stream_raw_log_ingest": streams.stream_raw_log_ingest,
    "advertiser_reach": audience.advertiser_reach,
    "lookalike_audience": audience.lookalike_audience,
    "custom_tag_profiles": tags.custom_tag_profiles,
    "daily_channel_report": reports.daily_channel_report,
    "profile_store_history": profiles.profile_store_history,
    "click_propensity_model": propensity.click_propensity_model,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adlens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--out", dest="out_opt")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(["ingest-text", *sorted(JOBS)]))
        return 0

    from adlens.session import build_session, run_dir
    spark = build_session(f"adlens-{args.job}", master=args.master)
    if args.job == "ingest-text":
        from adlens.sources.raw_log import read_log_text
        lines = read_log_text(spark, args.data_dir)
        out_dir = args.out_dir or args.out_opt or run_dir(spark, "ingest-text")
        events, rejected = ingest.ingest_raw_log(spark, lines, out_dir)
        print(f"written to: {out_dir}")
        print(f"typed events: {events}\nrejected lines: {rejected}")
        return 0
    job = JOBS[args.job]
    kwargs = {}
    out_dir = args.out_opt or args.out_dir
    if out_dir and "out_dir" in inspect.signature(job).parameters:
        kwargs["out_dir"] = out_dir
    job(spark, args.data_dir, **kwargs).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
