import os

import pytest
from pyspark.sql import functions as F

from adlens.plans import lookups, profiles, reports, streams
from adlens.sources.raw_log import type_log
from tests.oracle import assert_same_rows

HOURLY_SQL_CHECK = """
SELECT date_trunc('hour', strptime(requestdate, '%Y-%m-%d %H:%M:%S')) AS hour,
       adplatformproviderid, count(*) AS n
FROM ad_events
WHERE regexp_full_match(requestdate, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
GROUP BY ALL"""


@pytest.fixture(scope="module")
def landing(spark, sf_small, tmp_path_factory):
    """The small log split into five files, to feed a stream in several batches."""
    root = tmp_path_factory.mktemp("landing")
    events = spark.read.parquet(f"{sf_small}/ad_events.parquet")
    parts = events.randomSplit([1.0] * 5, seed=3)
    paths = []
    for i, part in enumerate(parts):
        path = f"{root}/all/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return str(root), paths


def _feed(spark, paths, folder):
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def folder_tables(spark, sf_small, tmp_path_factory):
    """The small tables, each written as a folder of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("ad_events", "raw_log_lines", "app_dict_lines", "app_lookup"):
        (spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3)
         .write.parquet(f"{root}/{name}.parquet"))
    return root


def test_hourly_stream_over_a_table_of_several_files(spark, sf_small, folder_tables, tmp_out):
    from tests.oracle import duck
    got = streams.hourly_channel_kpi(spark, folder_tables, tmp_out)
    assert_same_rows(got, duck(streams.HOURLY_CHANNEL_KPI_SQL, sf_small))


def test_media_stream_over_a_table_of_several_files(spark, sf_small, folder_tables, tmp_out):
    got = streams.stream_media_report(spark, folder_tables, f"{tmp_out}/out")
    want = lookups.media_report(spark, sf_small, out_dir=f"{tmp_out}/batch")
    assert_same_rows(got.select(*want.columns), want.toPandas())


def test_line_stream_over_a_table_of_several_files(spark, sf_small, folder_tables, tmp_out):
    want = type_log(spark.read.parquet(f"{sf_small}/raw_log_lines.parquet"))
    assert_same_rows(streams.stream_raw_log_ingest(spark, folder_tables, tmp_out), want.toPandas())


def test_region_stream_over_a_table_of_several_files(spark, sf_small, folder_tables, tmp_out):
    got = streams.stream_region_report(spark, folder_tables, f"{tmp_out}/out")
    want = reports.region_report(spark, sf_small, out_dir=f"{tmp_out}/batch")
    assert_same_rows(got.select(*want.columns), want.toPandas())


def test_region_stream_with_restart(spark, sf_small, landing, tmp_out):
    root, paths = landing
    src = f"{tmp_out}/src"
    _feed(spark, paths[:2], src)
    streams.stream_region_report(spark, sf_small, f"{tmp_out}/out", source=src,
                                 max_files_per_trigger=1)
    _feed(spark, paths[2:], src)
    got = streams.stream_region_report(spark, sf_small, f"{tmp_out}/out", source=src,
                                       max_files_per_trigger=1)
    want = reports.region_report(spark, sf_small, out_dir=f"{tmp_out}/batch")
    assert_same_rows(got.select(*want.columns), want.toPandas())


def test_media_stream(spark, sf_small, tmp_out):
    got = streams.stream_media_report(spark, sf_small, f"{tmp_out}/out")
    want = lookups.media_report(spark, sf_small, out_dir=f"{tmp_out}/batch")
    assert_same_rows(got.select(*want.columns), want.toPandas())


def test_hourly_stream(spark, sf_small, landing, tmp_out):
    root, paths = landing
    src = f"{tmp_out}/src"
    _feed(spark, paths, src)
    got = streams.hourly_channel_kpi(spark, sf_small, f"{tmp_out}/out", source=src,
                                     max_files_per_trigger=2)
    from tests.oracle import duck
    expected = duck(HOURLY_SQL_CHECK, sf_small)
    counts = got.select("hour", "adplatformproviderid",
                        (F.col("raw_requests") >= F.col("ad_requests")).alias("ok"))
    assert counts.count() == len(expected)
    assert counts.where(~F.col("ok")).count() == 0
    assert_same_rows(spark.read.parquet(f"{tmp_out}/out/final_hours"), got.toPandas())


def test_hours_become_final_as_declared(spark, sf_small, landing, tmp_out):
    _, paths = landing
    src, until = f"{tmp_out}/src", "2026-11-04 12:00:00"
    _feed(spark, paths[:2], src)
    streams.hourly_channel_kpi(spark, sf_small, f"{tmp_out}/out", source=src, complete_until=until)
    _feed(spark, paths[2:], src)  # a restart goes on where the first run ended
    got = streams.hourly_channel_kpi(spark, sf_small, f"{tmp_out}/out", source=src,
                                     complete_until=until)
    from tests.oracle import duck
    assert_same_rows(got, duck(streams.HOURLY_CHANNEL_KPI_SQL, sf_small))
    final = spark.read.parquet(f"{tmp_out}/out/final_hours")
    assert_same_rows(final, got.where(F.col("hour") < F.lit(until).cast("timestamp")).toPandas())


def test_daily_report_sums_the_hours(spark, sf_small, tmp_out):
    from adlens.plans.reports import daily_channel_report
    hours = streams.hourly_channel_kpi(spark, sf_small, f"{tmp_out}/out")
    keys = ["day", "adplatformproviderid"]
    daily = daily_channel_report(spark, sf_small)
    want = hours.withColumn("day", F.to_date("hour")).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in daily.columns if c not in keys])
    assert_same_rows(daily, want.toPandas())


def test_user_profile_stream_matches_batch(spark, sf_small, landing, tmp_out):
    root, paths = landing
    src = f"{tmp_out}/src"
    _feed(spark, paths[:3], src)
    streams.stream_user_profiles(spark, sf_small, f"{tmp_out}/out", source=src,
                                 max_files_per_trigger=1, parts=8, merge_every=2)
    _feed(spark, paths[3:], src)
    got = streams.stream_user_profiles(spark, sf_small, f"{tmp_out}/out", source=src,
                                       max_files_per_trigger=1, parts=8, merge_every=2)
    want = profiles.build_user_profiles(spark, sf_small, f"{tmp_out}/batch")
    assert_same_rows(got, want.toPandas())


def test_unified_stream_with_restart_matches_batch(spark, sf_small, landing, tmp_out):
    root, paths = landing
    src = f"{tmp_out}/src"
    _feed(spark, paths[:2], src)
    streams.stream_unified_profiles(spark, sf_small, f"{tmp_out}/out", source=src)
    _feed(spark, paths[2:], src)
    got = streams.stream_unified_profiles(spark, sf_small, f"{tmp_out}/out", source=src,
                                          max_files_per_trigger=2)
    want = profiles.build_unified_profiles(spark, sf_small, f"{tmp_out}/batch")
    assert_same_rows(got, want.toPandas())


def test_profile_store_after_each_batch(spark, tmp_out):
    from adlens.streaming.profiles import PROFILE_SCHEMA, user_table
    users = user_table(tmp_out, parts=8, merge_every=3)

    def add(batch_id, rows):
        users.add(spark.createDataFrame(rows, PROFILE_SCHEMA), batch_id)
        return sorted(map(tuple, users.read(spark).collect()))

    def merged():
        return spark.read.parquet(f"{users.root}/table").count()

    assert add(0, [("u", "A", 1), ("v", "A", 2)]) == [("u", "A", 1), ("v", "A", 2)]
    after = [("u", "A", 4), ("u", "B", 1), ("v", "A", 2)]
    assert add(1, [("u", "A", 3), ("u", "B", 1)]) == after
    assert add(1, [("u", "A", 3), ("u", "B", 1)]) == after  # repeated after a stop
    assert not os.path.exists(f"{users.root}/table")  # so far only changes were written
    assert add(2, []) == after and merged() == 3
    assert add(2, []) == after  # a merge repeated after a stop
    after = sorted(after + [("w", "A", 5)])
    assert add(3, [("w", "A", 5)]) == after and merged() == 3
    assert add(4, [("v", "A", 1)]) == [("v", "A", 3) if r[0] == "v" else r for r in after]
    assert add(5, [("v", "A", 1)]) == [("v", "A", 4) if r[0] == "v" else r for r in after]
    assert merged() == 4


def test_merge_stopped_before_the_new_parts_are_in_place(spark, tmp_out, monkeypatch):
    from adlens.streaming.profiles import LABEL_SCHEMA, label_table
    labels = label_table(tmp_out, parts=4, merge_every=2)
    labels.add(spark.createDataFrame([("a", "a"), ("b", "b")], LABEL_SCHEMA), 0)
    last = spark.createDataFrame([("b", "a"), ("c", "c")], LABEL_SCHEMA)
    read = type(spark.read).parquet
    with monkeypatch.context() as stopped:
        def stop(reader, path):  # the finished staged copy is read to put it in place
            if path.endswith("/staged") and os.path.exists(f"{path}/_SUCCESS"):
                raise RuntimeError("stopped")
            return read(reader, path)
        stopped.setattr(type(spark.read), "parquet", stop)
        with pytest.raises(RuntimeError):
            labels.add(last, 1)
    labels.add(last, 1)
    assert sorted(map(tuple, labels.read(spark).collect())) == [("a", "a"), ("b", "a"), ("c", "c")]


def test_labels_follow_merged_components(spark):
    from adlens.streaming.profiles import changed_labels
    labels = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "c"), ("e", "e")],
                                   "id string, component string")
    edges = spark.createDataFrame([("b", "b"), ("d", "b"), ("x", "x"), ("x", "d"), ("z", "z")],
                                  "src string, dst string")
    assert sorted(map(tuple, changed_labels(labels, edges).collect())) == [
        ("c", "a"), ("d", "a"), ("x", "a"), ("z", "z")]


def test_text_files_are_typed_or_quarantined_across_a_restart(spark, sf_small, tmp_out):
    lines = [r.line for r in spark.read.parquet(f"{sf_small}/raw_log_lines.parquet").collect()]
    src, half = f"{tmp_out}/landing", len(lines) // 2
    for name, part in (("one", lines[:half]), ("two", lines[half:])):
        spark.createDataFrame([(x,) for x in part], "value string").coalesce(1).write.mode(
            "append").text(src)
        got = streams.stream_raw_log_ingest(spark, sf_small, f"{tmp_out}/out", source=src)
    rejected = spark.read.parquet(f"{tmp_out}/out/rejected_lines")
    assert got.count() + rejected.count() == len(lines)
    short = sorted(x for x in lines if x.count(",") < 84)
    assert sorted(r.line for r in rejected.collect()) == short
    assert rejected.where(~F.col("file_name").endswith(".txt")).count() == 0
    # In a text file, a carriage return before the line feed belongs to the line end.
    ends = spark.createDataFrame([(x.removesuffix("\r"),) for x in lines], "line string")
    assert_same_rows(got, type_log(ends).toPandas())


def test_line_table_stream_matches_batch(spark, sf_small, tmp_out):
    want = type_log(spark.read.parquet(f"{sf_small}/raw_log_lines.parquet"))
    assert_same_rows(streams.stream_raw_log_ingest(spark, sf_small, tmp_out), want.toPandas())


def test_hourly_stream_matches_sql(spark, sf_mid, tmp_out):
    from tests.oracle import duck
    got = streams.hourly_channel_kpi(spark, sf_mid, f"{tmp_out}/out")
    assert_same_rows(got, duck(streams.HOURLY_CHANNEL_KPI_SQL, sf_mid))
