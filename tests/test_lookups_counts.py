import os

from pyspark.sql import functions as F

from adlens.plans import counts, lookups
from adlens.sources.dictionaries import parse_app_dict
from tests.oracle import assert_same_rows, duck


def test_dictionary_rules(spark):
    # Made-up dictionary lines: a header, a short line, an empty name, a repeated id.
    lines = [(1, "no\tappname\tcat\trating\tappid"), (2, "1\tA\tx\t1\tid1"),
             (3, "2\tB\tx\t1"), (4, "3\t\tx\t1\tid2"), (5, "4\t C\tx\t1\tid1\textra"),
             (6, "")]
    got = parse_app_dict(spark.createDataFrame(lines, "line_no long, line string"))
    assert sorted(map(tuple, got.collect())) == [("appid", "appname"), ("id1", " C"), ("id2", "")]


def test_lookups_match_sql(spark, sf_small, tmp_out):
    assert_same_rows(lookups.load_app_dict(spark, sf_small), duck(lookups.APP_DICT_SQL, sf_small))
    assert_same_rows(lookups.load_stopwords_job(spark, sf_small),
                     duck(lookups.STOPWORDS_SQL, sf_small))
    assert_same_rows(lookups.publish_app_lookup_job(spark, sf_small, out_dir=tmp_out),
                     duck(lookups.PUBLISHED_LOOKUP_SQL, sf_small))
    assert_same_rows(lookups.backfill_app_name_job(spark, sf_small),
                     duck(lookups.BACKFILL_APP_NAME_SQL, sf_small))


def test_publish_twice_is_stable(spark, sf_small, tmp_out):
    first = lookups.publish_app_lookup_job(spark, sf_small, out_dir=f"{tmp_out}/a")
    again = lookups.write_app_lookup(spark, f"{tmp_out}/a/app_lookup",
                                     lookups.app_dictionary(spark, sf_small), f"{tmp_out}/b")
    assert sorted(first.collect()) == sorted(again.collect())


def test_media_reports_match_sql(spark, sf_mid, tmp_out):
    got = lookups.media_report(spark, sf_mid, out_dir=tmp_out)
    assert_same_rows(got, duck(lookups.MEDIA_REPORT_SQL, sf_mid))
    lines = [r.value for r in spark.read.text(f"{tmp_out}/lines").collect()]
    assert any(line.startswith("null,") for line in lines)
    assert_same_rows(lookups.media_report_other_fallback(spark, sf_mid),
                     duck(lookups.MEDIA_REPORT_OTHER_FALLBACK_SQL, sf_mid))


def test_region_counts_outputs(spark, sf_small, tmp_out):
    got = counts.region_counts_export(spark, sf_small, out_dir=tmp_out)
    expected = duck(counts.REGION_COUNTS_SQL, sf_small)
    assert_same_rows(got, expected)
    assert_same_rows(counts.read_region_folders(spark, f"{tmp_out}/by_region"), expected)
    assert int(expected.ct.sum()) == spark.read.parquet(f"{sf_small}/ad_events.parquet").count()
    assert_same_rows(counts.region_counts_to_database(spark, sf_small),
                     duck(counts.REGION_COUNTS_TEXT_SQL, sf_small))
    keyed = counts.region_counts_keyed_text(spark, sf_small, out_dir=f"{tmp_out}/k")
    assert_same_rows(keyed, duck(counts.REGION_COUNTS_KEYED_SQL, sf_small))
    back = spark.read.text(f"{tmp_out}/k/records")
    assert back.where(F.col("value") != F.col("record")).count() == 0
    assert back.count() == keyed.count()
    assert len([d for d in os.listdir(f"{tmp_out}/k/records") if d.startswith("record=")]) == keyed.count()


def test_all_dimensions_match_sql(spark, sf_mid):
    from adlens.plans import reports
    assert_same_rows(reports.kpi_all_dimensions(spark, sf_mid),
                     duck(lookups.KPI_ALL_DIMENSIONS_SQL, sf_mid))
    assert_same_rows(reports.report_totals_check(spark, sf_mid),
                     duck(lookups.REPORT_TOTALS_SQL, sf_mid))
