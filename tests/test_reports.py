import pytest
from pyspark.sql import functions as F

from adlens.plans import reports
from tests.oracle import assert_same_rows, duck

CASES = [
    (reports.region_report, reports.STRICT_REGION_REPORT_SQL),
    (reports.carrier_report, reports.STRICT_CARRIER_REPORT_SQL),
    (reports.network_report, reports.STRICT_NETWORK_REPORT_SQL),
    (reports.device_type_report, reports.STRICT_DEVICE_TYPE_REPORT_SQL),
    (reports.os_report, reports.STRICT_OS_REPORT_SQL),
    (reports.channel_report, reports.STRICT_CHANNEL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_strict_reports_match_sql(spark, sf_mid, tmp_out, job, sql):
    got = job(spark, sf_mid, out_dir=tmp_out)
    assert_same_rows(got, duck(sql, sf_mid))
    lines = spark.read.text(f"{tmp_out}/lines")
    assert lines.count() == got.count()


def test_region_report_sql_form(spark, sf_mid):
    got = reports.region_report_sql(spark, sf_mid)
    assert_same_rows(got, duck(reports.REGION_REPORT_SQL.format(ad_events="ad_events"), sf_mid))


def test_any_key_and_rates(spark, sf_mid):
    assert_same_rows(reports.kpi_report_any_key(spark, sf_mid),
                     duck(reports.STRICT_APP_ISP_REPORT_SQL, sf_mid))
    assert_same_rows(reports.kpi_report_with_rates(spark, sf_mid),
                     duck(reports.STRICT_REGION_REPORT_WITH_RATES_SQL, sf_mid))


def test_event_level_columns(spark, sf_small):
    assert_same_rows(reports.event_measures_job(spark, sf_small),
                     duck(reports.EVENT_MEASURES_SQL, sf_small))
    assert_same_rows(reports.event_dimension_labels(spark, sf_small),
                     duck(reports.EVENT_DIMENSION_LABELS_SQL, sf_small))


def test_all_reports_share_totals(spark, sf_mid):
    totals = reports.report_totals_check(spark, sf_mid).collect()
    assert sorted(r.report for r in totals) == sorted(
        ["region", "carrier", "network", "device_type", "os", "media", "channel"])
    first = totals[0]
    for row in totals[1:]:
        for m in ["raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                  "impressions", "clicks"]:
            assert row[m] == first[m]
        for m in ["win_amount", "payment_amount"]:
            assert row[m] == pytest.approx(first[m], rel=1e-9)


def test_all_dimensions_match_single_reports(spark, sf_small, tmp_out):
    both = reports.kpi_all_dimensions(spark, sf_small)
    region = both.where(F.col("report") == "region").drop("report")
    single = reports.region_report(spark, sf_small, out_dir=tmp_out).select(
        F.concat_ws(",", "provincename", "cityname").alias("dim_value"),
        *[c for c in region.columns if c != "dim_value"])
    assert_same_rows(region, single.toPandas())


def test_hand_built_funnel_rows(spark):
    # Seven events in one group, chosen so that the strict and inclusive rules differ.
    rows = [(1, 1, 0, 0, 0, 0, 0, 0.0, 0.0), (1, 2, 1, 1, 1, 0, 5, 1000.0, 2000.0),
            (1, 3, 1, 1, 1, 1, 5, 1000.0, 2000.0), (1, 4, 1, 1, 0, 1, 5, 3000.0, 5000.0),
            (2, 3, 1, 1, 1, 1, 0, 500.0, 1500.0), (3, 3, 1, 0, 1, 1, 5, 9000.0, 9000.0),
            (2, 3, 0, 1, 1, 1, 5, 9000.0, 9000.0)]
    df = spark.createDataFrame(rows, "requestmode int, processnode int, iseffective int, "
                               "isbilling int, isbid int, iswin int, adorderid int, "
                               "winprice double, adpayment double").withColumn("k", F.lit("g"))
    from adlens.operators.kpi import kpi_report
    strict = kpi_report(df, ["k"]).first()
    assert tuple(strict)[1:] == (3, 2, 1, 3, 1, 1, 1, 4.5, 8.5)
    inclusive = kpi_report(df, ["k"], rules="inclusive").first()
    assert tuple(inclusive)[1:] == (4, 3, 1, 3, 2, 1, 1, 4.5, 8.5)


def test_double_text_form(spark):
    from adlens.functions.text import java_double_text
    vals = [3.0, 1982.91, 1.2e7, 0.0005, 0.001, 123456789.123, 0.0, float("nan"),
            float("inf"), 1234567.0]
    want = ["3.0", "1982.91", "1.2E7", "5.0E-4", "0.001", "1.23456789123E8", "0.0", "NaN",
            "Infinity", "1234567.0"]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert [r.t for r in df.select(java_double_text(F.col("v")).alias("t")).collect()] == want


def test_report_lines_text(spark, sf_small, tmp_out):
    lines = reports.kpi_report_lines(spark, sf_small, out_dir=tmp_out)
    row = reports.region_report(spark, sf_small, out_dir=f"{tmp_out}/again").orderBy(
        "provincename", "cityname").first()
    line = lines.where((F.col("provincename") == row.provincename)
                       & (F.col("cityname") == row.cityname)).first().line
    parts = line.split(",")
    assert parts[0] == row.provincename and parts[1] == row.cityname
    assert [float(x) for x in parts[2:9]] == [float(row[m]) for m in
                                              ["raw_requests", "valid_requests", "ad_requests",
                                               "bids", "wins", "impressions", "clicks"]]
    assert all("." in x or "E" in x for x in parts[2:])


def test_shuffle_partition_sizing():
    from adlens.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 1024 ** 4) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
