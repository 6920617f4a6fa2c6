"""Laws that must hold on the odd tables (NULLs, repeated rows, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from adlens.functions.measures import COUNT_MEASURES
from adlens.plans import geo, profiles, reports

from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


def test_report_totals_agree(spark, odd):
    rows = reports.report_totals_check(spark, odd).collect()
    events = spark.read.parquet(f"{odd}/ad_events.parquet")
    assert len(rows) == 7
    for m in COUNT_MEASURES:
        assert len({r[m] for r in rows}) == 1
    raw = events.where("requestmode = 1 AND processnode IN (1, 2, 3)").count()
    assert rows[0].raw_requests == raw


def test_replies_with_nulls(spark, odd):
    got = geo.extract_business_areas_job(spark, odd)
    replies = spark.read.parquet(f"{odd}/geo_responses.parquet")
    assert got.count() == replies.count()
    null_replies = replies.where(F.col("response").isNull()).count()
    assert got.where(F.col("areas").isNull()).count() >= null_replies


def test_profile_weights_agree(spark, odd, tmp_out):
    check = profiles.profile_weight_check(spark, odd, tmp_out).first()
    assert check.tag_occurrences == check.user_weight == check.unified_weight
    ids = spark.read.parquet(f"{tmp_out}/components").count()
    assert 0 < check.components <= ids


def test_store_keeps_null_and_empty_tags(spark, odd, tmp_out):
    store = profiles.profile_store_merge(spark, odd, tmp_out)
    snapshot = spark.read.parquet(f"{odd}/profile_snapshot.parquet")
    day = F.lit(profiles.PROFILE_DAY).cast("date")
    kept = snapshot.where(F.col("day") != day).dropDuplicates(["user_id", "day"])
    assert store.where(F.col("day") != day).count() == kept.count()
    assert (store.where((F.col("day") != day) & F.col("tags").isNull()).count()
            == kept.where(F.col("tags").isNull()).count())
