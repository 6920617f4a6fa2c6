import pytest
from pyspark.sql import functions as F

from adlens.operators.attribution import credited_clicks
from adlens.operators.audience import (reach_by_frequency, seed_vector, similarity_to_seeds,
                                       with_seed_mark)
from adlens.plans import audience, profiles, tags
from tests.oracle import assert_same_rows, duck


def test_reach_matches_sql(spark, sf_mid, tmp_out):
    assert_same_rows(audience.advertiser_reach(spark, sf_mid, tmp_out),
                     duck(audience.ADVERTISER_REACH_SQL, sf_mid))


def test_lookalikes_match_sql(spark, sf_mid, tmp_out):
    assert_same_rows(audience.lookalike_audience(spark, sf_mid, tmp_out),
                     duck(audience.LOOKALIKE_AUDIENCE_SQL, sf_mid))


def test_reach_counts_linked_ids_as_one_person(spark):
    # Made up for the test: two ids of one person and one of another.
    ids = {c: "" for c in ("imei", "mac", "idfa", "openudid", "androidid")}
    rows = [(7, 1, 2, {**ids, "imei": "a"}), (7, 1, 2, {**ids, "mac": "b"}),
            (7, 1, 2, {**ids, "imei": "c"}), (7, 1, 3, {**ids, "imei": "c"}), (7, 1, 2, ids),
            (0, 1, 2, {**ids, "imei": "a"}), (7, 0, 2, {**ids, "imei": "a"})]
    events = spark.createDataFrame(
        [(*r[:3], *r[3].values()) for r in rows],
        "advertisersid int, iseffective int, requestmode int, " + ", ".join(
            f"{c} string" for c in ids))
    people = spark.createDataFrame([("IM:a", "IM:a"), ("MC:b", "IM:a"), ("IM:c", "IM:c")],
                                   "id string, component string")
    got = sorted(map(tuple, reach_by_frequency(events, people).collect()))
    assert got == [(0, 1, 1), (7, 1, 1), (7, 2, 1)]


@pytest.mark.parametrize("seeds, expected", [
    (["s"], {"near": 1.0, "half": 0.5 ** 0.5, "far": 0.0}),
    ([], {"near": 0.0, "half": 0.0, "far": 0.0, "s": 0.0})])
def test_similarity_by_hand(spark, seeds, expected):
    found = spark.createDataFrame(
        [("s", "A", 2), ("near", "A", 5), ("half", "A", 3), ("half", "B", 3), ("far", "B", 1)],
        "user_id string, tag string, weight long")
    users = with_seed_mark(found, spark.createDataFrame([(s,) for s in seeds], "user_id string"))
    got = similarity_to_seeds(found, users, seed_vector(found, users))
    assert {r.user_id: pytest.approx(r.similarity) for r in got.collect()} == expected


def test_own_tags_reach_user_and_unified_profiles(spark, sf_mid, tmp_out):
    got = tags.custom_tag_profiles(spark, sf_mid, tmp_out)
    assert_same_rows(got, duck(tags.CUSTOM_TAG_PROFILES_SQL, sf_mid))
    total = got.agg(F.sum("weight")).first()[0]
    store = spark.read.parquet(f"{tmp_out}/component_store")
    assert store.agg(F.sum("weight")).first()[0] == total
    stored = spark.read.parquet(f"{tmp_out}/profile_store").select(F.inline("tags"))
    assert stored.where(F.col("tag").startswith("DM")).count() > 0


def test_component_store_replaces_written_components_only(spark, tmp_out):
    from adlens.sources.profile_store import merge_day_rows

    def merge(rows, day):
        new = spark.createDataFrame(rows, "component string, tag string, weight long")
        return merge_day_rows(spark, f"{tmp_out}/store", new, "component", day,
                              f"{tmp_out}/staging")

    merge([("c1", "A", 1), ("c1", "B", 1), ("c2", "A", 1)], profiles.PROFILE_DAY)
    merge([("c1", "A", 9)], "2026-11-08")
    for _ in range(2):  # a rerun gives the same store
        got = merge([("c1", "A", 5)], profiles.PROFILE_DAY)
        assert sorted((r.component, r.tag, r.weight, str(r.day)) for r in got.collect()) == [
            ("c1", "A", 5, "2026-11-07"), ("c1", "A", 9, "2026-11-08"),
            ("c2", "A", 1, "2026-11-07")]


def test_credits_match_sql(spark, sf_mid, tmp_out):
    got = audience.click_attribution(spark, sf_mid, tmp_out)
    assert_same_rows(got, duck(audience.CLICK_ATTRIBUTION_SQL, sf_mid))
    clicks = spark.read.parquet(f"{sf_mid}/ad_events.parquet").where(
        "iseffective = 1 AND requestmode = 3").count()
    assert 0 < got.agg(F.sum("credit")).first()[0] <= clicks


def test_credits_by_hand(spark):
    # Made up for the test: one person with two ids; impressions count at the very second of a click.
    day = "2026-11-01 10:00:0"
    rows = [(7, 1, 2, f"{day}1", "a", ""), (7, 2, 2, f"{day}3", "", "b"),
            (7, 1, 2, f"{day}1", "a", ""), (7, 9, 3, f"{day}3", "a", ""),
            (7, 9, 3, f"{day}2", "", "b"), (7, 9, 3, f"{day}0", "a", ""),
            (8, 9, 3, f"{day}5", "a", ""), (7, 5, 2, "2026-11-31 10:00:00", "a", ""),
            (7, 3, 2, f"{day}1", "c", ""), (7, 3, 2, f"{day}1", "", "")]
    events = spark.createDataFrame(
        [(1, *r, "", "", "") for r in rows],
        "iseffective int, advertisersid int, adplatformproviderid int, requestmode int, "
        "requestdate string, imei string, mac string, idfa string, openudid string, "
        "androidid string")
    people = spark.createDataFrame([("IM:a", "IM:a"), ("MC:b", "IM:a"), ("IM:c", "IM:c")],
                                   "id string, component string")
    got = {tuple(r)[:2]: r.credit for r in credited_clicks(events, people).collect()}
    assert got == {(7, 1): pytest.approx(1 + 2 / 3), (7, 2): pytest.approx(1 / 3),
                   (7, None): 1.0, (8, None): 1.0}


def test_tag_affinity_matches_sql(spark, sf_mid, tmp_out):
    assert_same_rows(audience.clicker_tag_affinity(spark, sf_mid, tmp_out),
                     duck(audience.CLICKER_TAG_AFFINITY_SQL, sf_mid))
