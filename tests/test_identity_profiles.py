import os
import random

import pytest
from pyspark.sql import functions as F

from adlens.operators.components import connected_components
from adlens.plans import profiles
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

def union_find(pairs):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode() if isinstance(s, str) else s)] = min(
                ra, rb, key=lambda s: s.encode() if isinstance(s, str) else s)
    return {v: find(v) for v in list(parent)}


def _components(spark, pairs, schema="src string, dst string"):
    got = connected_components(spark.createDataFrame(pairs, schema)).collect()
    return {r.id: r.component for r in got}


def test_two_groups_and_a_lone_vertex(spark):
    edges = spark.createDataFrame([(8, 3), (3, 5), (5, 8), (10, 20), (20, 10), (30, 30)],
                                  "src long, dst long")
    vertices = spark.createDataFrame([(40,)], "id long")
    labels = {r.id: r.component for r in connected_components(edges, vertices).collect()}
    assert labels == {3: 3, 5: 3, 8: 3, 10: 10, 20: 10, 30: 30, 40: 40}


@pytest.mark.parametrize("shape", ["chain", "hub", "random"])
def test_components_match_union_find(spark, shape):
    rnd = random.Random(7)
    if shape == "chain":
        order = [f"v{i:04d}" for i in range(300)]
        rnd.shuffle(order)
        pairs = list(zip(order, order[1:]))
    elif shape == "hub":
        pairs = [("zz-hub", f"a{i}") for i in range(400)] + [(f"a{i}", f"b{i}") for i in range(50)]
        pairs += [("c1", "c2"), ("c2", "c2")]
    else:
        nodes = [f"n{i}" for i in range(500)]
        pairs = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(450)]
    expected = union_find(pairs)
    assert _components(spark, pairs) == expected


def test_user_ids_match_sql(spark, sf_small):
    assert_same_rows(profiles.primary_user_id_job(spark, sf_small),
                     duck(profiles.PRIMARY_USER_ID_SQL, sf_small))
    assert_same_rows(profiles.all_user_ids_job(spark, sf_small),
                     duck(profiles.ALL_USER_IDS_SQL, sf_small))


def test_identity_tables_match_sql(spark, sf_mid):
    assert_same_rows(profiles.identity_vertices_job(spark, sf_mid),
                     duck(profiles.IDENTITY_VERTICES_SQL, sf_mid))
    assert_same_rows(profiles.identity_edges_job(spark, sf_mid),
                     duck(profiles.IDENTITY_EDGES_SQL, sf_mid))


def test_device_components_on_log(spark, sf_mid, tmp_out):
    edges = duck(profiles.IDENTITY_EDGES_SQL, sf_mid)
    expected = union_find(list(zip(edges.src, edges.dst)))
    got = {r.id: r.component for r in profiles.device_id_components(spark, sf_mid, tmp_out).collect()}
    assert got == expected
    members = profiles.component_members_job(spark, sf_mid, f"{tmp_out}/m").collect()
    assert sum(r.size for r in members) == len(expected)
    for r in members:
        assert list(r.members) == sorted(r.members, key=lambda s: s.encode())
        assert r.component == r.members[0]


def test_identity_hand_rows(spark):
    from adlens.functions.ids import all_user_ids, primary_user_id
    rows = [("r1", "a", "b", "", "", ""), ("r2", "", "b", "c", "", ""), ("r3", "", "", "c", "", ""),
            ("r4", "", "", "", "", "a"), ("r5", "", "", "", "", ""), ("r6", "Aa", "", "", "", ""),
            ("r7", "BB", "", "", "", "")]
    df = spark.createDataFrame(rows, "sessionid string, imei string, mac string, idfa string, "
                               "openudid string, androidid string")
    got = {r.sessionid: (r.u, list(r.ids)) for r in
           df.select("sessionid", primary_user_id().alias("u"), all_user_ids().alias("ids")).collect()}
    assert got["r1"] == ("IM:a", ["IM:a", "MC:b"])
    assert got["r5"] == ("未知", [])
    from adlens.operators.identity import device_components
    comps = {r.id: r.component for r in device_components(df).collect()}
    assert comps == {"IM:a": "ID:c", "MC:b": "ID:c", "ID:c": "ID:c", "AD:a": "AD:a",
                     "IM:Aa": "IM:Aa", "IM:BB": "IM:BB"}


def test_profiles_and_weights(spark, sf_small, tmp_out):
    check = profiles.profile_weight_check(spark, sf_small, tmp_out).first()
    assert check.tag_occurrences == check.user_weight == check.unified_weight
    users = spark.read.parquet(f"{tmp_out}/user_profiles")
    unified = spark.read.parquet(f"{tmp_out}/unified_profiles")
    comps = spark.read.parquet(f"{tmp_out}/components")
    assert check.users == users.select("user_id").distinct().count()
    assert check.components <= comps.count()
    assert users.where(F.col("weight") <= 0).count() == 0
    missing = comps.join(unified.select(F.col("component"), F.col("tag").alias("id")),
                         ["component", "id"], "left_anti")
    assert missing.count() == 0
    assert users.groupBy("user_id", "tag").count().where(F.col("count") > 1).count() == 0


def test_store_merge_and_rerun(spark, sf_small, tmp_out):
    first = profiles.profile_store_merge(spark, sf_small, f"{tmp_out}/a")
    snapshot = spark.read.parquet(f"{sf_small}/profile_snapshot.parquet")
    users = spark.read.parquet(f"{tmp_out}/a/user_profiles")
    day = F.lit(profiles.PROFILE_DAY).cast("date")
    other_days = snapshot.where(F.col("day") != day).dropDuplicates(["user_id", "day"])
    assert first.where(F.col("day") != day).count() == other_days.count()
    assert first.groupBy("user_id", "day").count().where(F.col("count") > 1).count() == 0
    today = first.where(F.col("day") == day)
    written = today.join(users.select("user_id").distinct(), "user_id", "left_semi")
    assert written.count() == users.select("user_id").distinct().count()
    before = sorted(map(str, today.collect()))
    from adlens.sources.profile_store import merge_day
    again = merge_day(spark, f"{tmp_out}/a/profile_store", users, "user_id",
                      profiles.PROFILE_DAY, f"{tmp_out}/a/staging")
    assert sorted(map(str, again.collect())) == before


def test_text_forms(spark):
    from adlens.operators.profiles import profile_pairs_text, profile_tab_text
    rows = [("IM:1", "CN100001", 3), ("IM:1", "APP未知", 2), ("IM:2", "ZP", 1)]
    df = spark.createDataFrame(rows, "user_id string, tag string, weight long")
    pairs = {r.user_id: r.profile for r in profile_pairs_text(df).collect()}
    assert pairs == {"IM:1": "(APP未知,2),(CN100001,3)", "IM:2": "(ZP,1)"}
    tab = {r.user_id: r.line for r in profile_tab_text(df).collect()}
    assert tab["IM:1"] == "IM:1\tAPP未知:2 CN100001:3"


def test_components_match_sql(spark, sf_mid, tmp_out):
    assert_same_rows(profiles.device_id_components(spark, sf_mid, f"{tmp_out}/a"),
                     duck(profiles.DEVICE_ID_COMPONENTS_SQL, sf_mid))
    assert_same_rows(profiles.attach_component(spark, sf_mid, f"{tmp_out}/b"),
                     duck(profiles.ATTACH_COMPONENT_SQL, sf_mid))
    assert_same_rows(profiles.component_members_job(spark, sf_mid, f"{tmp_out}/c"),
                     duck(profiles.COMPONENT_MEMBERS_SQL, sf_mid))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_profiles_match_sql(spark, scale, tmp_out):
    sf_small = os.path.join(data_root(), scale)
    assert_same_rows(profiles.build_user_profiles(spark, sf_small, f"{tmp_out}/u"),
                     duck(profiles.USER_PROFILES_SQL, sf_small))
    assert_same_rows(profiles.profile_text_pairs(spark, sf_small, f"{tmp_out}/p"),
                     duck(profiles.PROFILE_TEXT_PAIRS_SQL, sf_small))
    assert_same_rows(profiles.profile_text_tab(spark, sf_small, f"{tmp_out}/t"),
                     duck(profiles.PROFILE_TEXT_TAB_SQL, sf_small))
    assert_same_rows(profiles.build_unified_profiles(spark, sf_small, f"{tmp_out}/c"),
                     duck(profiles.UNIFIED_PROFILES_SQL, sf_small))


def test_store_and_check_match_sql(spark, sf_small, tmp_out):
    assert_same_rows(profiles.profile_store_merge(spark, sf_small, f"{tmp_out}/s"),
                     duck(profiles.PROFILE_STORE_MERGE_SQL, sf_small))
    assert_same_rows(profiles.profile_weight_check(spark, sf_small, f"{tmp_out}/w"),
                     duck(profiles.PROFILE_WEIGHT_CHECK_SQL, sf_small))


def test_components_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    node = st.sampled_from([f"{p}:{i}" for p in ("AD", "ID", "IM", "MC", "OP") for i in range(6)])

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(node, node), min_size=1, max_size=25))
    def check(pairs):
        assert _components(spark, pairs) == union_find(pairs)

    check()


def test_store_rerun_after_lost_partition(spark, tmp_out):
    from adlens.sources.profile_store import merge_day, read_store, seed_store
    day = "2026-11-07"
    old = spark.createDataFrame(
        [("u1", day, [("A", 1)]), ("u2", day, [("B", 2)]), ("u1", "2026-11-06", [("C", 3)])],
        "user_id string, day string, tags array<struct<tag:string,weight:bigint>>"
    ).withColumn("day", F.col("day").cast("date"))
    store = f"{tmp_out}/store"
    seed_store(spark, old, store, "user_id")
    fresh = spark.createDataFrame([("u1", "Z", 5)], "user_id string, tag string, weight long")
    first = sorted(map(str, merge_day(spark, store, fresh, "user_id", day,
                                      f"{tmp_out}/staging", run_id="one").collect()))
    # Simulate a stop that lost the day partition in the middle of the swap.
    (spark.createDataFrame([], "user_id string, tags array<struct<tag:string,weight:bigint>>")
     .withColumn("day", F.lit(day).cast("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store))
    spark.createDataFrame([("x", [("Q", 1)])],
                          "user_id string, tags array<struct<tag:string,weight:bigint>>").withColumn(
        "day", F.lit(day).cast("date")).write.mode("append").partitionBy("day").parquet(store)
    again = merge_day(spark, store, fresh, "user_id", day, f"{tmp_out}/staging", run_id="one")
    assert sorted(map(str, again.collect())) == first
    assert sorted(r.user_id for r in read_store(spark, store, "user_id").collect()) == [
        "u1", "u1", "u2"]


def test_store_keeps_every_merge_of_one_folder(spark, tmp_out):
    from adlens.sources.profile_store import merge_day

    def merge(user, weight, day):
        rows = spark.createDataFrame([(user, "A", weight)], "user_id string, tag string, weight long")
        return merge_day(spark, f"{tmp_out}/store", rows, "user_id", day, f"{tmp_out}/staging")

    merge("u1", 1, "2026-11-07")
    merge("u2", 2, "2026-11-08")
    merge("u3", 3, "2026-11-07")
    got = merge("u1", 4, "2026-11-07").collect()
    assert sorted((r.user_id, str(r.day), r.tags[0].weight) for r in got) == [
        ("u1", "2026-11-07", 4), ("u2", "2026-11-08", 2), ("u3", "2026-11-07", 3)]


def test_history_by_hand(spark):
    from adlens.operators.profiles import decayed_profiles
    rows = [("u", "2026-11-01", [("A", 10), ("A", 10), (None, 5)]), ("u", "2026-11-03", [("A", 1)]),
            ("v", "2026-11-02", [("B", 10), ("C", None)]), ("w", "2026-11-03", None)]
    store = spark.createDataFrame(
        rows, "user_id string, day string, tags array<struct<tag:string,weight:bigint>>"
    ).withColumn("day", F.col("day").cast("date"))
    got = {(r.user_id, r.tag): round(r.weight, 9)
           for r in decayed_profiles(store, "user_id", 0.9).collect()}
    assert got == {("u", "A"): 17.2, ("v", "B"): 9.0}


def test_history_matches_sql(spark, sf_mid):
    assert_same_rows(profiles.profile_store_history(spark, sf_mid),
                     duck(profiles.PROFILE_STORE_HISTORY_SQL, sf_mid))


def test_hub_edges_are_split(spark, tmp_out):
    from adlens.operators.components import connected_components
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        edges = spark.range(1, 200_000).select(F.lit(0).cast("long").alias("src"),
                                               F.col("id").alias("dst"))
        both = edges.select(F.col("src").alias("u"), "dst").union(edges.select("dst", "src"))
        smallest = both.groupBy("u").agg(F.min("dst").alias("m")).checkpoint()
        joined = both.join(smallest, "u").groupBy("dst").count()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        assert connected_components(edges).where("component <> 0").count() == 0
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_rows_of_a_user_are_written_side_by_side(spark, sf_small, tmp_out):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        profiles.build_unified_profiles(spark, sf_small, tmp_out)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for table, key in (("user_profiles", "user_id"), ("unified_profiles", "component")):
        written = spark.read.parquet(f"{tmp_out}/{table}")
        files = written.groupBy(key).agg(F.count_distinct("_metadata.file_path").alias("files"))
        assert written.select("_metadata.file_path").distinct().count() > 1
        assert files.where("files > 1").isEmpty()


def test_frequent_keys_are_summed_like_others(spark):
    from adlens.operators.profiles import frequent_keys, sum_gathered, unify_profiles
    users = spark.createDataFrame(
        [("a", "T", 1), ("b", "T", 2), ("c", "T", 4), ("c", "U", 8), ("c", "T", 16)],
        "user_id string, tag string, weight long")
    frequent = frequent_keys(users, "user_id", 2)
    assert [r[0] for r in frequent.collect()] == ["c"]
    assert sorted(map(tuple, sum_gathered(users, "user_id", frequent).collect())) == [
        ("a", "T", 1), ("b", "T", 2), ("c", "T", 20), ("c", "U", 8)]
    components = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")],
                                       "id string, component string")
    want = [("a", "T", 3), ("a", "a", 0), ("a", "b", 0), ("c", "T", 20), ("c", "U", 8), ("c", "c", 0)]
    for limit in (0, 1, 9):
        assert sorted(map(tuple, unify_profiles(users, components, limit).collect())) == want


def test_finished_components_leave_the_rounds(spark):
    from adlens.operators.components import take_leaves
    stars = [(f"s{i}z{j}", f"s{i}") for i in range(50) for j in range(3)]
    chain = [("c3", "c2"), ("c2", "c1"), ("c4", "c3")]
    leaves, rest = take_leaves(spark.createDataFrame(stars + chain, "hi string, lo string"))
    assert sorted(map(tuple, rest.collect())) == [("c2", "c1"), ("c3", "c2")]
    assert sorted(map(tuple, leaves.collect())) == sorted([*stars, ("c4", "c3")])


def test_components_are_known_where_users_are_summed(spark, sf_small, tmp_out):
    profiles.build_unified_profiles(spark, sf_small, tmp_out)
    users = spark.read.parquet(f"{tmp_out}/user_profiles")
    labels = spark.read.parquet(f"{tmp_out}/components").withColumnRenamed("id", "user_id")
    assert_same_rows(users.select("user_id", "component").distinct(),
                     labels.join(users, "user_id", "left_semi").select(
                         "user_id", "component").toPandas())


def test_labels_reach_frequent_keys_too(spark):
    from adlens.operators.profiles import frequent_keys, sum_gathered
    users = spark.createDataFrame([("a", "T", 1), ("c", "T", 4), ("c", "T", 16), ("b", "U", 2)],
                                  "user_id string, tag string, weight long")
    labels = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")],
                                   "user_id string, component string")
    for limit in (0, 1, 9):
        got = sum_gathered(users, "user_id", frequent_keys(users, "user_id", limit), labels=labels)
        assert sorted(map(tuple, got.select("user_id", "component", "tag", "weight").collect())) == [
            ("a", "a", "T", 1), ("b", "a", "U", 2), ("c", "c", "T", 20)]


def test_rows_stay_where_they_are_while_frequent_keys_are_told_apart(spark, tmp_out):
    from adlens.operators.profiles import frequent_keys, sum_gathered
    spark.range(1000).selectExpr("concat('u', id % 300) AS user_id", "'T' AS tag",
                                 "1L AS weight").write.parquet(f"{tmp_out}/rows")
    rows = spark.read.parquet(f"{tmp_out}/rows")
    frequent = frequent_keys(rows, "user_id", 3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as if both sides were large
    try:
        got = sum_gathered(rows, "user_id", frequent)
        assert got.count() == 300 and got.agg({"weight": "sum"}).first()[0] == 1000
        plan = got._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
