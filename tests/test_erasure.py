import pytest

from adlens.operators.erasure import log_without, merged_profiles_without
from adlens.plans.erasure import erase_people
from adlens.sources.layout import log_schema

STORE = "user_id string, day date, tags array<struct<tag:string,weight:bigint>>"


@pytest.fixture
def tables(spark, tmp_path):
    """Made up for the test: u1 asked; the ids a, b, c are linked, d and e belong to others."""
    schema = log_schema()
    events = [{"userid": "u1", "imei": "a", "mac": "b"}, {"userid": "x", "imei": "c", "mac": "b"},
              {"userid": "x", "imei": "c", "mac": "b"}, {"userid": "y", "imei": "d"},
              {"userid": "u1"}, {"userid": "z"}, {"userid": "u10", "imei": "e"}]
    rows = [tuple(e.get(f.name, "" if f.dataType.typeName() == "string" else None) for f in schema)
            for e in events]
    folder = str(tmp_path / "in")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/ad_events.parquet")
    stored = (spark.createDataFrame([("IM:c", [("A", 1)]), ("IM:d", [("A", 2)])],
                                    "user_id string, tags array<struct<tag:string,weight:bigint>>")
              .selectExpr("user_id", "date'2026-11-07' AS day", "tags"))
    stored.write.parquet(f"{folder}/profile_snapshot.parquet")
    stored.unionByName(stored).write.parquet(f"{folder}/profile_days.parquet")
    (spark.createDataFrame([("IM:a", "IM:a", 0), ("IM:a", "MC:b", 0), ("IM:a", "A", 1),
                            ("IM:d", "IM:d", 0), ("IM:d", "A", 2)],
                           "component string, tag string, weight long")
     .selectExpr("*", "date'2026-11-07' AS day")
     .write.partitionBy("day").parquet(f"{folder}/component_store"))
    return folder


def test_people_are_erased_under_all_their_ids(spark, tables, tmp_path):
    asked = spark.createDataFrame([("u1",), ("u1",), ("nobody",)], "userid string")
    out = str(tmp_path / "out")
    for _ in range(2):  # a repeated run writes the same tables
        got = erase_people(spark, tables, asked, f"{tables}/component_store", out)
        assert sorted(map(tuple, got.collect())) == [
            ("IM:a", 1, 0, 0), ("IM:c", 2, 1, 2), ("MC:b", 3, 0, 0)]
        log = spark.read.parquet(f"{out}/ad_events.parquet")
        assert log.columns == log_schema().names
        assert sorted(r.userid for r in log.collect()) == ["u10", "y", "z"]
        for store, rows in (("profile_snapshot", 1), ("profile_days", 2)):
            kept = spark.read.parquet(f"{out}/{store}.parquet").collect()
            assert [r.user_id for r in kept] == ["IM:d"] * rows
        merged = spark.read.parquet(f"{out}/component_store")
        assert sorted((r.component, r.tag) for r in merged.collect()) == [
            ("IM:d", "A"), ("IM:d", "IM:d")]
    again = erase_people(spark, out, asked, f"{out}/component_store", str(tmp_path / "again"))
    assert again.count() == 0


def test_rows_of_a_frequent_key_are_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    ids = spark.range(0, 40000, 1, 8)
    # Made up for the test: nearly all events lack a userid, nearly all rows have one component.
    events = ids.selectExpr("if(id % 10 = 0, string(id), '') AS userid", "sha2(string(id), 256) AS imei",
                            "'' AS mac", "'' AS idfa", "'' AS openudid", "'' AS androidid")
    unified = ids.selectExpr("if(id % 10 = 0, string(id), 'big') AS component",
                             "sha2(string(id), 256) AS tag", "if(id % 10 = 0, 0L, 1L) AS weight")
    asked = ids.where("id % 100 = 0").selectExpr("string(id) AS userid")
    erased = ids.where("id % 100 = 0").selectExpr("sha2(string(id), 256) AS user_id").checkpoint()
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for kept in (log_without(events, erased, asked), merged_profiles_without(unified, erased)):
            assert len(kept.collect()) == 39600
            assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
