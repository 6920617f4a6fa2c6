from pyspark.sql import functions as F

from adlens.operators.propensity import fit_and_score, labelled_impressions
from adlens.plans.propensity import click_propensity_model


def test_labels_follow_clicks(spark):
    cols = ("sessionid string, imei string, mac string, idfa string, openudid string, "
            "androidid string, iseffective int, requestmode int, adorderid int, appid string, "
            "requestdate string")
    rows = [("i1", "u1", "", "", "", "", 1, 2, 7, "a", "2026-11-01 10:00:00"),
            ("c1", "u1", "", "", "", "", 1, 3, 7, "a", "2026-11-01 10:05:00"),
            ("i2", "u1", "", "", "", "", 1, 2, 7, "a", "2026-11-01 11:00:00"),
            ("i3", "u1", "", "", "", "", 1, 2, 8, "a", "2026-11-01 09:00:00"),
            ("i4", "u2", "", "", "", "", 1, 2, 7, "a", "2026-11-01 09:00:00"),
            ("i5", "", "", "", "", "", 1, 2, 7, "a", "2026-11-01 09:00:00"),
            ("i6", "u1", "", "", "", "", 0, 2, 7, "a", "2026-11-01 09:00:00"),
            ("i7", "u3", "", "", "", "", 1, 2, 7, "a", "2026-11-05 09:00:00"),
            ("i8", "u3", "", "", "", "", 1, 2, 7, "a", "2026/11/01 09:00:00"),
            ("i9", "u3", "", "", "", "", 1, 2, 7, "a", ""),
            ("c2", "u3", "", "", "", "", 1, 3, 7, "a", "2026/11/01 10:00:00")]
    got = {r.sessionid: r.label for r in labelled_impressions(spark.createDataFrame(rows, cols)).collect()}
    assert got == {"i1": 1.0, "i2": 0.0, "i3": 0.0, "i4": 0.0, "i7": 0.0, "i8": 1.0}


def test_model_beats_chance_on_held_out_rows(spark, sf_mid, tmp_out):
    m = click_propensity_model(spark, sf_mid, tmp_out).first()
    assert m.holdout_impressions > 0 and m.train_impressions > m.holdout_impressions
    assert 0.0 <= m.mean_predicted_probability <= 1.0
    if m.holdout_clicks and m.holdout_clicks < m.holdout_impressions:
        assert m.holdout_auc >= 0.5


def test_model_finds_a_planted_signal(spark):
    """Made-up events: the ads of one app are clicked often, those of the others hardly ever."""
    number, user = F.col("id"), F.format_string("u%05d", F.col("id"))
    hot = number % 4 == 0
    chance = F.pmod(F.xxhash64("id"), F.lit(100))
    texts = ["mac", "idfa", "openudid", "androidid", "adspacetypename", "networkmannername",
             "ispname", "provincename", "cityname"]
    shown = spark.range(3_000).select(
        number, F.format_string("i%05d", number).alias("sessionid"), user.alias("imei"),
        *[F.lit("").alias(c) for c in texts], F.when(hot, "hot").otherwise("cold").alias("appid"),
        F.format_string("k%d|x", number % 50).alias("keywords"),
        *[F.lit(1).alias(c) for c in ("iseffective", "adorderid", "adspacetype", "devicetype",
                                      "client")],
        F.lit(2).alias("requestmode"), F.lit("2026-11-01 10:00:00").alias("requestdate"))
    clicks = shown.where(chance < F.when(hot, 80).otherwise(3)).withColumn("requestmode", F.lit(3))
    _, scored, auc = fit_and_score(labelled_impressions(shown.unionByName(clicks)))
    means = dict(scored.groupBy("appid").agg(F.avg("click_probability")).collect())
    assert auc > 0.85 and means["hot"] > 0.6 and means["cold"] < 0.15
