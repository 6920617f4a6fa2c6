import math

from pyspark.sql import functions as F

from adlens.plans import approx, tags
from tests.oracle import duck


def test_distinct_users_by_region_within_bound(spark, sf_mid):
    exact = duck(approx.EXACT_USERS_BY_REGION_SQL, sf_mid)
    got = {(r.provincename, r.cityname): r.users_estimate
           for r in approx.approx_distinct_users_by_region(spark, sf_mid).collect()}
    assert len(got) == len(exact)
    for r in exact.itertuples():
        assert abs(got[(r.provincename, r.cityname)] - r.users_estimate) <= 0.05 * r.users_estimate


def test_distinct_users_by_app_within_bound(spark, sf_mid):
    from adlens.functions.ids import is_identified, primary_user_id
    from adlens.operators.lookups import backfill_app_name
    from adlens.plans.reports import published_lookup
    events = spark.read.parquet(f"{sf_mid}/ad_events.parquet").where(is_identified())
    exact = (backfill_app_name(events.withColumn("user_id", primary_user_id()),
                               published_lookup(spark, sf_mid))
             .groupBy("app_name").agg(F.count_distinct("user_id").alias("n")).collect())
    got = {r.appname: r.users_estimate for r in approx.approx_distinct_users_by_app(spark, sf_mid).collect()}
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r.app_name] - r.n) <= 0.05 * r.n


def test_quantile_ranks_within_bound(spark, sf_mid):
    events = spark.read.parquet(f"{sf_mid}/ad_events.parquet").where(
        "iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT isnan(winprice)")
    prices = {}
    for r in events.select("adplatformproviderid", "winprice").collect():
        prices.setdefault(r.adplatformproviderid, []).append(r.winprice)
    got = approx.approx_winprice_quantiles(spark, sf_mid).collect()
    assert {r.adplatformproviderid for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.adplatformproviderid])
        n = len(values)
        assert r.won_rows == n and r.p50 <= r.p95
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_keywords(spark, sf_mid):
    tokens = [r.tag[1:] for r in tags.tag_keywords(spark, sf_mid).collect()]
    counts = {}
    for t in tokens:
        counts[t] = counts.get(t, 0) + 1
    total = len(tokens)
    got = approx.approx_top_keywords(spark, sf_mid).collect()
    assert len(got) == min(100, len(counts))
    assert len({r.token for r in got}) == len(got)
    for r in got:
        assert abs(r.count_estimate - counts[r.token]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[:100][-1]
    must = {t for t, c in counts.items() if c > hundredth + 0.002 * total}
    assert must <= {r.token for r in got}


def test_sketch_path_for_large_groups(spark):
    from adlens.operators.approx import approx_distinct
    big = spark.range(60000).select(F.lit("hot").alias("g"), (F.col("id") % 50000).cast("string").alias("u"))
    small = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "x"), (None, "z")], "g string, u string")
    got = {r.g: r.n for r in approx_distinct(big.unionByName(small), ["g"], "u", "n").collect()}
    assert got["a"] == 2.0 and got[None] == 1.0
    assert abs(got["hot"] - 50000) <= 0.05 * 50000
