import pytest
from pyspark.sql import functions as F

from adlens.operators.auctions import win_chances
from adlens.plans import auctions
from tests.oracle import assert_same_rows, duck


def test_landscape_matches_sql(spark, sf_mid):
    assert_same_rows(auctions.bid_landscape(spark, sf_mid), duck(auctions.BID_LANDSCAPE_SQL, sf_mid))


def test_landscape_by_hand(spark):
    # Two of four auctions won at 1 and 3, lost with bids of 1 and 2; provider 5 never won.
    found = spark.createDataFrame(
        [(0, 1.0, True), (0, 1.0, False), (0, 2.0, False), (0, 3.0, True), (5, 1.0, False)],
        "adplatformproviderid int, price double, won boolean")
    got = sorted(map(tuple, win_chances(found).collect()))
    assert got == [(0, 1.0, 4, 1, pytest.approx(0.25)), (0, 3.0, 1, 1, 1.0)]
    assert win_chances(found.where("price > 9")).count() == 0


def test_large_provider_is_summed_in_parts(spark):
    """Prices spread over several tasks give the same sums as one running product."""
    n = 3000
    found = spark.range(n).select(
        F.lit(1).alias("adplatformproviderid"), (F.col("id") % 1000).cast("double").alias("price"),
        (F.col("id") % 7 != 0).alias("won"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.price: r for r in win_chances(found).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    kept = 1.0
    for price in range(1000):
        wins = sum((price + k) % 7 != 0 for k in (0, 1000, 2000))
        at_risk = 3 * (1000 - price)
        kept *= 1 - wins / at_risk
        assert (got[price].at_risk, got[price].wins) == (at_risk, wins)
        assert got[price].win_chance == pytest.approx(1 - kept)
