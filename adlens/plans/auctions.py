"""Auction jobs: how likely a bid of each price wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.auctions import auctions, win_chances
from adlens.session import ensure_checkpoint_dir
from adlens.sources.tables import AD_EVENTS, read_table

BID_LANDSCAPE_SQL = """
WITH auctions AS (
  SELECT adplatformproviderid, iswin = 1 AS won,
         CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS price
  FROM ad_events WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1),
prices AS (
  SELECT adplatformproviderid, price, count(*) AS n, count(*) FILTER (WHERE won) AS wins
  FROM auctions WHERE NOT isnan(price) GROUP BY ALL),
risky AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY adplatformproviderid ORDER BY price DESC) AS BIGINT)
              AS at_risk
  FROM prices)
SELECT adplatformproviderid, price, at_risk, wins,
       1 - product(1 - wins / at_risk) OVER (PARTITION BY adplatformproviderid ORDER BY price)
         AS win_chance
FROM risky WHERE wins > 0"""


def bid_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a bid of each price wins, per ad platform, learnt from lost auctions too."""
    ensure_checkpoint_dir(spark)
    return win_chances(auctions(read_table(spark, data_dir, AD_EVENTS)))
