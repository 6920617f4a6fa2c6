"""What a bid must offer to win: the distribution of winning prices.

Of a lost auction only a lower bound of its price is known.  The product-limit
estimator (Kaplan and Meier, 1958) learns from such rows too: a price stays
"at risk" until the bid that lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROVIDER = "adplatformproviderid"


def auctions(events: DataFrame) -> DataFrame:
    """``(adplatformproviderid, price, won)``: the price an auction took, or the bid that lost."""
    bid = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1)
    won = F.coalesce(F.col("iswin") == 1, F.lit(False))
    price = F.when(won, F.col("winprice")).otherwise(F.col("bidprice"))
    return (events.where(bid).select(PROVIDER, price.alias("price"), won.alias("won"))
            .where(~F.isnan("price")))


def _running_sum(prices: DataFrame, value: str, order: Column, part_order: Column, name: str
                 ) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a provider's prices up to this one in ``order``.

    Prices are summed within their part, and the few sums of whole parts are
    carried over, so that no task holds all prices of a large provider.
    """
    earlier = (Window.partitionBy(PROVIDER).orderBy(part_order)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (prices.groupBy(PROVIDER, "part").agg(F.sum(value).alias("whole"))
               .select(F.col(PROVIDER).alias("p"), F.col("part").alias("q"),
                       F.coalesce(F.sum("whole").over(earlier), F.lit(0)).alias("carried")))
    within = Window.partitionBy(PROVIDER, "part").orderBy(order)
    return (prices.withColumn(name, F.sum(value).over(within))
            .join(carried, F.col(PROVIDER).eqNullSafe(F.col("p")) & (F.col("part") == F.col("q")))
            .withColumn(name, F.col(name) + F.col("carried")).drop("p", "q", "carried"))


def win_chances(found: DataFrame) -> DataFrame:
    """``(adplatformproviderid, price, at_risk, wins, win_chance)`` for every price that won.

    ``found`` comes from ``auctions``.
    """
    prices = (found.groupBy(PROVIDER, "price")
              .agg(F.count("*").alias("auctions"), F.count_if("won").alias("wins"))
              .repartitionByRange(PROVIDER, "price")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    risky = _running_sum(prices, "auctions", F.desc("price"), F.desc("part"), "at_risk")
    # At the highest price nobody may be left, which no later price can change.
    last = F.col("wins") == F.col("at_risk")
    kept = F.when(last, 0.0).otherwise(F.log1p(-F.col("wins") / F.col("at_risk")))
    kept = _running_sum(risky.withColumn("log_kept", kept), "log_kept", F.asc("price"),
                        F.asc("part"), "logs")
    return kept.where(F.col("wins") > 0).select(
        PROVIDER, "price", "at_risk", "wins",
        F.when(last, 1.0).otherwise(-F.expm1("logs")).alias("win_chance"))
