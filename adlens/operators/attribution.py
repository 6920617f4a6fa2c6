"""Crediting clicks to the ad platforms whose impressions led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.audience import CLICK, IMPRESSION, effective
from adlens.operators.identity import with_ids
from adlens.streaming.reports import event_second


def credited_clicks(events: DataFrame, people: DataFrame) -> DataFrame:
    """``(advertisersid, adplatformproviderid, credit)``: clicks shared among earlier impressions.

    A click's credit of 1 is split equally among all impressions of the same
    advertiser that the same person saw until then; without any, it goes to
    provider NULL.  ``people(id, component)`` says which device ids belong to
    one person.

    No click is paired with its impressions.  Each click gives every impression
    before it ``1 / impressions so far``, so an impression receives the sum of
    that over all later clicks: two running sums over a person's timeline,
    which has at most one row for each second and provider.
    """
    key = ["advertisersid", "component"]
    shown = F.col("requestmode") == IMPRESSION
    timeline = (with_ids(events.where(effective(IMPRESSION) | effective(CLICK)))
                .select("advertisersid", F.col("first_id").alias("id"),
                        event_second().alias("second"), shown.alias("shown"),
                        F.when(shown, F.col("adplatformproviderid")).alias("adplatformproviderid"))
                .where(F.col("second").isNotNull())
                .groupBy("advertisersid", "id", "second", "adplatformproviderid")
                .agg(F.count_if("shown").alias("impressions"),
                     F.count_if(~F.col("shown")).alias("clicks"))
                .join(people, "id")
                .groupBy(*key, "second", "adplatformproviderid")
                .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    until_now = Window.partitionBy(*key).orderBy("second")
    from_now = Window.partitionBy(*key).orderBy(F.desc("second"))
    seen = F.col("seen")
    return (timeline.withColumn("seen", F.sum("impressions").over(until_now))
            .withColumn("share", F.when(seen > 0, F.col("clicks") / seen).otherwise(0.0))
            .withColumn("received", F.col("impressions") * F.sum("share").over(from_now)
                        + F.when(seen == 0, F.col("clicks")).otherwise(0))
            .groupBy("advertisersid", "adplatformproviderid")
            .agg(F.sum("received").alias("credit")).where(F.col("credit") > 0))
