"""Audiences: how often an advertiser reached people, and users who resemble its clickers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.identity import with_ids

IMPRESSION, CLICK = 2, 3


def effective(request_mode: int) -> Column:
    """Whether an event is an effective one of this request mode."""
    return (F.col("iseffective") == 1) & (F.col("requestmode") == request_mode)


def reach_by_frequency(events: DataFrame, people: DataFrame) -> DataFrame:
    """``(advertisersid, frequency, people)``: people who saw that many impressions.

    ``people(id, component)`` says which device ids belong to one person.
    Impressions are counted per device id before ids become people, so a very
    frequent id is one row per advertiser in the join.
    """
    seen = (with_ids(events.where(effective(IMPRESSION)))
            .groupBy("advertisersid", F.col("first_id").alias("id"))
            .agg(F.count("*").alias("n")))
    return (seen.join(people, "id").groupBy("advertisersid", "component")
            .agg(F.sum("n").alias("frequency"))
            .groupBy("advertisersid", "frequency").agg(F.count("*").alias("people")))


def clicking_users(events: DataFrame, advertiser: int) -> DataFrame:
    """``user_id`` of everyone who clicked an ad of ``advertiser``, by primary id."""
    return (with_ids(events.where(effective(CLICK) & (F.col("advertisersid") == advertiser)))
            .select(F.col("first_id").alias("user_id")).distinct())


def with_seed_mark(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(user_id, length, seed)``: length of each user's tag vector, and whether in ``seeds``."""
    lengths = profiles.groupBy("user_id").agg(
        F.sqrt(F.sum(F.col("weight").cast("double") * F.col("weight"))).alias("length"))
    return (lengths.join(seeds.withColumn("seed", F.lit(True)), "user_id", "left")
            .withColumn("seed", F.coalesce("seed", F.lit(False))))


def seed_vector(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """``(tag, pull)``: the seed users' profiles, each scaled to length 1, added up."""
    return (profiles.join(users.where("seed"), "user_id").groupBy("tag")
            .agg(F.sum(F.col("weight") / F.col("length")).alias("pull")))


def similarity_to_seeds(profiles: DataFrame, users: DataFrame, vector: DataFrame) -> DataFrame:
    """``(user_id, similarity)``: cosine to the seed ``vector`` for every user outside the seeds.

    Users who share no tag with it get 0.0, as everyone does without seeds.
    """
    squares = vector.agg(F.sum(F.col("pull") * F.col("pull"))).first()[0] or 0.0
    shared = (profiles.join(vector, "tag").groupBy("user_id")
              .agg(F.sum(F.col("weight") * F.col("pull")).alias("shared")))
    cosine = F.try_divide("shared", F.col("length") * F.lit(math.sqrt(squares)))
    return (users.where(~F.col("seed")).join(shared, "user_id", "left")
            .select("user_id", F.least(F.coalesce(cosine, F.lit(0.0)), F.lit(1.0))
                    .alias("similarity")))


def advertiser_clickers(events: DataFrame) -> DataFrame:
    """Distinct ``(advertisersid, user_id)`` of clicks, by primary id."""
    return (with_ids(events.where(effective(CLICK)))
            .select("advertisersid", F.col("first_id").alias("user_id")).distinct())


def tag_affinity(profiles: DataFrame, clickers: DataFrame) -> DataFrame:
    """How much commoner each tag is among an advertiser's clickers than among all users.

    ``profiles`` has one row for each user and tag.  Returns ``(advertisersid,
    tag, clickers, clicker_share, affinity)`` for the tags of the clickers.
    """
    users = profiles.select("user_id").distinct().count()
    everyone = profiles.groupBy(F.col("tag").alias("t")).agg(F.count("*").alias("holders"))
    audience = clickers.groupBy(F.col("advertisersid").alias("a")).agg(F.count("*").alias("all"))
    tagged = (profiles.join(clickers, "user_id").groupBy("advertisersid", "tag")
              .agg(F.count("*").alias("clickers")))
    share = F.col("clickers") / F.col("all")
    return (tagged.join(audience, F.col("advertisersid").eqNullSafe(F.col("a")))
            .join(everyone, F.col("tag").eqNullSafe(F.col("t")))
            .select("advertisersid", "tag", "clickers", share.alias("clicker_share"),
                    (share * users / F.col("holders")).alias("affinity")))
