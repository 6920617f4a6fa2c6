"""Finding and removing everything held on people who asked for deletion.

Lists of keys are written down before they are joined: both sides of a join are
then plain shuffles, and adaptive execution can split the rows of a frequent
key (an empty ``userid``, a component of very many ids) over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids
from adlens.operators.identity import with_ids


def ids_of_people(events: DataFrame, people: DataFrame, asked: DataFrame) -> DataFrame:
    """``(user_id)``: all device ids of everyone with an event that carries an asked ``userid``.

    ``people(id, component)`` says which device ids belong to one person.
    """
    found = (with_ids(events.join(asked, "userid", "left_semi"))
             .select(F.col("first_id").alias("id")).distinct()
             .join(people, "id").select("component").distinct().checkpoint())
    return people.join(found, "component", "left_semi").select(F.col("id").alias("user_id"))


def log_without(events: DataFrame, erased: DataFrame, asked: DataFrame) -> DataFrame:
    """The events that neither list an erased device id nor carry an asked ``userid``.

    All ids of an event belong to one person, so its first one decides.
    """
    asked = asked.select("userid").distinct().checkpoint()
    kept = (events.withColumn("user_id", F.get(all_user_ids(), F.lit(0)))
            .join(erased, "user_id", "left_anti").join(asked, "userid", "left_anti"))
    return kept.select(*events.columns)


def merged_profiles_without(unified: DataFrame, erased: DataFrame) -> DataFrame:
    """Rows ``(component, tag, weight, ...)`` of merged profiles without an erased member.

    A merged profile lists its member ids as tags of weight 0.
    """
    members = unified.where(F.col("weight") == 0).select("component", F.col("tag").alias("user_id"))
    gone = members.join(erased, "user_id", "left_semi").select("component").distinct().checkpoint()
    return unified.join(gone, "component", "left_anti").select(*unified.columns)


def held_rows(events: DataFrame, stores: dict[str, DataFrame], erased: DataFrame) -> DataFrame:
    """Per erased id: ``log_rows`` that list it, and the rows of each named profile store."""
    tables = {"log_rows": with_ids(events).select(F.explode("ids").alias("user_id")), **stores}
    counts = erased
    for name, rows in tables.items():
        held = rows.groupBy("user_id").agg(F.count("*").alias(name))
        counts = counts.join(held, "user_id", "left")
    return counts.select("user_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in tables])
