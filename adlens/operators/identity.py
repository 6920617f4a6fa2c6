"""The identity graph of device ids seen together in an event.

An identified event lists its present device ids in priority order; the
first is the event's first id (its primary user id).  Every id is a vertex;
each event links its first id to each of its ids (a star with a
self-loop), so ids that share an event, directly or through a chain of
events, end up in one component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, is_identified
from adlens.operators.components import connected_components


def identified_events(events: DataFrame) -> DataFrame:
    """Events carrying at least one device id."""
    return events.where(is_identified())


def with_ids(events: DataFrame) -> DataFrame:
    """Identified events with ``ids`` (prefixed, priority order) and ``first_id``."""
    ids = all_user_ids()
    return (identified_events(events)
            .withColumn("ids", ids)
            .withColumn("first_id", F.col("ids").getItem(0)))


def identity_vertices(events: DataFrame) -> DataFrame:
    """``(id, first_events)``: each distinct id and how many events it heads."""
    return (with_ids(events).select(F.posexplode("ids").alias("pos", "id"))
            .groupBy("id").agg(F.count_if(F.col("pos") == 0).alias("first_events")))


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: an event's first id to each of its ids."""
    return (with_ids(events).select(F.col("first_id").alias("src"),
                                    F.explode("ids").alias("dst"))
            .distinct())


def device_components(events: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of the identified events."""
    edges = identity_edges(events)
    return connected_components(edges)


def attach_components(events_with_ids: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``: the component of each event's first id."""
    labels = components.select(F.col("id").alias("first_id"), "component")
    return events_with_ids.join(labels, "first_id", "inner")


def component_members(components: DataFrame) -> DataFrame:
    """``(component, members, size)``: the sorted distinct member ids per component."""
    return components.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("members"),
        F.count(F.lit(1)).alias("size"))
