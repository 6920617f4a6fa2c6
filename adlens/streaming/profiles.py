"""Streaming user profiles and identity-merged profiles.

Events are tagged like in the batch jobs (stream-static joins with the app
dictionary, stop list and business-area table).  Every micro-batch adds its
changes to two tables, which are merged from time to time:

* ``users``: the summed weight of every (user, tag);
* ``labels``: the component of every device id.

A batch's links join whole components, so connected components run over the
labels of the ids that the batch mentions, not over their members.  Rows of
``labels`` change only for ids that are new or whose component was absorbed.
The unified profiles are the sum of ``users`` by ``labels``; no row can stay
under an old label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.components import connected_components
from adlens.operators.identity import identity_edges, with_ids
from adlens.operators.profiles import sum_profiles, unify_profiles
from adlens.operators.tags import enrich_for_tags, event_tag_rows
from adlens.sources.parts import MERGE_EVERY, PARTS, StreamedTable
from adlens.streaming.source import run_until_caught_up

PROFILE_SCHEMA = "user_id string, tag string, weight bigint"
LABEL_SCHEMA = "id string, component string"


@dataclass(frozen=True)
class ProfileSideInputs:
    """The fixed side inputs of tagging: dictionary, stop list, business areas."""

    dictionary: DataFrame
    stopwords: DataFrame
    areas: DataFrame

    def tag_rows(self, events: DataFrame) -> DataFrame:
        """``(user_id, tag, weight)`` of the identified events of a batch."""
        enriched = enrich_for_tags(with_ids(events), self.dictionary, self.areas)
        return event_tag_rows(enriched, self.stopwords, keep=("first_id",)).withColumnRenamed(
            "first_id", "user_id")


def user_table(root: str, parts: int = PARTS, merge_every: int = MERGE_EVERY) -> StreamedTable:
    """The summed weight of every ``(user_id, tag)``."""
    return StreamedTable(f"{root}/users", "user_id", PROFILE_SCHEMA,
                         lambda rows: sum_profiles(rows, "user_id"), parts, merge_every)


def label_table(root: str, parts: int = PARTS, merge_every: int = MERGE_EVERY) -> StreamedTable:
    """The component of every device id: the one that the last batch gave it."""
    return StreamedTable(f"{root}/labels", "id", LABEL_SCHEMA, lambda rows: rows.groupBy("id").agg(
        F.max_by("component", "batch").alias("component")), parts, merge_every)


def changed_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` of ids that ``edges(src, dst)`` add or move to another component."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    known = (ids.join(labels, "id", "left")
             .select("id", F.coalesce("component", "id").alias("label"),
                     F.col("component").isNull().alias("new"))).checkpoint()

    def label_of(end: str) -> DataFrame:
        return known.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label"))

    links = (edges.join(label_of("src"), "src").join(label_of("dst"), "dst")
             .select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")).distinct())
    merged = connected_components(links).select(
        F.col("id").alias("label"), F.col("component").alias("now")).checkpoint()
    added = known.where("new").join(merged, "label").select("id", F.col("now").alias("component"))
    absorbed = merged.where(F.col("label") != F.col("now"))
    moved = (labels.join(absorbed, labels["component"] == absorbed["label"])
             .select("id", F.col("now").alias("component")))
    return added.unionByName(moved)


def current_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """``(user_id, tag, weight)`` as of the last batch."""
    return user_table(root).read(spark)


def current_unified_profiles(spark: SparkSession, root: str) -> DataFrame:
    """``(component, tag, weight)`` as of the last batch."""
    return unify_profiles(current_user_profiles(spark, root),
                          label_table(root).read(spark))


def start_profiles(events: DataFrame, side: ProfileSideInputs, root: str, checkpoint: str,
                   unified: bool, available_now: bool = True, parts: int = PARTS,
                   merge_every: int = MERGE_EVERY):
    """Keep the user profiles under ``root`` up to date, with component labels if ``unified``.

    The tables have ``parts`` parts, into which the changes of ``merge_every``
    batches are merged at a time; larger tables need more of both.
    """
    users, labels = (table(root, parts, merge_every) for table in (user_table, label_table))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        users.add(sum_profiles(side.tag_rows(batch), "user_id"), batch_id)
        if unified:
            # A repeated batch must not see the labels that it wrote itself.
            known = labels.read(batch.sparkSession, before=batch_id)
            labels.add(changed_labels(known, identity_edges(batch).checkpoint()), batch_id)

    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    return run_until_caught_up(writer, available_now)
