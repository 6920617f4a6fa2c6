"""User profiles: tag weights summed per user, per identity component, per day.

The long form ``(key, tag, weight)`` is what the jobs compute.  All rows of a
key are gathered in one task and written side by side, which keeps shuffles and
files small; those of very frequent keys are combined map-side and spread over
all tasks instead.  The nested form (one row per key with its tags sorted)
is only built when a profile is stored or rendered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Keys with more rows than this are not gathered in one task.
FREQUENT = 100_000


def frequent_keys(rows: DataFrame, key: str, limit: int = FREQUENT) -> DataFrame:
    """``(key)``: the values that more than ``limit`` rows share."""
    return rows.groupBy(key).count().where(F.col("count") > limit).select(key).checkpoint()


def sum_gathered(rows: DataFrame, key: str, frequent: DataFrame,
                 tag_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 labels: DataFrame | None = None) -> DataFrame:
    """``sum_profiles`` of the ``tag_rows`` made of ``rows``, sorted by key within each task.

    Only ``rows`` are shuffled, not the tags made of them, unless their key is
    among the ``frequent`` ones.  ``labels`` ``(key, label)`` add a label to each
    key where its rows already are; ``tag_rows`` must keep it.
    """
    by = [key] if labels is None else [key, *[c for c in labels.columns if c != key]]

    def summed(part: DataFrame, part_labels: DataFrame | None) -> DataFrame:
        labelled = part if part_labels is None else part.join(part_labels, key)
        return sum_profiles(tag_rows(labelled), *by)

    if frequent.isEmpty():
        profiles = summed(rows.repartition(key), labels)
    else:
        # Few keys are frequent, so they and their labels fit into every task, and no row
        # is shuffled to tell whether its key is one of them.
        frequent = F.broadcast(frequent)
        few = None if labels is None else F.broadcast(labels.join(frequent, key, "left_semi"))
        profiles = summed(rows.join(frequent, key, "left_anti").repartition(key),
                          labels).unionByName(
            summed(rows.join(frequent, key, "left_semi"), few))
    return profiles.sortWithinPartitions(key, "tag")


def sum_profiles(tag_rows: DataFrame, *keys: str) -> DataFrame:
    """``(keys..., tag, weight)`` rows to one row per keys and tag with the summed weight."""
    return tag_rows.groupBy(*keys, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def unify_profiles(user_profiles: DataFrame, components: DataFrame,
                   limit: int = FREQUENT) -> DataFrame:
    """Per-user profiles (keyed by first id) summed per component.

    Every member id of a component is added as a tag of weight 0.  Components of
    more than ``limit`` ids are spread over all tasks.  Profiles that already have a
    ``component`` column are not joined with the components again.
    """
    if "component" not in user_profiles.columns:
        labels = components.select(F.col("id").alias("user_id"), "component")
        user_profiles = user_profiles.join(labels, "user_id")
    weighted = user_profiles.select("component", "tag", "weight")
    members = components.select("component", F.col("id").alias("tag"),
                                F.lit(0).cast("long").alias("weight"))
    return sum_gathered(weighted.unionByName(members), "component",
                        frequent_keys(components, "component", limit))


def nested_tags(profiles: DataFrame, key: str) -> DataFrame:
    """One row per key: ``tags`` = its ``(tag, weight)`` structs sorted by tag."""
    return profiles.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("tags"))


def profile_pairs_text(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """``(key, profile)``: ``(tag,weight)`` items sorted by tag, joined with ','."""
    items = F.transform("tags", lambda t: F.concat(F.lit("("), t["tag"], F.lit(","),
                                                   t["weight"].cast("string"), F.lit(")")))
    return nested_tags(profiles, key).select(key, F.array_join(items, ",").alias("profile"))


def profile_tab_text(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """``(key, line)``: key, a tab, then ``tag:weight`` items sorted by tag."""
    items = F.transform("tags", lambda t: F.concat(t["tag"], F.lit(":"),
                                                   t["weight"].cast("string")))
    return nested_tags(profiles, key).select(
        key, F.concat(F.col(key), F.lit("\t"), F.array_join(items, " ")).alias("line"))


def merge_store_day(store_day: DataFrame, day_profiles: DataFrame, keys: Sequence[str],
                    day: str) -> DataFrame:
    """The new rows of one day of a profile store.

    ``store_day`` holds the stored rows of that day (``key..., tags``);
    ``day_profiles`` the long-form profiles computed for it.  Keys written
    today replace their stored rows; the other stored rows stay as they are.
    """
    key = keys[0]
    fresh = nested_tags(day_profiles, key).withColumn("day", F.lit(day).cast("date"))
    kept = (store_day.dropDuplicates([key, "day"])
            .join(fresh.select(key), key, "left_anti"))
    return kept.unionByName(fresh.select(*kept.columns))


def decayed_profiles(store: DataFrame, key: str, decay: float) -> DataFrame:
    """``(key, tag, weight)`` over all days of a profile store ``(key, day, tags)``.

    A weight counts ``decay`` to the power of the days between its day and the
    latest day of the store.  NULL lists, tags and weights add nothing.
    """
    last = store.agg(F.max("day")).first()[0]
    age = F.date_diff(F.lit(last).cast("date"), "day")
    return (store.select(key, age.alias("age"), F.inline("tags"))
            .where(F.col("tag").isNotNull() & F.col("weight").isNotNull()
                   & F.col("age").isNotNull())
            .groupBy(key, "tag")
            .agg(F.sum(F.col("weight") * F.pow(F.lit(decay), "age")).alias("weight")))
