"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the expected number of copies of
each of its documents.  The whole part is taken for certain.  The fractions
are rounded in pairs: words move at random from one document to the other
until one of them is taken whole or not at all, so a source's words stay
what they were while every document keeps its expected share.  A document
much longer than those left is paired with all of them together, so that the
last fraction is one of a short document.  Each group of documents leaves one
fraction per source; those are combined the same way in a reduction tree until
a single document per source is left to chance.  A source thus misses its
target by less than one document, and mostly a short one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import if_small, saved, with_row_ids

# Documents rounded in one task, and fractions combined at each step of the tree.
ROWS_PER_GROUP = 20_000
FAN_IN = 64
# A fraction this close to none or all of a document counts as such.
ROUNDED = 1e-9

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """White-space separated words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, total: float, most_copies: float) -> DataFrame:
    """``sources(source, weight, source_size)`` with each one's ``target``.

    ``total`` is shared by weight.  A target stops at ``most_copies`` times
    the source's size and the excess is shared again among the others.
    """
    cap = F.col("source_size") * most_copies
    level, before = 0.0, -1.0
    while level > before:
        before = level
        full = cap <= F.col("weight") * before
        held, weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                   F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weight:
            break
        level = max(before, (total - held) / weight)
    return sources.withColumn("target", F.least(cap, F.col("weight") * level).cast("double"))


def round_fractions(rows: pd.DataFrame, seed: int | list[int],
                    last: bool) -> pd.DataFrame:
    """Round the ``words`` of each row to 0 or its ``size``, all but one at most.

    The sum of ``words`` is kept, and so is what each row gets on average.
    ``last`` leaves the remaining fraction to chance.
    """
    rows = rows.sort_values(["size", "doc_id", "text_hash", "row_index"],
                            ascending=[False, True, True, True])
    sizes, words = rows["size"].to_numpy(dtype=float), rows["words"].to_numpy(dtype=float).copy()
    rng = np.random.default_rng(seed)
    open_row, at = -1, 0
    while at < len(rows):
        if not 0 < words[at] < sizes[at]:
            at += 1
        elif open_row < 0:
            open_row, at = at, at + 1
        else:
            # The partner is the next document, or all that follow if it is much smaller:
            # one by one they could not fill a long document or empty it.
            others = np.array([at])
            if sizes[at] < sizes[open_row] / 2:
                others = at + np.flatnonzero((words[at:] > 0) & (words[at:] < sizes[at:]))
            free = sizes[others] - words[others]
            share = np.minimum(words[others], free)
            share /= share.sum()
            there = min(words[open_row], (free / share).min())  # words that could move to them
            back = min(sizes[open_row] - words[open_row], (words[others] / share).min())
            move = there if rng.random() * (there + back) < back else -back
            words[open_row] -= move
            words[others] += move * share
            for changed in (others, np.array([open_row])):
                part = words[changed] / sizes[changed]
                words[changed] = np.where(part <= ROUNDED, 0.0, np.where(
                    part >= 1 - ROUNDED, sizes[changed], words[changed]))
            if not 0 < words[open_row] < sizes[open_row]:
                open_row = -1
    if last and open_row >= 0:
        taken = rng.random() * sizes[open_row] < words[open_row]
        words[open_row] = sizes[open_row] if taken else 0.0
    return rows.assign(words=words)


def _rounding(seed: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """``round_fractions`` for groups keyed by source, number of groups and group."""
    def rounded(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return round_fractions(group, [seed, int(key[1]), int(key[2])], last=key[1] == 1)
    return rounded


def copies_to_take(docs: DataFrame, targets: DataFrame, seed: int = 5) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source, row_file, row_index)``.

    The last two columns come from ``with_row_ids``.
    ``targets(source, source_size, target)`` has every source once.  Returns
    ``row_file, row_index, doc_id, source, size, source_size, target,
    copies``.  Documents without words take the whole part of their expected
    copies.  Results depend on the documents and the seed only, not on how a
    cluster splits them; of fully repeated rows it is open which one is taken.
    """
    sources = targets.select(F.col("source").alias("_source"), "source_size", "target")
    rows = docs.select(
        "row_file", "row_index", "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_hash"))
    share = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")),
                       F.lit(0.0))
    rows = saved(rows.join(if_small(sources), F.col("source").eqNullSafe(F.col("_source")))
                 .drop("_source").withColumn("whole", F.floor(share + ROUNDED).cast("int"))
                 .withColumn("words", F.greatest(F.lit(0.0), share - F.col("whole"))
                             * F.col("size")), "mix-shares")
    fractional = F.col("words") > ROUNDED * F.col("size")
    parts = [rows.where(~fractional).withColumn("words", F.lit(0.0))]
    # A source of few documents is one group, however many documents there are in all.
    groups = saved(rows.where(fractional).groupBy("source").agg(
        F.ceil(F.count("*") / ROWS_PER_GROUP).cast("long").alias("groups"))
        .withColumnRenamed("source", "_source"), "mix-groups")
    most = groups.agg(F.max("groups")).first()[0] or 0
    left = (rows.where(fractional)
            .join(if_small(groups), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), "groups")))
    while most:
        done = saved(left.groupBy("source", "groups", "group").applyInPandas(
            _rounding(seed), left.schema), "mix-rounded")
        still = (F.col("words") > 0) & (F.col("words") < F.col("size"))
        parts.append(done.where(~still).drop("groups", "group"))
        left = (done.where(still).withColumn("group", F.floor(F.col("group") / FAN_IN))
                .withColumn("groups", F.ceil(F.col("groups") / FAN_IN)))
        most = -(-most // FAN_IN) if most > 1 else 0
    taken = parts[0]
    for part in parts[1:]:
        taken = taken.unionByName(part)
    return taken.select("row_file", "row_index", "doc_id", "source", "size", "source_size",
                        "target", (F.col("whole") + (F.col("words") > 0).cast("int"))
                        .alias("copies"))


def mix(docs: DataFrame, targets: DataFrame, seed: int = 5) -> DataFrame:
    """``docs`` with every row as often as the mix takes it."""
    rows = with_row_ids(docs, packed="document")
    taken = (copies_to_take(rows.select("row_file", "row_index", *[
        f"document.{c}" for c in ("doc_id", "text", "source")]), targets, seed)
        .where(F.col("copies") > 0).select("row_file", "row_index", "copies"))
    return (rows.join(taken, ["row_file", "row_index"])
            .select("document", F.explode(F.sequence(F.lit(1), "copies")))
            .select("document.*"))
