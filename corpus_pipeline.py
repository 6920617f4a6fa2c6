"""From raw documents to shuffled training shards.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that
the next one works on; ``data_dir`` holds the labels and the benchmark.  All
but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import decontaminate, jobs, mixing, near_duplicates, sharding
from adlens.llm.common import if_small, in_small_batches, saved, with_row_ids
from adlens.sources.tables import read_table

SHARDS = 16


def _without(rows: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` except those whose ids are in ``found``."""
    found = saved(found.select("row_file", "row_index").distinct(), "rejected-rows")
    return (rows.join(if_small(found), ["row_file", "row_index"], "left_anti")
            .select(*[f"`{c}`" for c in columns]))


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half; empty and NULL texts stay."""
    model = jobs.toxicity_model(spark, data_dir)
    wordless = F.length(F.trim(F.coalesce("text", F.lit("")))) == 0
    return in_small_batches(docs).where(wordless | (model.score(F.col("text")) < 0.5))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    rows = with_row_ids(docs)
    return _without(rows, near_duplicates.near_duplicates(rows).where(~F.col("first")),
                    docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark.

    An item of fewer than five words may stand in any text and removes none.
    """
    rows = with_row_ids(docs)
    found = decontaminate.find_items(rows, read_table(spark, data_dir, "benchmark"))
    return _without(rows, found.where(F.col("n_words") >= decontaminate.SHINGLE), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mix(docs, jobs.source_targets(docs))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with a shard and a random place in it."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark items", remove_benchmark_items),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
