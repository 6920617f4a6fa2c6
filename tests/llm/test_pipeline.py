"""Each stage of the corpus pipeline on small tables.  All texts are made up for the tests."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adlens.llm import jobs
from tests.llm.test_jobs import empty_tables, tables

STAGES = dict(corpus_pipeline.STAGES)


def run(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs, STAGES[name](spark, docs, folder)


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_columns_and_take_empty_tables(spark, empty_tables, name):
    docs, left = run(spark, empty_tables, name)
    assert left.count() == 0 and set(docs.columns) <= set(left.columns)


def test_toxic_documents_go(spark, tables, monkeypatch):
    class Model:
        def score(self, text):
            return text.contains("Apache").cast("double")
    monkeypatch.setattr(jobs, "toxicity_model", lambda *_: Model())
    docs, left = run(spark, tables[0], "toxicity")
    assert left.columns == docs.columns and left.count() == docs.count() - 1


def test_one_document_of_each_group_stays(spark, tables):
    docs, left = run(spark, tables[0], "near duplicates")
    # Two rows are repeated; empty, NULL and different texts all stay.
    assert left.columns == docs.columns and left.count() == docs.count() - 2


def test_documents_with_benchmark_items_go(spark, tables):
    docs, left = run(spark, tables[0], "benchmark items")
    gone = docs.select("doc_id").subtract(left.select("doc_id")).collect()
    assert left.columns == docs.columns and sorted(r[0] for r in gone) == list(range(43, 49))


def test_mix_and_shards_keep_clashing_columns(spark, tables):
    docs, mixed = run(spark, tables[0], "source mix")
    assert mixed.columns == docs.columns
    assert mixed.where("_copies <> 1 or _lot <> 1 or copies <> 'x'").count() == 0
    _, shards = run(spark, tables[0], "shards")
    assert shards.count() == docs.count()
    assert shards.where("_copies <> 1 or _lot <> 1 or words <> 'x'").count() == 0


@pytest.mark.parametrize("name", ["toxicity", "near duplicates"])
def test_long_texts_reach_python_in_small_batches(spark, tables, name):
    @F.pandas_udf("long")
    def rows_at_once(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    run(spark, tables[0], name)
    long_texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    # 20 MB of texts in one partition; without a bound they come as one batch.
    assert long_texts.agg(F.max(rows_at_once("text"))).first()[0] < 1000
