"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole tables and returns its full
result.  Digests such as ``base_sha256`` summarise what an operator found, so
that two runs can be compared without keeping texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm import (decontaminate, licenses, mixing, near_duplicates, neighbours,
                        personal_data, quality, repeats, search, sharding, toxicity,
                        vector_codes)
from adlens.llm.byte_bpe import ByteBpe, read_ranks
from adlens.llm.common import held_out, if_small, in_small_batches, saved, with_row_ids
from adlens.sources.tables import read_table

# Labelled documents that a classifier is fitted on, and their longest text in characters.
TRAINING_ROWS = 3_000
TRAINING_CHARS = 20_000


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts, a digest of the basic kinds and all spans."""
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    basic = F.filter(spans, lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    docs = in_small_batches(read_table(spark, data_dir, "documents"))
    return (personal_data.find_personal_data(docs)
            .select("doc_id", *[count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                    F.sha2(listed(basic), 256).alias("base_sha256"), listed(spans).alias("spans")))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, away: Column,
                    rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS
                    ) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` documents, for fitting a classifier.

    The sample is drawn by a hash of the id from labelled documents of at most
    ``chars`` characters for which ``away`` is false.
    """
    drawn = (labels.where(F.col(label).isin(0, 1) & ~away).select("doc_id", label).distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(rows))
    found = (docs.select("doc_id", "text").where(F.length("text") <= chars)
             .join(F.broadcast(drawn), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "text", label).limit(rows).collect())
    return [r["text"] for r in found], np.array([r[label] for r in found], dtype=np.int64)


def _scored(docs: DataFrame, score: Column, away: Column) -> DataFrame:
    return (docs.select("doc_id", away.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model fitted to labelled documents outside the held-out fold."""
    return toxicity.train(*labelled_sample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
        "toxic", held_out(F.col("doc_id"), 5, 0)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fifth of the ids is held out from training."""
    docs = in_small_batches(read_table(spark, data_dir, "documents"))
    return _scored(docs, toxicity_model(spark, data_dir).score(F.col("text")),
                   held_out(F.col("doc_id"), 5, 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one third of the ids is held out from training."""
    docs = in_small_batches(read_table(spark, data_dir, "documents"))
    away = held_out(F.col("doc_id"), 3, 1)
    model = quality.train(*labelled_sample(docs, read_table(spark, data_dir, "labels"),
                                           "quality", away))
    return _scored(docs, model.score(F.col("text")), away)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def source_targets(docs: DataFrame) -> DataFrame:
    """Words per source and its target in a mix of 1.5 times all words.

    Sources in code-point order (NULL last) weigh 3, 1, 2, 3, 1, 2, ...; no
    target exceeds twice its source.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(mixing.word_count(F.col("text"))).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sizes = saved(sizes.withColumn("weight", F.element_at(
        F.array(F.lit(2.0), F.lit(3.0), F.lit(1.0)), (place % 3 + 1).cast("int"))), "mix-sources")
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    return mixing.capped_targets(sizes, 1.5 * total, most_copies=2.0)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    docs = read_table(spark, data_dir, "documents")
    return (mixing.copies_to_take(with_row_ids(docs), source_targets(docs))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = with_row_ids(read_table(spark, data_dir, "documents"))
    light = rows.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), "row_file", "row_index")
    return sharding.shuffle_rows(light, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels per document, and where its first and last license phrase begins."""
    found = F.col("found")
    phrases = F.filter(found, lambda f: f["phrase"])
    starts = F.transform(phrases, lambda f: f["start"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(
            of, lambda f: f["label"]))), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda f: f["share"])), F.lit(0.0))
        .alias("score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place in the documents that holds a benchmark item."""
    return decontaminate.find_items(with_row_ids(read_table(spark, data_dir, "documents")),
                                    read_table(spark, data_dir, "benchmark")
                                    ).drop("row_file", "row_index")


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur twice."""
    docs = with_row_ids(read_table(spark, data_dir, "documents"))
    return repeats.remove_repeats(docs, 400).drop("kept")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates.near_duplicates(
        with_row_ids(read_table(spark, data_dir, "documents"))
    ).select("doc_id", "class_id", "n_links")


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None
                      ) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded bytes.

    ``vocabulary`` is a file of byte strings and ranks; without one it is
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    coder = ByteBpe(read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"],
                                                          "byte_bpe_50k.tiktoken")))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            # One text at a time, so that ids are never held for a whole batch.
            yield pd.DataFrame([(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                                 hashlib.sha256(coder.decode(ids)).hexdigest())
                                for ids in map(coder.encode, texts)],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return (in_small_batches(read_table(spark, data_dir, "documents"))
            .select("doc_id", coded("text").alias("coded"))
            .select("doc_id", "coded.*"))


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every embedding, with its error and that of its label."""
    coded, books = vector_codes.encode(read_table(spark, data_dir, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that score highest for the words of each benchmark item."""
    return search.best_matches(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"), k=10)
