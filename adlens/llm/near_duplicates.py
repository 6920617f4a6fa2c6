"""Similarity join of documents on their word n-grams.

MinHash signatures are cut into bands; documents that agree on a band are
candidates.  Bands and rows follow from the target recall.  Candidates that
hang together form a cluster, every text is sent to its cluster once, and all
pairs in it are verified on their full n-gram sets.  A large cluster in which
few pairs are candidates, such as a long chain, is taken apart into the buckets
of its bands, so that work does not grow with the square of its size.  Pairs never become
rows: a task returns, for each text, how many others it resembles and the group
it hangs together with.

Texts with the same n-grams are joined once and counted as often as they
occur, so copies cost nothing.  Clusters and buckets of any size are cut into
blocks that are compared two by two.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import if_small, in_small_batches, saved
from adlens.llm.ngrams import MIX, span_hashes, text_bytes
from adlens.operators.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.9995
MOST_HASHES = 128
# Texts compared with each other in one step, and their bytes.
BLOCK_ROWS, BLOCK_BYTES = 512, 16 << 20
ROW = ["row_file", "row_index"]


def banding(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MOST_HASHES
            ) -> tuple[int, int]:
    """Bands and rows per band that find a pair of ``similarity`` with at least ``recall``.

    Of all choices within ``hashes`` the one with the longest bands, which
    gives the fewest false candidates.
    """
    for rows in range(hashes, 0, -1):
        missed = 1 - similarity ** rows
        bands = math.ceil(math.log(1 - recall) / math.log(missed)) if missed < 1 else hashes + 1
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError("too few hashes for this recall")


def shingles(text: str | None, n: int = SHINGLE) -> np.ndarray:
    """Distinct hashes of all runs of ``n`` words, in ascending order.

    Words are runs of digits, letters and non-ASCII characters, in lower case.
    Fewer than ``n`` words make one shingle, and so does a text of other
    characters only.  An empty or NULL text has none.
    """
    data = text_bytes((text or "").lower())
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    inside = _WORD_BYTES[data]
    edges = np.diff(np.concatenate([[0], inside, [0]]).astype(np.int8))
    words = span_hashes(data, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))
    if not len(words):
        return span_hashes(data, np.array([0]), np.array([len(data)]))
    n = min(n, len(words))
    codes = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        codes = (codes ^ words[i:len(words) - n + 1 + i]) * MIX
        codes ^= codes >> np.uint64(31)
    return np.unique(codes)


_WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(256)]).astype(np.int8)


def _signature(text: str | None, bands: int, rows: int, factors: np.ndarray) -> dict:
    """Two hashes of the whole n-gram set, and one per band of its MinHash signature."""
    own = shingles(text)
    if not len(own):
        return {"low": None, "high": None, "bands": None}
    mixed = (own ^ (own >> np.uint64(33))) * MIX
    smallest = np.concatenate([(part[:, None] * own >> np.uint64(32)).min(axis=1)
                               for part in np.array_split(factors, 8)]).reshape(bands, rows)
    code = np.zeros(bands, dtype=np.uint64)
    for row in range(rows):
        code = (code ^ smallest[:, row]) * MIX
        code ^= code >> np.uint64(30)
    return {"low": own.sum(dtype=np.uint64).view(np.int64),
            "high": mixed.sum(dtype=np.uint64).view(np.int64), "bands": code.view(np.int64)}


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], similarity: float
                  ) -> np.ndarray:
    """Which of the sets ``left`` (rows) and ``right`` (columns) are that similar."""
    sets = left + right
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    by_column = np.argsort(column, kind="stable")
    column, owner = column[by_column], owner[by_column]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1, width):  # a slice of the n-grams at a time
        low, high = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        common += holds[:len(left)] @ holds[len(left):].T
    either = sizes[:len(left), None] + sizes[None, len(left):] - common
    return common >= similarity * either - 1e-6


def _groups(linked: np.ndarray) -> np.ndarray:
    """The smallest place that each place of a symmetric link matrix hangs together with."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _first_shared(bands: np.ndarray, linked: np.ndarray, band: int) -> np.ndarray:
    """The links between texts whose first common band is ``band``."""
    one, two = np.nonzero(linked)
    kept = (bands[one] == bands[two]).argmax(axis=1) == band
    out = np.zeros_like(linked)
    out[one[kept], two[kept]] = True
    return out


def _verify(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links within the block of each unit, or between its two blocks."""
    out = []
    for (band, _), unit in rows.groupby(["band", "code"], sort=False):
        text, copies = unit["text"], unit["copies"].to_numpy()
        sets, block = [shingles(t) for t in text], unit["block"].to_numpy()
        one = np.flatnonzero(block == unit["low_block"].iloc[0])
        two = np.flatnonzero(block == unit["high_block"].iloc[0])
        linked = np.zeros((len(sets), len(sets)), dtype=bool)
        if len(one) and len(two):
            linked[np.ix_(one, two)] = similar_pairs([sets[i] for i in one],
                                                     [sets[i] for i in two], similarity)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        if band >= 0:
            linked = _first_shared(np.stack(unit["bands"]), linked, band)
        names = unit["text_id"].to_numpy()
        out.append(pd.DataFrame({"text_id": names, "links": linked @ copies,
                                 "group": names[_groups(linked)]}))
    return pd.concat(out)


def _units(places: DataFrame, buckets: DataFrame, clusters: DataFrame) -> DataFrame:
    """``text_id, band, code``: what each text is compared in.

    That is its cluster, with band -1, or each of its buckets if the cluster
    is large and so loose that this sends fewer texts in all.
    """
    # Each block of a unit meets every other one, so a text is sent once for each block.
    n = F.col("n")
    sent = n * F.ceil(n / BLOCK_ROWS)
    apart = (buckets.join(clusters.withColumnRenamed("text_id", "hub"), "hub")
             .groupBy("cluster").agg(F.sum(sent).alias("sent_apart")))
    loose = saved(clusters.groupBy("cluster").agg(F.count("*").alias("n"))
                  .where(n > BLOCK_ROWS).join(apart, "cluster")
                  .where(F.col("sent_apart") < sent).select("cluster"), "loose-clusters")
    whole = clusters.join(if_small(loose), "cluster", "left_anti").select(
        "text_id", F.lit(-1).alias("band"), F.col("cluster").alias("code"))
    others = clusters.join(if_small(loose), "cluster").select("text_id")
    return whole.unionByName(places.join(others, "text_id").join(
        buckets.select("band", "code"), ["band", "code"]).select("text_id", "band", "code"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class and links of every row of ``docs(doc_id, text, row_file, row_index)``.

    Returns ``row_file, row_index, doc_id, class_id, n_links, first``.
    ``n_links`` counts the other rows with that Jaccard similarity or more.
    Rows linked directly or through others share ``class_id``, the smallest
    ``doc_id`` among them, and exactly one of them is ``first``.  Empty and
    NULL texts resemble nothing.  Rows without an id take part like others;
    repeated rows are copies.
    """
    bands, rows = banding(similarity)
    factors = np.random.default_rng(17).integers(0, 1 << 63, bands * rows, dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)

    @F.pandas_udf("low long, high long, bands array<long>")
    def signature(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_signature(t, bands, rows, factors) for t in text],
                            columns=["low", "high", "bands"]).astype(
            {"low": "Int64", "high": "Int64"})

    signed = saved(in_small_batches(docs)
                   .select(*ROW, "doc_id", F.octet_length("text").alias("n_bytes"),
                           signature("text").alias("s"))
                   .select(*ROW, "doc_id", "n_bytes", "s.*"), "signatures")
    texts = saved(
        signed.where(F.col("low").isNotNull()).groupBy("low", "high")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("least_id"),
             F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW, "n_bytes",
                            "bands")).alias("one"))
        .select("low", "high", "copies", "least_id", "one.row_file", "one.row_index", "one.n_bytes",
                "one.bands",                F.monotonically_increasing_id().alias("text_id")), "different-texts")

    # Every text of a bucket is linked to the bucket's smallest one.
    places = texts.select("text_id", F.posexplode("bands").alias("band", "code"))
    buckets = saved(places.groupBy("band", "code").agg(
        F.min("text_id").alias("hub"), F.count("*").alias("n")).where(F.col("n") > 1),
        "minhash-buckets")
    links = saved(places.join(buckets, ["band", "code"]).where(F.col("text_id") != F.col("hub"))
                  .select(F.col("text_id").alias("src"), F.col("hub").alias("dst")).distinct(),
                  "minhash-links")
    clusters = saved(connected_components(links).withColumnRenamed("id", "text_id")
                     .withColumnRenamed("component", "cluster"), "minhash-clusters")
    members = saved(_units(places, buckets, clusters).join(
        texts.select("text_id", "copies", "n_bytes", "bands", *ROW), "text_id"), "unit-members")
    sizes = saved(members.groupBy("band", "code").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_ROWS, F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias("blocks")),
        "unit-sizes")

    # Small units are packed together; of a large one, each pair of blocks is a step.
    total = members.agg(F.count("*") / BLOCK_ROWS + F.sum("n_bytes") / BLOCK_BYTES).first()[0]
    steps = math.ceil(total or 1)
    block, other = F.col("block"), F.col("other")
    dealt = saved(members.join(if_small(sizes), ["band", "code"])
                  .withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")),
                  "dealt-members")
    sent = (docs.select(*ROW, "text").join(if_small(dealt), ROW)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("text_id", "text", "copies", "band", "code", "blocks", "block",
                    # The bands only matter where a pair may share several units.
                    F.when(F.col("band") >= 0, F.col("bands")).alias("bands"),
                    F.least(block, other).alias("low_block"),
                    F.greatest(block, other).alias("high_block"),
                    F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band", "code"), F.lit(steps)))
                    .otherwise(F.xxhash64("band", "code")).alias("step")))
    verified = saved(sent.groupBy("step", F.col("blocks") == 1, "low_block", "high_block")
                     .applyInPandas(lambda rows: _verify(rows, similarity),
                                    "text_id long, links long, group long"), "verified-links")

    joined = connected_components(verified.select(F.col("text_id").alias("src"),
                                                  F.col("group").alias("dst")))
    counts = verified.groupBy("text_id").agg(F.sum("links").alias("links"))
    known = saved(texts.join(counts, "text_id", "left")
                  .join(joined.withColumnRenamed("id", "text_id"), "text_id", "left")
                  .select("low", "high", "least_id", F.struct(*ROW).alias("place"),
                          F.coalesce("component", "text_id").alias("class"),
                          (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
                  "text-classes")
    classes = saved(known.groupBy("class").agg(
        F.min("least_id").alias("class_id"),
        F.min(F.struct(F.col("least_id").isNull(), "least_id", "place")).alias("least"))
        .select("class", "class_id", F.col("least.place").alias("first_place")), "classes")
    labels = saved(known.join(classes, "class").drop("class", "place", "least_id"), "text-labels")
    return (signed.select(*ROW, "doc_id", "low", "high").join(labels, ["low", "high"], "left")
            .select(*ROW, "doc_id", F.when(F.col("low").isNull(), F.col("doc_id"))
                    .otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce(F.struct(*ROW) == F.col("first_place"), F.lit(True))
                    .alias("first")))
