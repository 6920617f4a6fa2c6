"""Finding benchmark items in documents.

A window as long as an item can only resemble it if both share a run of five
words.  Such shared runs place the windows: the run lies in the window where
it lies in the item.

Windows and items get 64-bit fingerprints in which each five-word shingle has a
vote on every bit.  The bits are cut into one block more than the bits that may
differ, so two fingerprints within that radius agree on a block: a join on
blocks finds all of them.  The weighted shingles of both texts then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import if_small, saved
from adlens.llm.words import gram_hash, gram_starts, text_words

SHINGLE = 5
# Bits in which the fingerprints of similar texts may differ.  Texts of similarity 0.8 differ
# in 10 to 12 of 64 bits on average; fewer than one in 10,000 such pairs exceeds this.
RADIUS = 25
ROW = ["row_file", "row_index"]


def with_shingles(texts: DataFrame, words: str) -> DataFrame:
    """``texts`` with the ``shingles`` of their array of ``words``, in the order of hashes.

    The n-th repeat of a five-word shingle is an element of its own, so that
    set operations respect weights.
    """
    runs = F.col("_runs")
    # A column of its own, so that it is computed once for a text.
    return (texts.withColumn("_runs", F.transform(gram_starts(F.col(words), SHINGLE),
                                                  lambda i: gram_hash(F.col(words), i, SHINGLE)))
            .withColumn("shingles", F.array_sort(F.transform(runs, lambda h, i: F.struct(
                h.alias("shingle"),
                F.size(F.filter(F.slice(runs, 1, i), lambda x: x == h)).alias("repeat")))))
            .drop("_runs"))


def fingerprint(votes: Column) -> Column:
    """The 64 bits that most of the hashes in the array ``votes`` have set."""
    one = F.lit(1).cast("long")

    def bit(place: Column) -> Column:
        holders = F.size(F.filter(votes, lambda v: F.getbit(v, place) == 1))
        return F.when(2 * holders > F.size(votes), F.call_function("shiftleft", one, place)
                      ).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda bits, place: bits.bitwiseOR(bit(place)))


def with_fingerprints(texts: DataFrame, words: str) -> DataFrame:
    """``texts`` with the ``shingles`` of their array of ``words`` and their ``fingerprint``."""
    return (with_shingles(texts, words)
            .withColumn("_votes", F.transform("shingles", lambda s: F.xxhash64(
                s["shingle"], s["repeat"])))
            .withColumn("fingerprint", fingerprint(F.col("_votes"))).drop("_votes"))


def _block_masks(radius: int) -> list[int]:
    """``radius + 1`` blocks of neighbouring bits, as signed 64-bit masks."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _blocks(radius: int) -> Column:
    """``block, bits`` of the column ``fingerprint``, for an inline table."""
    return F.inline(F.array(*[
        F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(_block_masks(radius))]))


def similar_windows(windows: DataFrame, items: DataFrame, similarity: float,
                    radius: int = RADIUS) -> DataFrame:
    """``window, length, item_id, similarity`` of windows that resemble an item of their length.

    ``windows(window, length)`` and ``items(item_id, length)`` both have
    ``shingles`` and a ``fingerprint``.
    """
    sought = items.select("item_id", "length", F.col("shingles").alias("item_shingles"),
                          F.col("fingerprint").alias("item_fingerprint"), _blocks(radius))
    differing = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    # A pair may agree on several blocks and is compared at the first of them.
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(i))
                         for i, m in enumerate(_block_masks(radius))])
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    return (windows.select("*", _blocks(radius))
            .join(if_small(sought), ["length", "block", "bits"])
            .where((F.bit_count(differing) <= radius) & (F.col("block") == first))
            .withColumn("common", common)
            .withColumn("similarity", F.col("common") / (
                F.size("shingles") + F.size("item_shingles") - F.col("common")))
            .where(F.col("similarity") >= similarity)
            .select("window", "length", "item_id", "similarity"))


def _runs_of(docs: DataFrame, n: int) -> DataFrame:
    """Every run of ``n`` words in ``docs`` as a hash, with a hash of the word before it.

    No words are carried along, so a shuffle of the runs stays light.
    """
    words, at = F.col("words"), F.col("at")
    return (docs.select(*ROW, text_words(F.col("text")).alias("words"))
            .select(*ROW, "words", F.explode(gram_starts(words, n)).alias("at"))
            .select(*ROW, "at", gram_hash(words, at, n).alias("gram"),
                    F.when(at > 0, F.xxhash64(F.get(words, at - 1))).alias("before")))


def _short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places of items of fewer than five words, which must match word by word."""
    words = F.col("item_words")
    found = docs.sparkSession.createDataFrame(
        [], "row_file long, row_index long, item_id string, first_word int, n_words int, "
            "similarity double").withColumn("item_id", F.col("item_id").cast(
                dict(items.dtypes)["item_id"]))
    for n in range(1, SHINGLE):
        short = saved(items.where(F.size(words) == n).select(
            "item_id", gram_hash(words, F.lit(0), n).alias("gram")), "short-items")
        if not short.isEmpty():
            found = found.unionByName(_runs_of(docs, n).join(if_small(short), "gram").select(
                *ROW, "item_id", F.col("at").alias("first_word"), F.lit(n).alias("n_words"),
                F.lit(1.0).alias("similarity")))
    return found


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Places in ``docs`` that hold an item of ``items(item_id, text)``.

    ``docs`` has ``doc_id, text`` and the row ids of ``with_row_ids``.
    Returns ``row_file, row_index, doc_id, item_id, first_word, n_words,
    similarity``; words are counted from 0, and similarity is the sum of the
    smaller over the sum of the larger shingle weights.  Items of fewer than
    five words are found where all their words follow each other.  Items
    without words or without an id are never found.  Repeated items count once.
    """
    all_items = saved(items.where(F.col("item_id").isNotNull()).select(
        "item_id", text_words(F.col("text")).alias("item_words")).distinct(), "benchmark-words")
    item_words, place = F.col("item_words"), F.col("place")
    items = saved(with_fingerprints(
        all_items.where(F.size("item_words") >= SHINGLE)
        .withColumn("length", F.size("item_words")), "item_words"), "benchmark-items")
    runs = saved(items.select("item_words", "length", F.explode(
        gram_starts(item_words, SHINGLE)).alias("place"))
        .select(gram_hash(item_words, place, SHINGLE).alias("gram"), "place", "length",
                F.when(place > 0, F.xxhash64(F.get(item_words, place - 1))).alias("previous"))
        .distinct(), "benchmark-runs")

    # Of the runs that follow each other in both texts, the first one is enough.
    begins = (F.col("before").isNull() | F.col("previous").isNull()
              | (F.col("before") != F.col("previous")))
    hits = saved(_runs_of(docs, SHINGLE).join(if_small(runs), "gram").where(begins)
                 .select(*ROW, F.greatest(F.col("at") - place, F.lit(0)).alias("first_word"),
                         "length")
                 .groupBy(*ROW).agg(F.collect_set(F.struct("first_word", "length")).alias("hits")),
                 "benchmark-hits")
    # Only texts with a shared run are read for their words.
    windows = saved(
        docs.select(*ROW, "text").join(if_small(hits, "hits"), ROW)
        .select(*ROW, text_words(F.col("text")).alias("words"), "hits")
        .select(*ROW, "words", F.inline("hits"))
        .select(*ROW, "first_word", "length", F.array_join(
            F.slice("words", F.col("first_word") + 1, F.col("length")), " ").alias("window")),
        "benchmark-windows")
    different = saved(with_fingerprints(
        windows.select("window", "length").distinct().withColumn("words", F.split("window", " ")),
        "words").drop("words"), "different-windows")
    matches = saved(similar_windows(different, items, similarity), "benchmark-matches")
    found = (windows.join(if_small(matches), ["window", "length"])
             .select(*ROW, "item_id", "first_word",
                     F.size(F.split("window", " ")).alias("n_words"), "similarity").distinct()
             .unionByName(_short_items(docs, all_items)))
    return (docs.select(*ROW, "doc_id").join(if_small(saved(found, "benchmark-places")), ROW)
            .select(*ROW, "doc_id", "item_id", "first_word", "n_words", "similarity"))
