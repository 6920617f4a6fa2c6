"""Ranked search for the best documents of each query, with block maxima.

Documents are indexed in shards.  A shard numbers its documents by length and
keeps, for each term, a compressed list of documents and frequencies in blocks;
as the documents of a block are about equally long, its highest frequency
bounds its scores closely.

A search adds up the lists with the highest bounds first.  Once the lists that
are left cannot lift a new document among the best, only documents found so far
can win.  For these the block maxima of the other lists tell which can still
reach the lowest of the best scores; only blocks with such documents are
decompressed.  The best of every shard are merged.

Queries are searched a block at a time.  An index holds the terms of one block
only, so that it stays small, and each block reads the documents once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import ranges, saved

# Terms of the queries searched together, words that make a shard full, documents in a block.
QUERY_TERMS, SHARD_WORDS, BLOCK_ROWS = 200_000, 6_000_000, 128
# Letters, digits and bytes of other characters make words, with A-Z in lower case.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; none for ``None``."""
    return (text or "").encode().translate(WORD_BYTES).split()


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in 7-bit groups, low ones first, with a high bit where more follow; and their ends."""
    numbers = numbers.astype(np.uint64)
    sizes = np.ones(len(numbers), dtype=np.int64)
    for bits in range(7, 64, 7):
        sizes += numbers >= np.uint64(1 << bits)
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint8)
    for group in range(int(sizes.max(initial=0))):
        has = np.flatnonzero(sizes > group)
        part = (numbers[has] >> np.uint64(7 * group)) & np.uint64(127)
        out[ends[has] - sizes[has] + group] = part | (np.uint64(128) * (sizes[has] > group + 1))
    return out, ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    ends = np.flatnonzero(data < 128)
    if len(ends) == len(data):
        return data.astype(np.int64)
    starts = np.append(0, ends[:-1] + 1)
    group = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & np.uint8(127)).astype(np.int64) << (7 * group), starts)


class ShardWriter:
    """Gathers documents until a shard is full."""

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.ids, self.lengths, self.found = [], [], []
        self.n_words = 0

    def add(self, ids: pa.Array, texts: pa.Array) -> None:
        """Add documents; those without a word can never be found and are left out."""
        with_words = []
        for row, text in enumerate(texts):
            terms = words(text.as_py())
            if terms:
                known = np.fromiter(map(self.vocabulary.get, terms, repeat(-1)), np.int64, len(terms))
                known = known[known >= 0]
                with_words.append(row)
                self.found.append(known)
                self.lengths.append(len(terms))
                self.n_words += len(terms)
        self.ids.append(ids.take(pa.array(with_words, pa.int64())))

    def shard(self) -> tuple[pa.Array, np.ndarray, list[tuple[int, int, bytes, bytes]]]:
        """Ids and lengths of the documents, and ``(term, documents, blocks, postings)``.

        ``blocks`` has four numbers for each block: its first and last
        document, where its postings end, and its highest frequency.
        """
        lengths = np.array(self.lengths, dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        found = np.concatenate(self.found)
        found *= len(order)
        found += np.repeat(place, [len(f) for f in self.found])
        pairs, times = np.unique(found, return_counts=True)
        term, doc = np.divmod(pairs, len(order))
        ids, lengths = pa.concat_arrays(self.ids).take(pa.array(order)), lengths[order]
        if not len(pairs):
            return ids, lengths, []

        lists = np.flatnonzero(np.diff(term, prepend=-1))
        sizes = np.diff(np.append(lists, len(term)))
        blocks = np.flatnonzero((np.arange(len(term)) - np.repeat(lists, sizes)) % BLOCK_ROWS == 0)
        gaps = np.diff(doc, prepend=0)
        gaps[blocks] = 0
        data, ends = pack(np.column_stack([gaps, times]).ravel())
        last = np.append(blocks[1:], len(term)) - 1
        begins = np.append(0, ends[1::2])[lists]  # of each list, in bytes
        list_blocks = np.searchsorted(blocks, np.append(lists, len(term)))
        table = np.column_stack([
            doc[blocks], doc[last], ends[1::2][last] - np.repeat(begins, np.diff(list_blocks)),
            np.maximum.reduceat(times, blocks)]).astype("<i8")
        return ids, lengths, [
            (int(term[at]), int(size), table[low:high].tobytes(),
             data[begin:begin + table[high - 1, 2]].tobytes())
            for at, size, low, high, begin in zip(lists, sizes, list_blocks, list_blocks[1:],
                                                  begins)]


class TermList:
    """One term's documents in a shard: block bounds at hand, postings compressed."""

    def __init__(self, blocks: bytes, postings: bytes, weights: np.ndarray) -> None:
        self.first, self.last, self.ends, most = np.frombuffer(blocks, "<i8").reshape(-1, 4).T
        self.postings = np.frombuffer(postings, dtype=np.uint8)
        self.weights = weights
        # Documents are in the order of their lengths, so the first is the shortest.
        self.bounds = share(most, weights[self.first])
        self.bound = int(self.bounds.max())

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their shares of the score, in all blocks or those named."""
        starts, first = np.append(0, self.ends[:-1]), self.first
        data = self.postings
        if blocks is not None:
            data = data[ranges(starts[blocks], (self.ends - starts)[blocks])]
            first = first[blocks]
        gaps, times = unpack(data).reshape(-1, 2).T
        # Within a list only the last block is not full.
        begins = np.arange(len(first)) * BLOCK_ROWS
        docs = np.cumsum(gaps)
        docs += np.repeat(first - docs[begins], np.diff(np.append(begins, len(docs))))
        return docs, share(times, self.weights[docs])

    def bounds_of(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block that may hold each document, and its bound; 0 where none can."""
        block = np.minimum(np.searchsorted(self.last, docs), len(self.last) - 1)
        inside = (self.first[block] <= docs) & (docs <= self.last[block])
        return block, np.where(inside, self.bounds[block], 0)


def share(times: np.ndarray, length_weight: np.ndarray) -> np.ndarray:
    """What an occurring term adds to a score for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * length_weight)


def _lowest_of_best(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def best_documents(lists: list[tuple[int, TermList]], n_docs: int, k: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best of a query, with their exact scores.

    ``lists`` has the query's terms with their weights.  All documents that
    tie with the last of the best are returned.
    """
    lists = sorted((x for x in lists if x[0] > 0), key=lambda x: -x[0] * x[1].bound)
    left = np.append(np.cumsum([w * t.bound for w, t in lists][::-1])[::-1], 0)
    scores, least, read = np.zeros(n_docs, dtype=np.int64), 1, 0
    # Essential lists: without them a document could still be among the best.
    while read < len(lists) and left[read] >= least:
        weight, term = lists[read]
        docs, shares = term.read()
        scores[docs] += weight * shares
        least = max(least, _lowest_of_best(scores[docs], k))
        read += 1
    docs = np.flatnonzero((scores > 0) & (scores + left[read] >= least))
    scores = scores[docs]

    bounds = [(w * b, block) for w, t in lists[read:] for block, b in [t.bounds_of(docs)]]
    possible = scores + sum(b for b, _ in bounds)
    for (weight, term), (bound, block) in zip(lists[read:], bounds):
        least = max(least, _lowest_of_best(scores, k))
        asked = np.flatnonzero((possible >= least) & (bound > 0))
        if len(asked):
            found, shares = term.read(np.unique(block[asked]))
            at = np.minimum(np.searchsorted(found, docs[asked]), len(found) - 1)
            exact = np.where(found[at] == docs[asked], weight * shares[at], 0)
            scores[asked] += exact
            possible[asked] += exact - bound[asked]
    least = max(least, _lowest_of_best(scores, k))
    # Only documents that could not win have parts of their scores missing.
    return docs[possible >= least], scores[possible >= least]


def _query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term, times``: the terms of each query and how often they occur in it."""
    @F.pandas_udf("array<struct<term: binary, times: long>>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"term": t, "times": n} for t, n in Counter(words(text)).items()]
                          for text in texts], dtype=object)

    return saved(queries.groupBy("item_id").agg(F.min("text").alias("text"))
                 .select("item_id", F.inline(counted("text"))), "query-terms")


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Shards of ``docs(doc_id, text)`` with the terms of ``vocabulary``.

    Each shard has a row for each of its terms, and one with term -1 for its
    documents and their lengths.
    """
    kind = dict(docs.dtypes)["doc_id"]
    columns = {"shard": pa.int64(), "term": pa.int32(), "n_docs": pa.int64(),
               "n_words": pa.int64(), "blocks": pa.binary(), "postings": pa.binary()}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, shard = ShardWriter(vocabulary), TaskContext.get().partitionId() << 32

        def written() -> pa.RecordBatch:
            ids, lengths, lists = writer.shard()
            rows = [(shard, -1, len(ids), writer.n_words, lengths.astype("<i8").tobytes(), b"")]
            rows += [(shard, term, size, 0, blocks, data) for term, size, blocks, data in lists]
            ends = pa.array([0] + [len(ids)] * len(rows), pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), columns.values())]
                + [pa.ListArray.from_arrays(ends, ids)], [*columns, "doc_ids"])

        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                writer.add(part.column("doc_id"), part.column("text"))
                if writer.n_words >= SHARD_WORDS:
                    yield written()
                    writer.clear()
                    shard += 1
        if writer.n_words:
            yield written()

    return saved(docs.select("doc_id", "text").mapInArrow(
        build, "shard long, term int, n_docs long, n_words long, blocks binary, postings binary, "
               f"doc_ids array<{kind}>"), "search-index")


def _search_block(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The best ``k`` documents of every shard, for each query in ``terms``."""
    rows = terms.collect()  # about ``QUERY_TERMS``
    vocabulary = {t: i for i, t in enumerate(sorted({bytes(r["term"]) for r in rows}))}
    index = build_index(docs, vocabulary)
    total = index.where("term < 0").agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = total[0] or 0, total[1] or 0
    holding = {r["term"]: r["n"] for r in index.where("term >= 0").groupBy("term").agg(
        F.sum("n_docs").alias("n")).collect()}
    queries: dict = {}
    for row in rows:
        term = vocabulary[bytes(row["term"])]
        if term in holding:
            rarity = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
            queries.setdefault(row["item_id"], []).append((term, rarity * row["times"]))
    item_ids, asked = list(queries), list(queries.values())

    def search(shard: pa.Table) -> pa.Table:
        term, blocks, postings = (shard.column(c).to_pylist()
                                  for c in ("term", "blocks", "postings"))
        own = term.index(-1)
        ids = shard.column("doc_ids")[own].values
        lengths = np.frombuffer(blocks[own], dtype="<i8")
        weights = 25 + 75 * lengths * n_docs // n_words
        by_id = np.empty(len(ids), dtype=np.int64)  # NULL last
        by_id[pc.array_sort_indices(ids).to_numpy()] = np.arange(len(ids))
        lists = {t: TermList(b, p, weights) for t, b, p in zip(term, blocks, postings) if t >= 0}
        out = [(np.empty(0, int), np.empty(0, int), np.empty(0, int))]
        for item, wanted in enumerate(asked):
            found, scores = best_documents([(w, lists[t]) for t, w in wanted if t in lists],
                                           len(ids), k)
            best = np.lexsort((by_id[found], -scores))[:k]
            out.append((np.full(len(best), item), found[best], scores[best]))
        item, found, scores = map(np.concatenate, zip(*out))
        return pa.table({"item": item, "doc_id": ids.take(pa.array(found)), "score": scores})

    kind = dict(docs.dtypes)["doc_id"]
    best = index.groupBy("shard").applyInArrow(search, f"item long, doc_id {kind}, score long")
    names = docs.sparkSession.createDataFrame(
        list(enumerate(item_ids)), f"item long, item_id {dict(terms.dtypes)['item_id']}")
    return best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs(doc_id, text)`` for each of ``queries(item_id, text)``.

    Returns ``item_id, rank, doc_id, score``: ranks from 1, equal scores by
    ascending id with NULL last, and only scores above 0.  With ``N``
    documents that have words and ``L`` words in all of them, a term that
    ``df`` documents hold weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
    A document of ``n`` words that holds it ``tf`` times scores that weight
    times ``10**9 * tf div (1000 * tf + 8 * (25 + 75 * n * N div L))``, once
    for each time the query holds the term.

    Repeated documents are found like others.  An ``item_id`` is one query,
    also NULL; if it has several texts, the smallest counts.  Queries without
    words find nothing.
    """
    terms = _query_terms(queries)
    blocks = -(-terms.count() // QUERY_TERMS)
    kinds = {**dict(docs.dtypes), **dict(terms.dtypes)}
    found = docs.sparkSession.createDataFrame(
        [], f"item_id {kinds['item_id']}, doc_id {kinds['doc_id']}, score long")
    for block in range(blocks):
        found = found.unionByName(_search_block(docs, terms.where(
            F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
