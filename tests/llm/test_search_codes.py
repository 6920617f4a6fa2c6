"""Parts of ranked search, vector codes and byte-level BPE against plain Python.

All texts and vectors are made up for the tests.
"""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from adlens.llm import byte_bpe, search, vector_codes
from adlens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from tests.llm.test_jobs import ranked, rows_of


def test_packed_numbers_come_back():
    rng = np.random.default_rng(2)
    numbers = rng.integers(0, 1 << 60, 5_000) >> rng.integers(0, 60, 5_000)
    data, ends = search.pack(numbers)
    assert search.unpack(data).tolist() == numbers.tolist() and ends[-1] == len(data)


def test_pruned_search_finds_the_best_of_many_shards(spark, monkeypatch):
    rng = random.Random(3)
    terms = [f"w{i}" for i in range(400)]
    odds = [1 / (i + 1) for i in range(400)]
    docs = [(i % 2_500, " ".join(rng.choices(terms, odds, k=rng.randint(1, 90))))
            for i in range(3_000)]
    docs += [(5_000 + i, docs[0][1]) for i in range(300)]  # more equal scores than places
    items = [(i, " ".join(rng.choices(terms, k=rng.randint(1, 12)))) for i in range(60)]
    items += [(60, docs[0][1]), (61, "w0 w0 w1")]
    monkeypatch.setattr(search, "QUERY_TERMS", 150)  # so that there are several blocks of queries
    got = search.best_matches(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"))
    assert rows_of(got, "item_id", "rank", "doc_id", "score") == ranked(docs, items, 10)


def test_block_maxima_spare_decompression():
    rng = np.random.default_rng(4)
    writer = search.ShardWriter({b"common": 0, b"rare": 1})
    texts = ["common " * int(rng.integers(1, 4)) + "rare " * (i % 997 == 0)
             + "filler " * int(rng.integers(1, 300)) for i in range(6_000)]
    writer.add(pa.array(range(6_000)), pa.array(texts))
    _, lengths, lists = writer.shard()
    weights = 25 + 75 * lengths * len(lengths) // lengths.sum()
    found = {t: search.TermList(blocks, data, weights) for t, _, blocks, data in lists}
    read = []
    for term in found.values():
        plain = term.read
        term.read = lambda blocks=None, plain=plain, term=term: (
            read.append(len(term.first) if blocks is None else len(blocks)), plain(blocks))[1]
    docs, scores = search.best_documents([(7_000, found[1]), (300, found[0])], len(lengths), 3)
    assert len(docs) >= 3 and sum(read) < len(found[0].first) / 2


@pytest.mark.parametrize("rows,entries,places,spread", [
    (1, 1, 1, 5), (2, 3, 2, 5), (17, 5, 3, 2), (300, 64, 4, 60), (900, 33, 2, 3)])
def test_trees_assign_like_brute_force(rows, entries, places, spread):
    rng = np.random.default_rng(rows)
    points = rng.integers(-spread, spread, (4, rows, places))
    books = points[:, rng.integers(0, rows, entries)]  # with equal entries
    order = vector_codes.tree_order(points, vector_codes.LEAF_ROWS)
    points = np.take_along_axis(points, order[:, :, None], axis=1)
    nearest = ((points[:, :, None] - books[:, None]) ** 2).sum(axis=3).argmin(axis=2)
    got = vector_codes.Assignment(points, books)
    sums = np.zeros((4, entries, places), dtype=int)
    for part in range(4):
        np.add.at(sums[part], nearest[part], points[part])
    assert (got.codes == nearest).all() and (got.sums.reshape(sums.shape) == sums).all()
    assert got.counts.sum() == 4 * rows


def test_trees_spare_comparisons():
    rng = np.random.default_rng(6)
    points = rng.integers(-10, 10, (2, 4_000, 2)) + 400 * rng.integers(0, 8, (2, 4_000, 1))
    order = vector_codes.tree_order(points, vector_codes.LEAF_ROWS)
    got = vector_codes.Assignment(np.take_along_axis(points, order[:, :, None], axis=1),
                                  points[:, :64].copy())
    assert got.compared < 0.3 * 2 * 4_000 * 64


def test_encoding_and_decoding(spark, tokenizer_file):
    ranks = read_ranks(tokenizer_file)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=ranks)
    coder, rng = ByteBpe(ranks), random.Random(8)
    signs = [chr(c) for c in range(0x3100) if c < 0x2FF0] + ["\U0001F600", "'s", "  ", "\r\n", "the"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(3_000)]
    texts += ["a" * 20_000, " " * 3_000, "<|endoftext|>", ""]
    for text in texts:
        ids = coder.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text) and coder.decode(ids) == text.encode()
    df = spark.createDataFrame([(t,) for t in texts[:50] + [None]], "text string")
    rows = df.select("text", coder.decoded(coder.encoded(F.col("text"))).alias("again")).collect()
    assert all(bytes(r.again) == (r.text or "").encode() for r in rows)


def test_pickled_coders_bring_their_model(tokenizer_file, monkeypatch):
    coder = ByteBpe(read_ranks(tokenizer_file))
    sent = pickle.dumps(coder)
    monkeypatch.setattr(byte_bpe, "serialise_model", None)  # a task must not write it again
    text = "Un café, 12 thés  et l'eau"
    assert pickle.loads(sent).encode(text).tolist() == coder.encode(text).tolist()


def test_texts_are_encoded_once_when_the_memory_is_full(tokenizer_file, monkeypatch):
    coder, roomy = (ByteBpe(read_ranks(tokenizer_file)) for _ in range(2))
    long = " " + "x" * 99  # too long to be remembered
    texts = ["one two three", "two four five six", None, "", "six" + long, "six" + long]
    want = [roomy.encode(t).tolist() for t in texts]
    asked, encode_new = [], coder._encode_new
    coder._encode_new = lambda parts: asked.append(sorted(parts)) or encode_new(parts)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 5)
    assert [coder.encode(t).tolist() for t in texts] == want
    assert asked == [[" three", " two", "one"], [" five", " four", " six", "two"],
                     [long, "six"], [long]]


def test_vocabularies_without_all_bytes_are_refused():
    with pytest.raises(ValueError):
        ByteBpe({b"a": 0})
