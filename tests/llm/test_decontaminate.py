"""Benchmark items in documents against brute force.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from adlens.llm import decontaminate
from adlens.llm.common import with_row_ids
from tests.llm.test_corpus import frame, prose


def elements(words):
    """Five-word shingles, each repeat being an element of its own."""
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    return {(r, runs[:i].count(r)) for i, r in enumerate(runs)}


def similarity(a, b):
    a, b = elements(a), elements(b)
    return len(a & b) / len(a | b)


def test_every_similar_window_is_found(spark, monkeypatch):
    monkeypatch.setattr("adlens.llm.common.BROADCAST_ROWS", 10)  # so that joins shuffle
    rng = random.Random(12)
    items = [prose(300 + i, rng.randint(5, 40)).split() for i in range(25)]
    items += [items[0][:-1] + ["other"], ["a", "b"] * 12]
    texts = []
    for i in range(120):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, 3)):  # changed words
            words[rng.randrange(len(words))] = "new"
        texts.append(prose(600 + i, rng.randint(0, 9)).split() + words
                     + prose(800 + i, rng.randint(0, 9)).split())
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
            for at in range(len(text) - len(item) + 1)
            if similarity(text[at:at + len(item)], item) >= 0.8}
    got = decontaminate.find_items(
        with_row_ids(frame(spark, [" ".join(t) for t in texts])),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                              "item_id long, text string")).where("doc_id is not null").collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert want <= found
    for r in got:  # a window may also be cut off by the end of its document
        window = texts[r.doc_id][r.first_word:r.first_word + r.n_words]
        assert abs(similarity(window, items[r.item_id]) - r.similarity) < 1e-9
        assert r.similarity >= 0.8


def test_blocks_find_all_fingerprints_within_the_radius(spark):
    rng = random.Random(13)
    masks = decontaminate._block_masks(decontaminate.RADIUS)
    assert sum(m % (1 << 64) for m in masks) == (1 << 64) - 1
    for _ in range(2_000):
        differing = sum(1 << b for b in rng.sample(range(64), decontaminate.RADIUS))
        assert any(differing & (m % (1 << 64)) == 0 for m in masks)
    votes = [rng.getrandbits(64) - (1 << 63) for _ in range(9)]
    want = sum(1 << b for b in range(64) if sum(v >> b & 1 for v in votes) > 4)
    got = spark.createDataFrame([(votes,)], "v array<long>").select(
        decontaminate.fingerprint(F.col("v"))).first()[0]
    assert got % (1 << 64) == want


def test_short_items_match_word_by_word(spark):
    docs = frame(spark, ["The Cat, sat!", "cat the sat", "a cat sat the cat sat down", ""])
    items = [(1, "the cat sat"), (2, "cat"), (3, "the cat sat"), (4, "..."), (None, "cat")]
    got = decontaminate.find_items(with_row_ids(docs), spark.createDataFrame(
        items, "item_id long, text string")).where("doc_id > 0").collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in got) == [
        (1, 2, 0), (2, 1, 3), (2, 2, 1), (2, 2, 4), (2, 3, 3)]
