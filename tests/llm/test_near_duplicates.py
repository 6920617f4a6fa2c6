"""Clusters that are taken apart, against brute force.  All texts are made up for the tests."""

import numpy as np

from adlens.llm import near_duplicates
from adlens.llm.common import with_row_ids
from tests.llm.test_corpus import frame, prose


def test_work_for_a_chain_grows_with_its_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 8_000)
    verified = []
    pairs = near_duplicates._units
    monkeypatch.setattr(near_duplicates, "_units", lambda *args: (
        verified.append(pairs(*args).groupBy("band", "code").count().collect()), pairs(*args))[1])
    words = prose(21, 2_600).split()
    # Each text shares nine tenths of its words with the next one, and the ends share none.
    texts = [" ".join(words[i * 8:i * 8 + 100]) for i in range(300)]
    tight = prose(22, 120).split()  # a dense group of 40 texts
    texts += [" ".join(tight[:3 * i] + ["changed"] + tight[3 * i + 1:]) for i in range(40)]
    docs = frame(spark, texts)
    sets = [set(near_duplicates.shingles(r.text).tolist()) for r in docs.collect()]
    links = sorted(sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)
                       if j != i and a and b) for i, a in enumerate(sets))
    got = near_duplicates.near_duplicates(with_row_ids(docs)).toPandas()
    assert sorted(got.n_links) == links
    classes = got.groupby("class_id").size()
    assert classes[0] == 302 and classes[300] == 40
    sizes = np.array([r["count"] for r in verified[0] if r.band >= 0])
    assert len(sizes) and (sizes ** 2).sum() < 300 ** 2 / 4
    assert [r["count"] for r in verified[0] if r.band < 0] == [40]
