"""Nearest neighbours against brute force, on made-up vectors."""

import numpy as np
import pytest

from adlens.llm import neighbours


def brute_force(vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    return [int(i) for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:k]


def found(df):
    out = {}
    for row in df.orderBy("query_id", "rank").collect():
        out.setdefault(row.query_id, []).append(row.vec_id)
    return out


def test_equal_products_go_to_the_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 150)
    rng = np.random.default_rng(9)
    vectors = np.column_stack([np.ones(1_000), rng.normal(size=(1_000, 5))])
    rows = [(int(i), vectors[i].tolist()) for i in rng.permutation(1_000)]
    df = spark.createDataFrame(rows + [(5_000, [2.0] + [0.0] * 5)],
                               "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id = 5000"), 20)
    assert found(got) == {5_000: list(range(20))}
    assert {r.score for r in got.collect()} == {2.0}


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_queries_reach_only_cells_that_can_help(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 70)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 9)
    sent = []
    search = neighbours._search_cells
    monkeypatch.setattr(neighbours, "_search_cells", lambda targets, placed, *rest: (
        sent.append((sum(len(r.cells) for r in targets.collect()),
                     placed.select("cell").distinct().count())), search(targets, placed, *rest))[1])
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 8)) * 4
    vectors = centres[rng.integers(0, 12, 3_000)] + spread * rng.normal(size=(3_000, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>")
    got = found(neighbours.nearest(df, df.where("vec_id % 50 = 0"), 10))
    assert got == {q: brute_force(vectors, q, 10) for q in range(0, 3_000, 50)}
    if spread < 1:  # well-separated groups
        assert sum(n for n, _ in sent) < 0.4 * 60 * sent[0][1]
