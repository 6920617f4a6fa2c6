import numpy as np
import pytest

from adlens.operators.segments import segment_users, unit_vectors
from adlens.plans.audience import audience_segments


def _check(profiles, found, k):
    """Every user is nearest to the own centre, by plain numpy over all users and tags."""
    tags = {t: i for i, t in enumerate(sorted({p.tag for p in profiles}))}
    users = {r.user_id: i for i, r in enumerate(found)}
    assert len(users) == len(found) and {p.user_id for p in profiles} == set(users)
    x = np.zeros((len(users), len(tags)))
    for p in profiles:
        x[users[p.user_id], tags[p.tag]] = p.weight
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    segment = np.array([r.segment for r in found])
    used = sorted(set(segment))
    assert set(used) <= set(range(1, k + 1))
    centres = np.stack([x[segment == s].mean(0) for s in used])
    cosines = x @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
    own = cosines[np.arange(len(x)), [used.index(s) for s in segment]]
    assert (cosines.max(1) - own).max() <= 0.01
    assert np.allclose(own, [r.similarity for r in found])
    return len(used)


def test_users_are_in_their_nearest_segment(spark, sf_mid, tmp_out):
    found = audience_segments(spark, sf_mid, tmp_out).collect()
    profiles = spark.read.parquet(f"{tmp_out}/user_profiles").collect()
    assert _check(profiles, found, 8) == 8


@pytest.mark.parametrize("different, k, used", [(3, 3, 3), (2, 3, 2), (1, 3, 1), (0, 3, 0)])
def test_copies_of_few_profiles(spark, different, k, used):
    rows = [(f"u{i}", f"T{i % different}", 1 + i) for i in range(9)] if different else []
    profiles = spark.createDataFrame(rows, "user_id string, tag string, weight long")
    found = segment_users(unit_vectors(profiles), k).collect()
    assert (_check(profiles.collect(), found, k) if rows else len(found)) == used


def _random_profiles(spark):
    rng = np.random.default_rng(5)
    rows = {(f"u{u}", f"T{(u % 4) * 6 + t}"): int(rng.integers(1, 9))
            for u in range(200) for t in rng.integers(0, 9, 5)}
    return spark.createDataFrame([(*key, w) for key, w in rows.items()],
                                 "user_id string, tag string, weight long")


@pytest.mark.parametrize("tags_in_memory", [0, 1000])
def test_any_number_of_tags(spark, tags_in_memory):
    profiles = _random_profiles(spark)
    found = segment_users(unit_vectors(profiles), 4, tags_in_memory=tags_in_memory).collect()
    assert _check(profiles.collect(), found, 4) == 4


def test_rounds_do_not_join_profiles_again(spark, monkeypatch):
    vectors = unit_vectors(_random_profiles(spark))
    kind, joins = type(vectors), []
    join = kind.join
    monkeypatch.setattr(kind, "join", lambda *args: joins.append(args) or join(*args))
    segment_users(vectors, 4)
    assert len(joins) == 1
