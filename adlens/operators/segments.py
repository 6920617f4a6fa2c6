"""Dividing users into segments with similar tag profiles (spherical k-means)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A user stays where another centre is nearer by no more than this cosine.
TOLERANCE = 0.005
MAX_ROUNDS = 200
# Cosines this close to 1 mean equal profiles.
_EQUAL = 1 - 1e-9
# With no more different tags than this, every task holds all centres in memory.
TAGS_IN_MEMORY = 200_000
# Users whose cosines are computed at a time.
_SLICE = 1000


def unit_vectors(profiles: DataFrame) -> DataFrame:
    """``(user_id, tag, x)``: every user's tag weights, scaled to length 1."""
    weight = F.col("weight").cast("double")
    lengths = profiles.groupBy("user_id").agg(F.sqrt(F.sum(weight * weight)).alias("length"))
    return profiles.join(lengths, "user_id").select(
        "user_id", "tag", (weight / F.col("length")).alias("x"))


def _founding_order(own: Column) -> Column:
    """Sorts users at random, those who resemble their centre less likelier first."""
    luck = (F.pmod(F.xxhash64("user_id"), F.lit(1 << 52)) + 1) / float(1 << 52)
    return -F.log(luck) / (1 - own)


def _packed(vectors: DataFrame, tags: DataFrame) -> DataFrame:
    """``(user_id, tags, x)``: one row per user, tags as numbers from 0."""
    numbered = tags.select("tag", (F.row_number().over(Window.orderBy("tag")) - 1).alias("n"))
    return (vectors.join(F.broadcast(numbered), "tag").groupBy("user_id")
            .agg(F.collect_list(F.struct("n", "x")).alias("items"))
            .select("user_id", F.col("items.n").alias("tags"), F.col("items.x").alias("x")))


def _scored(batches: Iterator[pa.RecordBatch], *centres: np.ndarray) -> Iterator[tuple]:
    """Slices of packed users: tags, values and number of tags, and cosines to each of ``centres``.

    ``centres`` have a row for each tag and a column for each segment, of any
    length, or of zeros for an empty one, whose cosine is -1.
    """
    side_by_side = np.hstack(centres)
    lengths = np.linalg.norm(side_by_side, axis=0)
    missing = lengths == 0
    side_by_side /= np.where(missing, 1.0, lengths)
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            users = batch.slice(at, _SLICE)
            tags, x = (users.column(c).flatten().to_numpy() for c in ("tags", "x"))
            sizes = users.column("tags").value_lengths().to_numpy()
            cosines = np.add.reduceat(side_by_side[tags] * x[:, None], np.cumsum(sizes) - sizes)
            cosines[:, missing] = -1.0
            yield users, tags, x, sizes, np.split(cosines, len(centres), axis=1)


def _own(cosines: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return np.take_along_axis(cosines, segment[:, None], axis=1)[:, 0]


def _next_centres(users: DataFrame, before: np.ndarray, now: np.ndarray
                  ) -> tuple[np.ndarray, float]:
    """Summed profiles of the users nearest to each of ``now``, and the largest gain of a move.

    A move leads from the nearest of the centres ``before`` to that of ``now``.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, gain = np.zeros(now.size), 0.0
        for _, tags, x, sizes, (old, new) in _scored(batches, before, now):
            gain = max(gain, (new.max(axis=1) - _own(new, old.argmax(axis=1))).max())
            np.add.at(total, tags * now.shape[1] + np.repeat(new.argmax(axis=1), sizes), x)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(total[place]), pa.array(np.full(len(place), gain))],
            ["place", "total", "gain"])

    found = (users.select("tags", "x").mapInArrow(sums, "place long, total double, gain double")
             .groupBy("place").agg(F.sum("total").alias("total"), F.max("gain").alias("gain"))
             .toArrow())
    centres = np.zeros(now.size)
    centres[found["place"].to_numpy()] = found["total"].to_numpy()
    return centres.reshape(now.shape), max(found["gain"].to_pylist(), default=0.0)


def _assigned(users: DataFrame, before: np.ndarray, now: np.ndarray) -> DataFrame:
    """``(user_id, segment, similarity)``: the nearest of ``before``, and the cosine to it now."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _, _, (old, new) in _scored(batches, before, now):
            segment = old.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("user_id"), pa.array((segment + 1).astype(np.int32)),
                 pa.array(np.minimum(_own(new, segment), 1.0))],
                ["user_id", "segment", "similarity"])
    return users.mapInArrow(rows, "user_id string, segment int, similarity double")


def _with_founders(users: DataFrame, before: np.ndarray, now: np.ndarray) -> np.ndarray | None:
    """The centres ``now`` with a user moved to each empty one; None if no user differs."""
    empty = np.flatnonzero(~now.any(axis=0))
    if not len(empty):
        return None
    chosen = {r.user_id: (s, r.segment - 1) for s, r in zip(
        empty, _assigned(users, before, now).where(F.col("similarity") < _EQUAL)
        .orderBy(_founding_order(F.col("similarity")), "user_id").limit(len(empty)).collect())}
    if not chosen:
        return None
    centres = now.copy()
    for user in users.where(F.col("user_id").isin(list(chosen))).collect():
        to, left = chosen[user.user_id]
        centres[user.tags, to] = user.x
        centres[user.tags, left] -= user.x
    # What rounding leaves of a tag whose users have all gone is no part of a centre.
    return np.where(centres > 1e-12 * now, centres, 0.0)


def _segment_in_memory(users: DataFrame, tags: int, k: int, tolerance: float, max_rounds: int
                       ) -> DataFrame:
    """``segment_users`` for packed users: a round reads them once and shuffles only centres."""
    before = np.zeros((tags, k))
    before[:, 0] = 1.0  # everyone starts in the first segment
    now, _ = _next_centres(users, before, before)
    for _ in range(max_rounds):
        founded = _with_founders(users, before, now)
        if founded is not None:
            before, (now, _) = founded, _next_centres(users, founded, founded)
            continue
        following, gain = _next_centres(users, before, now)
        if gain <= tolerance:
            return _assigned(users, before, now)
        before, now = now, following
    raise RuntimeError(f"segments did not settle in {max_rounds} rounds")


def segment_users(vectors: DataFrame, k: int, tolerance: float = TOLERANCE,
                  max_rounds: int = MAX_ROUNDS, tags_in_memory: int = TAGS_IN_MEMORY) -> DataFrame:
    """``(user_id, segment, similarity)`` with segments 1 to ``k``.

    ``vectors`` comes from ``unit_vectors`` and should be a written table, as
    every round reads it.  A segment's centre is the mean of its users.  Rounds
    move users to the nearest centre until none is nearer than the own one by
    more than ``tolerance``.  An empty segment starts again from one user,
    chosen at random but likelier the less it resembles its centre (as
    k-means++ chooses); it stays empty only if there are too few different
    profiles.  Raises ``RuntimeError`` if ``max_rounds`` do not suffice.

    With more than ``tags_in_memory`` different tags, users and centres are
    joined in every round, which takes much longer but needs no such memory.
    """
    tags = vectors.select("tag").where(F.col("tag").isNotNull()).distinct().checkpoint()
    different = tags.count()
    if different <= tags_in_memory:
        return _segment_in_memory(_packed(vectors, tags).checkpoint(), different, k, tolerance,
                                  max_rounds)
    return _segment_by_joins(vectors, k, tolerance, max_rounds)


def _compare(vectors: DataFrame, users: DataFrame, k: int) -> tuple[DataFrame, list[int]]:
    """Each user's cosine to the centre of the own and of the nearest segment; empty segments."""
    sums = [F.sum(F.when(F.col("segment") == s, F.col("x")).otherwise(0.0)).alias(f"c{s}")
            for s in range(k)]
    centres = vectors.join(users, "user_id").groupBy("tag").agg(*sums).checkpoint()
    lengths = centres.agg(*[F.sqrt(F.sum(F.col(f"c{s}") ** 2)) for s in range(k)]).first()
    cosines = [F.sum(F.col("x") * F.col(f"c{s}")) / lengths[s] if lengths[s] else F.lit(-1.0)
               for s in range(k)]
    near = vectors.join(centres, "tag").groupBy("user_id").agg(F.array(*cosines).alias("cosines"))
    compared = users.join(near, "user_id").select(
        "user_id", "segment", F.get("cosines", F.col("segment")).alias("own"),
        F.array_max("cosines").alias("best"),
        (F.array_position("cosines", F.array_max("cosines")) - 1).cast("int").alias("nearest"))
    return compared.checkpoint(), [s for s in range(k) if not lengths[s]]


def _segment_by_joins(vectors: DataFrame, k: int, tolerance: float, max_rounds: int) -> DataFrame:
    """``segment_users`` for any number of different tags."""
    users = vectors.select("user_id").distinct().withColumn("segment", F.lit(0))
    for _ in range(max_rounds):
        compared, empty = _compare(vectors, users, k)
        founders = []
        if empty:
            founders = [r[0] for r in compared.where(F.col("own") < _EQUAL)
                        .orderBy(_founding_order(F.col("own")), "user_id")
                        .limit(len(empty)).select("user_id").collect()]
        if not founders and compared.where(
                F.col("best") - F.col("own") > tolerance).isEmpty():
            return compared.select("user_id", (F.col("segment") + 1).alias("segment"),
                                   F.least("own", F.lit(1.0)).alias("similarity"))
        segment = F.when(F.col("best") - F.col("own") > 1e-9, F.col("nearest")).otherwise(
            F.col("segment"))
        for s, founder in zip(empty, founders):
            segment = F.when(F.col("user_id") == founder, s).otherwise(segment)
        users = compared.select("user_id", segment.alias("segment"))
    raise RuntimeError(f"segments did not settle in {max_rounds} rounds")
