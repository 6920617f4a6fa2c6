"""Nearest neighbours by inner product with vantage-point trees.

Vectors get one more coordinate that makes them equally long, so the largest
inner product becomes the smallest angle, for which the triangle inequality
holds.  The added coordinate must not outweigh the others, so only vectors
whose lengths differ by a factor of two at most are made equally long.

A bounded sample of vectors serves as centres of cells, and every vector joins
the cell of its nearest centre.  Each query first searches the cells nearest to
it.  Its lowest result then tells which other cells can hold a better one; no
other cell sees the query.  A cell is stored in shards of bounded size.

Every shard builds a tree: an inner node splits its vectors by their distance
to a vantage point, and a search skips a side that the triangle inequality rules
out.  With pruning factor 1, the default, the search is exact; a larger factor
skips more cells and nodes and may miss some neighbours.

Equal vectors are stored once with their smallest ids, as many as a result
can hold, so a vector repeated any number of times costs no more than that.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import if_small, saved

# Vectors per cell on average, while there are at most so many centres for a length class.
CELL_ROWS, MOST_CENTRES = 4_096, 2_048
# Distinct vectors per tree, queries searched together, vectors per leaf.
SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 16_384, 8_192, 256
PRUNING = 1.0
# Rounding of angles and of scores, by which bounds are widened.
ANGLE_ERROR, SCORE_ERROR = 1e-7, 1e-12
# Components multiplied at a time.
STEP = 1 << 22


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, also where squares would overflow or vanish."""
    largest = np.abs(vectors).max(axis=1)
    return largest * np.sqrt(((vectors / largest[:, None]) ** 2).sum(axis=1))


def length_class(vectors: np.ndarray) -> np.ndarray:
    """The power of two just above each vector's length."""
    return np.frexp(_lengths(vectors))[1]


def equally_long(vectors: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
    """``vectors`` divided by ``radius``, with a coordinate that makes them of length 1."""
    scaled = vectors / np.reshape(radius, (-1, 1))
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1), 0))])


def products(vectors: np.ndarray, rows: np.ndarray, queries: np.ndarray, asked: np.ndarray
             ) -> np.ndarray:
    """Inner products of pairs, each summed in the same order, so equal pairs tie exactly."""
    out, step = np.empty(len(rows)), max(1, STEP // vectors.shape[1])
    for start in range(0, len(rows), step):
        part = slice(start, start + step)
        out[part] = (vectors[rows[part]] * queries[asked[part]]).sum(axis=1)
    return out


@dataclass
class Node:
    """Rows ``[start, end)`` of the tree's order, split at a distance from ``vantage``."""

    start: int
    end: int
    vantage: np.ndarray | None = None
    inner: tuple[Node, float, float] | None = None  # side, nearest and farthest distance
    outer: tuple[Node, float, float] | None = None


class VantagePointTree:
    """A tree over the rows of ``vectors`` that finds the largest inner products.

    Of equal products the vector with the smallest of ``names`` comes first.
    """

    def __init__(self, vectors: np.ndarray, names: np.ndarray, leaf_rows: int = LEAF_ROWS,
                 seed: int = 3) -> None:
        self.vectors, self.names = vectors, names
        self.radius = 2.0 ** length_class(vectors).max()
        self.points = equally_long(vectors, self.radius)
        self.order = np.arange(len(vectors))
        self.leaf_rows, self.rng = leaf_rows, np.random.default_rng(seed)
        self.root = self._build(0, len(vectors))

    def _build(self, start: int, end: int) -> Node:
        node = Node(start, end)
        if end - start <= self.leaf_rows:
            return node
        rows = self.order[start:end]
        node.vantage = self.points[rows[self.rng.integers(len(rows))]]
        away = np.sqrt(((self.points[rows] - node.vantage) ** 2).sum(axis=1))
        by_distance = np.argsort(away, kind="stable")
        self.order[start:end], away = rows[by_distance], away[by_distance]
        half = (end - start) // 2
        node.inner = (self._build(start, start + half), away[0], away[half - 1])
        node.outer = (self._build(start + half, end), away[half], away[-1])
        return node

    def search(self, queries: np.ndarray, k: int, pruning: float = PRUNING,
               least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` best vectors found for each query.

        Products below ``least`` are of no interest and may be left out.
        Places that stay free hold row -1.
        """
        self.queries, self.reach = queries, _lengths(queries) * self.radius
        self.unit = np.column_stack([queries / _lengths(queries)[:, None], np.zeros(len(queries))])
        self.least = np.full(len(queries), -np.inf) if least is None else least
        self.best = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), -1)
        self.first_leaf = np.full(len(queries), -1)
        everyone = np.arange(len(queries))
        # The leaf that each query falls into gives a first bound.
        self._visit(self.root, everyone, None)
        self._visit(self.root, everyone, pruning)
        return self.rows, self.best

    def _bound(self, active: np.ndarray) -> np.ndarray:
        """The product that a vector must reach to be among the best."""
        return (np.maximum(self.best[active, -1], self.least[active])
                - SCORE_ERROR * self.reach[active])

    def _visit(self, node: Node, active: np.ndarray, pruning: float | None) -> None:
        """Search below ``node``; without ``pruning`` only the nearer side of each query."""
        if not len(active):
            return
        if node.vantage is None:
            self._scan(node, active, pruning is None)
            return
        away = np.sqrt(((self.unit[active] - node.vantage) ** 2).sum(axis=1))
        middle = (node.inner[2] + node.outer[1]) / 2
        if pruning is None:
            self._visit(node.inner[0], active[away <= middle], None)
            self._visit(node.outer[0], active[away > middle], None)
            return
        for side, low, high in (node.inner, node.outer):
            # No vector of this side can be nearer than this.
            gap = np.maximum(low - away, away - high)
            reach = np.sqrt(np.maximum(2 - 2 * self._bound(active) / self.reach[active], 0))
            self._visit(side, active[gap * pruning <= reach + ANGLE_ERROR], pruning)

    def _scan(self, leaf: Node, active: np.ndarray, first: bool) -> None:
        if first:
            self.first_leaf[active] = leaf.start
        else:
            active = active[self.first_leaf[active] != leaf.start]
            if not len(active):
                return
        k, rows = self.best.shape[1], self.order[leaf.start:leaf.end]
        near = self.queries[active] @ self.vectors[rows].T
        bound = self._bound(active)
        if len(rows) > k:  # the k-th best of this leaf is a bound as well
            own = -np.partition(-near, k - 1, axis=1)[:, k - 1]
            bound = np.maximum(bound, own - SCORE_ERROR * self.reach[active])
        who, which = np.nonzero(near >= bound[:, None])
        scores = products(self.vectors, rows[which], self.queries, active[who])
        # The new ones and those found before, best first for each query.
        who = np.append(who, np.repeat(np.arange(len(active)), k))
        which = np.append(rows[which], self.rows[active].ravel())
        scores = np.append(scores, self.best[active].ravel())
        order = np.lexsort((np.where(which < 0, 0, self.names[which]), -scores, who))
        who, which, scores = who[order], which[order], scores[order]
        counts = np.bincount(who, minlength=len(active))
        top = (np.cumsum(counts) - counts)[:, None] + np.arange(k)
        self.best[active], self.rows[active] = scores[top], which[top]


@dataclass
class Cells:
    """Cells of all vectors with as many components, one for each centre.

    ``far`` is the largest angle between a centre and a vector of its cell.
    """

    numbers: np.ndarray
    powers: np.ndarray
    centres: np.ndarray
    rows: np.ndarray | None = None
    far: np.ndarray | None = None

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and its angle to the centre."""
        powers = length_class(vectors)
        near = equally_long(vectors, 2.0 ** powers) @ self.centres.T
        near[powers[:, None] != self.powers] = -2
        best = near.argmax(axis=1)
        return self.numbers[best], np.arccos(np.clip(near[np.arange(len(best)), best], -1, 1))

    def first(self, query: np.ndarray, k: int) -> np.ndarray:
        """Which cells a query searches first: the nearest ones that hold ``k`` vectors."""
        nearest = np.argsort(-(self.centres[:, :-1] @ query) * 2.0 ** self.powers, kind="stable")
        enough = np.searchsorted(np.cumsum(self.rows[nearest]), k) + 1
        return np.isin(np.arange(len(nearest)), nearest[:enough])

    def better(self, query: np.ndarray, least: float, pruning: float) -> np.ndarray:
        """Which cells can hold a vector whose product with the query reaches ``least``."""
        length = _lengths(query[None])[0]
        angle = np.arccos(np.clip(self.centres[:, :-1] @ (query / length), -1, 1))
        gap = np.maximum(angle - self.far - ANGLE_ERROR, 0) * pruning
        reach = length * 2.0 ** self.powers
        return np.cos(np.minimum(gap, np.pi)) * reach >= least - SCORE_ERROR * reach


def _usable(vector: Column) -> Column:
    """Neither NULL nor zero, and without NULL or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _placed(index: DataFrame) -> tuple[DataFrame, dict[int, Cells]]:
    """``index`` with a ``cell`` and a ``shard`` of it, and the cells by number of components."""
    @F.pandas_udf("int")
    def power(vectors: pd.Series) -> pd.Series:
        out = pd.Series(0, index=vectors.index, dtype="int32")
        for _, alike in vectors.groupby(vectors.map(len)):
            out[alike.index] = length_class(np.stack(alike))
        return out

    centres = min(MOST_CENTRES, max(1, index.count() // CELL_ROWS))
    by_class = Window.partitionBy(F.size("embedding"), "power").orderBy(F.xxhash64("embedding"))
    drawn = (index.select("embedding", power("embedding").alias("power"))
             .withColumn("place", F.row_number().over(by_class))
             .where(F.col("place") <= centres).select("embedding", "power").collect())
    cells, number = {}, 0
    for size in sorted({len(r["embedding"]) for r in drawn}):
        vectors = np.array([r["embedding"] for r in drawn if len(r["embedding"]) == size])
        powers = length_class(vectors)
        cells[size] = Cells(number + np.arange(len(vectors)), powers,
                            equally_long(vectors, 2.0 ** powers))
        number += len(vectors)

    @F.pandas_udf("cell int, angle double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"cell": 0, "angle": 0.0}, index=vectors.index)
        for size, alike in vectors.groupby(vectors.map(len)):
            out.loc[alike.index, "cell"], out.loc[alike.index, "angle"] = cells[size].place(
                np.stack(alike))
        return out.astype({"cell": "int32"})

    placed = saved(index.withColumn("at", place("embedding")).select("ids", "embedding", "at.*"),
                   "placed-vectors")
    sizes = {r["cell"]: r for r in placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("angle").alias("far")).collect()}  # one for each centre
    for group in cells.values():
        group.rows = np.array([sizes[c]["n"] if c in sizes else 0 for c in group.numbers])
        group.far = np.array([sizes[c]["far"] if c in sizes else -10.0 for c in group.numbers])
    return placed.drop("angle"), cells


def _search_cells(targets: DataFrame, placed: DataFrame, k: int, pruning: float) -> DataFrame:
    """The best ``k`` of each query in every shard of the cells that it is sent to.

    ``targets`` has ``vec_id, embedding, least, cells``.
    """
    shards = saved(placed.groupBy("cell").agg(
        F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards")), "vector-shards")
    sent = saved(targets.withColumn("cell", F.explode("cells")).drop("cells"), "sent-queries")
    plan = if_small(saved(sent.groupBy("cell").agg(
        F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks")).join(shards, "cell"),
        "search-plan"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        parts = {"shard": F.col("shards"), "block": F.col("blocks")}
        return (df.join(plan, "cell")
                .withColumn(own, F.pmod(F.xxhash64("embedding"), parts[own]).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), parts[other] - 1)))
                .drop("shards", "blocks"))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(stored):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        points, wanted = np.stack(stored["embedding"]), np.stack(asked["embedding"])
        ids = stored["ids"].to_numpy()
        # One more than k, as a query's own vector may be among them.
        rows, scores = VantagePointTree(points, np.array([i[0] for i in ids])).search(
            wanted, min(k + 1, len(points)), pruning, asked["least"].to_numpy())
        found = pd.DataFrame({"query_id": np.repeat(asked["vec_id"].to_numpy(), rows.shape[1]),
                              "vec_id": ids[rows.ravel()], "score": scores.ravel()})
        found = found[rows.ravel() >= 0].explode("vec_id").astype({"vec_id": "int64"})
        found = found[found["vec_id"] != found["query_id"]]
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    keys = ["cell", "shard", "block"]
    return saved(dealt(sent, "block", "shard").groupBy(*keys).cogroup(
        dealt(placed, "shard", "block").groupBy(*keys)).applyInPandas(
            search, "query_id long, vec_id long, score double"), "found-neighbours")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query; an id stored with several vectors counts by its best."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, pruning: float = PRUNING
            ) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query, by inner product in double precision.

    Both frames have ``vec_id`` and ``embedding``.  Returns ``query_id, rank,
    vec_id, score``, ranks from 1 and ties to the smaller id.  A query never
    finds its own id.  Rows without an id or a usable vector take no part,
    repeated rows count once, vectors of another length are not compared, and
    an id with several vectors is searched by the smallest.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")
                         ).where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))

    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    placed, cells = _placed(saved(
        clean(vectors).withColumn("copy", F.dense_rank().over(by_id))
        .where(F.col("copy") <= k + 1).groupBy("embedding")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids")), "vector-index"))
    asked = saved(clean(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
                  "vector-queries")

    def sent(choose: Callable[[Cells, np.ndarray, float], np.ndarray]) -> Column:
        """The cells that ``choose`` names for a query and its lowest product so far."""
        @F.pandas_udf("array<int>")
        def chosen(embedding: pd.Series, least: pd.Series) -> pd.Series:
            return pd.Series([cells[len(q)].numbers[choose(cells[len(q)], q, low)]
                              if len(q) in cells else [] for q, low in zip(embedding, least)],
                             dtype=object)
        return chosen("embedding", "least")

    nothing = F.lit(float("-inf"))
    first = _search_cells(asked.withColumn("least", nothing).withColumn(
        "cells", sent(lambda c, q, low: c.first(q, k + 1))), placed, k, pruning)
    lowest = _best(first, k).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    rest = asked.join(lowest, "vec_id", "left").withColumn("least", F.coalesce("least", nothing))
    others = _search_cells(rest.withColumn("cells", sent(
        lambda c, q, low: c.better(q, low, pruning) & ~c.first(q, k + 1))), placed, k, pruning)
    return _best(first.unionByName(others), k).select("query_id", "rank", "vec_id", "score")
