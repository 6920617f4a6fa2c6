"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Components become integers, so codes do not depend on the order of additions.
Every part position has a codebook of its own, improved by Lloyd's rounds:
assign all parts to their nearest entries, then move each entry to the mean of
its parts.

The nearest entries are found with two trees, one over the parts and one over
the entries.  Bounds on the distances between two boxes rule out pairs of
nodes, and so does an entry that is nearer to all of a box than another one.
Where one entry is left for a node, all its parts are assigned at once by their
cached sum; only leaves that stay uncertain compare single parts.

The trees over the parts do not change between rounds.  They are built once
for every few thousand vectors and stored; each round reads them, and only the
sums for each entry leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import if_small, ranges, saved

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
# Vectors whose parts share a tree, and parts in a leaf at most.
TREE_ROWS, LEAF_ROWS = 4_096, 16
# Single comparisons of parts and entries made at a time.
STEP = 1 << 21
# Larger integers count as this one, so that sums of squares cannot overflow.
LARGEST = 1 << 28


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """``floor(256 * x)`` of every component."""
    return np.clip(np.floor(SCALE * vectors.astype(np.float64)), -LARGEST, LARGEST
                   ).astype(np.int64)


def _edges(rows: int, depth: int) -> np.ndarray:
    """Bounds of the ``2**depth`` nodes that ``rows`` are halved into."""
    edges = np.array([0, rows])
    for _ in range(depth):
        middle = (edges[:-1] + edges[1:]) // 2
        edges = np.append(np.column_stack([edges[:-1], middle]).ravel(), rows)
    return edges


def _depth(rows: int, leaf: int) -> int:
    """Halvings until no node holds more than ``leaf`` of ``rows``."""
    depth = 0
    while -(-rows >> depth) > leaf:
        depth += 1
    return depth


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Order of ``points[set, row, place]`` in which every node of a tree is a range.

    Each node is halved along its widest side.  All sets have as many rows.
    """
    sets, rows, _ = points.shape
    order = np.broadcast_to(np.arange(rows), (sets, rows)).copy()
    for depth in range(_depth(rows, leaf)):
        edges = _edges(rows, depth)
        sorted_points = np.take_along_axis(points, order[:, :, None], axis=1)
        wide = (np.maximum.reduceat(sorted_points, edges[:-1], axis=1)
                - np.minimum.reduceat(sorted_points, edges[:-1], axis=1)).argmax(axis=2)
        node = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        along = np.take_along_axis(sorted_points, wide[:, node, None], axis=2)[:, :, 0]
        order = np.take_along_axis(order, np.lexsort(
            (along, np.broadcast_to(node, along.shape)), axis=1), axis=1)
    return order


class Boxes:
    """Bounding boxes, sums and sizes of all nodes over points in tree order, by depth."""

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        rows = points.shape[1]
        starts = _edges(rows, _depth(rows, leaf))[:-1]
        self.low = [np.minimum.reduceat(points, starts, axis=1)]
        self.high = [np.maximum.reduceat(points, starts, axis=1)]
        self.sums = [np.add.reduceat(points, starts, axis=1)]
        while self.low[0].shape[1] > 1:  # a node from its two halves
            self.low.insert(0, np.minimum(self.low[0][:, ::2], self.low[0][:, 1::2]))
            self.high.insert(0, np.maximum(self.high[0][:, ::2], self.high[0][:, 1::2]))
            self.sums.insert(0, self.sums[0][:, ::2] + self.sums[0][:, 1::2])


class Assignment:
    """The nearest entry of every part, with the sums and counts of each entry's parts.

    ``points[set, row, place]`` are in tree order, ``books[set, entry, place]``
    in the order of their codes.  Of equally near entries the first is taken.
    """

    def __init__(self, points: np.ndarray, books: np.ndarray) -> None:
        sets, rows, places = points.shape
        self.points, self.entries = points, books.shape[1]
        # Copies of the last entry fill the tree up; as later ones of equals they never win.
        room = 1 << _depth(self.entries, 1)
        filled = books[:, np.minimum(np.arange(room), self.entries - 1)]
        self.entry_order = np.where((order := tree_order(filled, 1)) < self.entries, order,
                                    self.entries - 1)
        self.filled = np.take_along_axis(filled, order[:, :, None], axis=1)
        self.codes = np.zeros((sets, rows), dtype=np.int64)
        self.sums = np.zeros((sets * self.entries, places), dtype=np.int64)
        self.counts = np.zeros(sets * self.entries, dtype=np.int64)
        self.compared = 0
        self._descend(Boxes(points, LEAF_ROWS), Boxes(self.filled, 1))

    def _descend(self, parts: Boxes, books: Boxes) -> None:
        sets, rows, _ = self.points.shape
        of = np.arange(sets)  # the set, part node and entry node of every pair that is left
        node, entry = np.zeros(sets, dtype=np.int64), np.zeros(sets, dtype=np.int64)
        last_part, last_entry = len(parts.low) - 1, len(books.low) - 1
        for depth in range(max(last_part, last_entry) + 1):
            at, beside = min(depth, last_part), min(depth, last_entry)
            if depth:
                halves = [[0, 1] if depth <= last else [0] for last in (last_part, last_entry)]
                n, e = (np.array(h) for h in zip(*[(a, b) for a in halves[0] for b in halves[1]]))
                of = np.repeat(of, len(n))
                node = (node[:, None] * len(halves[0]) + n).ravel()
                entry = (entry[:, None] * len(halves[1]) + e).ravel()
                together = np.argsort(of * (1 << at) + node, kind="stable")
                of, node, entry = of[together], node[together], entry[together]
            low, high = parts.low[at][of, node], parts.high[at][of, node]
            entry_low, entry_high = books.low[beside][of, entry], books.high[beside][of, entry]
            apart = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
            least = (apart ** 2).sum(axis=1)
            most = (np.maximum(entry_high - low, high - entry_low) ** 2).sum(axis=1)
            begins = np.flatnonzero(np.diff(of * (1 << at) + node, prepend=-1))
            sizes = np.diff(np.append(begins, len(of)))
            bound = np.repeat(np.minimum.reduceat(most, begins), sizes)
            kept = least <= bound
            if beside == last_entry:
                # Single entries: one is also ruled out if another is nearer to the whole box.
                pairs = np.arange(len(of))
                rival = entry_low[np.repeat(np.minimum.reduceat(
                    np.where(most == bound, pairs, len(pairs)), begins), sizes)]
                corner = np.where(rival > entry_low, low, high)
                kept &= ((corner - rival) ** 2 - (corner - entry_low) ** 2).sum(axis=1) >= 0
            left = np.repeat(np.add.reduceat(kept.astype(np.int64), begins), sizes)
            if beside == last_entry:
                sure = kept & (left == 1)
                self._assign_nodes(parts, at, of[sure], node[sure], entry[sure])
                kept &= ~sure
            of, node, entry = of[kept], node[kept], entry[kept]
            if not len(of):
                return
        self._compare(of, node, entry, _edges(rows, last_part))

    def _assign_nodes(self, parts: Boxes, depth: int, of: np.ndarray, node: np.ndarray,
                      entry: np.ndarray) -> None:
        rows = self.points.shape[1]
        edges = _edges(rows, depth)
        code, sizes = self.entry_order[of, entry], np.diff(edges)[node]
        self.codes.ravel()[ranges(of * rows + edges[node], sizes)] = np.repeat(code, sizes)
        np.add.at(self.sums, of * self.entries + code, parts.sums[depth][of, node])
        np.add.at(self.counts, of * self.entries + code, sizes)

    def _compare(self, of: np.ndarray, node: np.ndarray, entry: np.ndarray, edges: np.ndarray
                 ) -> None:
        """Compare every part of the nodes with the entries that are left for it."""
        rows = self.points.shape[1]
        begins = np.flatnonzero(np.diff(of * len(edges) + node, prepend=-1))
        choices = np.diff(np.append(begins, len(of)))
        sizes = np.diff(edges)[node[begins]]
        # One line for each part, with the pairs of its node.
        part = ranges(of[begins] * rows + edges[node[begins]], sizes)
        first, choices = np.repeat(begins, sizes), np.repeat(choices, sizes)
        points, books = self.points.reshape(-1, self.points.shape[2]), self.filled
        step = max(1, STEP // int(choices.max()))
        for start in range(0, len(part), step):
            mine, n = part[start:start + step], choices[start:start + step]
            pair = ranges(first[start:start + step], n)
            self.compared += len(pair)
            away = sum((np.repeat(points[mine, i], n) - books[of[pair], entry[pair], i]) ** 2
                       for i in range(points.shape[1]))
            starts = np.cumsum(n) - n
            nearest = away == np.repeat(np.minimum.reduceat(away, starts), n)
            code = np.minimum.reduceat(np.where(nearest, self.entry_order[of[pair], entry[pair]],
                                                self.entries), starts)
            self.codes.ravel()[mine] = code
            book = mine // rows * self.entries + code
            np.add.at(self.sums, book, points[mine])
            np.add.at(self.counts, book, 1)


def _usable(vector: Column, parts: int) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & (F.size(vector) > 0) & (F.size(vector) % parts == 0)


def first_entries(vectors: DataFrame, entries: int) -> np.ndarray:
    """The vectors with the ``entries`` smallest ids, one for each id, in the order of ids."""
    found, named = {}, vectors.where(F.col("vec_id").isNotNull())
    while len(found) < entries:
        rows = (named.where(F.col("vec_id") > max(found)) if found else named).select(
            "vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
        if not rows:
            break
        for row in rows:
            if len(found) < entries and len(row["embedding"]) == len(
                    next(iter(found.values()), row["embedding"])):
                found.setdefault(row["vec_id"], row["embedding"])
        if rows[-1]["vec_id"] not in found:  # only vectors of another length are left here
            named = named.where(F.size("embedding") == len(next(iter(found.values()))))
    return np.array(list(found.values()), dtype=np.float64)


def _stored_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Up to ``TREE_ROWS`` vectors a row: ids, labels, and the parts in tree order."""
    types = dict(vectors.dtypes)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), TREE_ROWS):
                batch = whole.slice(start, TREE_ROWS)
                flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
                points = to_integers(flat).reshape(len(batch), parts, -1).transpose(1, 0, 2)
                order = tree_order(points, LEAF_ROWS)
                points = np.take_along_axis(points, order[:, :, None], axis=1)
                ends = pa.array([0, len(batch)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, batch.column(c)) for c in ("vec_id", "label")]
                    + [pa.array([a.astype("<i4").tobytes()], pa.binary())
                       for a in (order, points)], ["vec_id", "label", "order", "points"])

    return saved(vectors.mapInArrow(
        build, f"vec_id array<{types['vec_id']}>, label array<{types['label']}>, "
               "order binary, points binary"), "vector-trees")


def _trees(batches: Iterator[pa.RecordBatch], parts: int
           ) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(len(batch)):
            ids, labels = (batch.column(c)[i].values for c in ("vec_id", "label"))
            order, points = (np.frombuffer(batch.column(c)[i].as_buffer(), dtype="<i4")
                             .reshape(parts, len(ids), -1) for c in ("order", "points"))
            yield ids, labels, order[:, :, 0], points.astype(np.int64)


def _moved(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the floor of the mean of its parts; unused ones stay."""
    parts, entries, places = books.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, places + 1), dtype=np.int64)
        for _, _, _, points in _trees(batches, parts):
            found = Assignment(points, books)
            totals += np.column_stack([found.counts, found.sums])
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, places + 1)),
             pa.array(np.tile(np.arange(places + 1), len(used))), pa.array(totals[used].ravel())],
            ["entry", "place", "total"])

    rows = (trees.select("vec_id", "label", "order", "points")
            .mapInArrow(tally, "entry long, place long, total long")
            .groupBy("entry", "place").agg(F.sum("total").alias("total")).collect())
    totals = np.zeros((parts * entries, places + 1), dtype=np.int64)
    for row in rows:  # one for each component of the codebooks, at most
        totals[row["entry"], row["place"]] = row["total"]
    counts = totals[:, :1]
    return np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1),
                    books.reshape(-1, places)).reshape(books.shape)


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
           ) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding, label)`` and the codebooks behind them.

    Returns rows ``vec_id, label, code, error`` and ``books[part, entry,
    place]``.  ``code`` has two hexadecimal digits for each part; ``error`` is
    the squared distance between a vector and its code, in integers.

    The codebooks start from the vectors with the smallest ids; where an id has
    several, from the smallest of them.  With fewer ids than ``entries`` the
    codebooks are smaller.  Rows without an id are coded too.  Left out are
    vectors that are NULL or hold NULL or non-finite components, whose length
    is no multiple of ``parts``, or differs from that of the smallest id.
    """
    if not 1 <= entries <= 256:
        raise ValueError("two digits name 1 to 256 entries")
    kept = vectors.select("vec_id", "embedding", "label").where(
        _usable(F.col("embedding"), parts))
    first = first_entries(kept, entries)
    types = dict(vectors.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"
    if not len(first):
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), int)
    trees = _stored_trees(kept.where(F.size("embedding") == first.shape[1]), parts)
    books = to_integers(first).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(trees, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(entries)])
        for ids, labels, order, points in _trees(batches, parts):
            codes = Assignment(points, books).codes
            away = ((points - np.take_along_axis(books, codes[:, :, None], axis=1)) ** 2).sum(axis=2)
            back = np.argsort(order, axis=1)  # from tree order to the order of rows
            codes, away = (np.take_along_axis(a, back, axis=1) for a in (codes, away))
            yield pa.RecordBatch.from_arrays(
                [ids, labels, pa.array(["".join(c) for c in digits[codes.T]], pa.string()),
                 pa.array(away.sum(axis=0))], ["vec_id", "label", "code", "error"])

    return trees.mapInArrow(coded, schema), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the summed error of all rows of the same label.

    Rows without a label count together.
    """
    coded = saved(coded, "vector-codes")
    sums = saved(coded.groupBy(F.col("label").alias("same_label")).agg(
        F.sum("error").alias("label_error")), "label-errors")
    return coded.join(if_small(sums), F.col("label").eqNullSafe(F.col("same_label"))
                      ).drop("same_label")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
