"""Connected components of an undirected graph with DataFrame joins.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) contract every component to
a star around its smallest vertex in O(log^2 n) rounds.  Each round is a
few aggregations and equi-joins on the vertex id; no vertex ever collects
its neighbours into one array.  The smallest neighbour of every vertex is
written down before it is joined to the edges: both sides of the join are
then plain shuffles, and adaptive execution can split the edges of a hub over
several tasks.  Before each round, vertices whose only neighbour is a smaller one
are taken out: they follow that neighbour wherever it ends up.  Most components
are small and gone after the first round, so later rounds move little data.
Each round is checkpointed to cut the lineage; with
``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark deletes the copies
of earlier rounds.

Vertices are labelled by the smallest id of their component in the ids'
natural order (UTF-8 byte order for strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROUNDS = 100


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct ``(hi, lo)`` pairs with ``hi > lo``; self-loops dropped."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest of ``u`` and its neighbours."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    return (both.join(smallest, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("hi"), F.least("m", "u").alias("lo"))
            .distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    moved = (edges.join(smallest, "hi").where(F.col("lo") != F.col("m"))
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return moved.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct()


def take_leaves(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(leaves, rest)``: edges of vertices whose only neighbour is smaller, and the others.

    One aggregation over both ends of every edge tells how many smaller neighbours
    a vertex has and whether it is anyone's smaller neighbour.
    """
    ends = edges.select(F.col("hi").alias("v"), "lo", F.lit(0).alias("down")).unionByName(
        edges.select(F.col("lo").alias("v"), F.lit(None).cast(edges.schema["lo"].dataType)
                     .alias("lo"), F.lit(1).alias("down")))
    roles = (ends.groupBy("v")
             .agg(F.count("lo").alias("ups"), F.min("lo").alias("lo"), F.max("down").alias("down"))
             .where(F.col("ups") > 0)
             .select(F.col("v").alias("hi"), "lo",
                     ((F.col("ups") == 1) & (F.col("down") == 0)).alias("leaf"))
             .checkpoint())
    leaves = roles.where("leaf").select("hi", "lo")
    inner = roles.where(~F.col("leaf")).select("hi")
    return leaves, edges.join(inner, "hi", "left_semi").select("hi", "lo").checkpoint()


def follow(leaves: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` and those of the leaves, which take the label of their neighbour.

    Both are ``(hi, lo)``; a neighbour without a label is the smallest of its component.
    """
    label = labels.select(F.col("hi").alias("lo"), F.col("lo").alias("_label"))
    return labels.unionByName(leaves.join(label, "lo", "left").select(
        "hi", F.coalesce("_label", "lo").alias("lo")))


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges(src, dst)`` (and ``vertices(id)``).

    Edge direction is ignored.  A vertex with no other neighbour labels
    itself.  Raises ``RuntimeError`` if the rounds do not converge within
    ``max_rounds``.
    """
    taken = []
    leaves, current = take_leaves(_undirected(edges).checkpoint())
    while not current.isEmpty():
        if len(taken) == max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        taken.append(leaves)
        leaves, current = take_leaves(small_star(large_star(current)).checkpoint())
    labels = leaves
    for earlier in reversed(taken):
        labels = follow(earlier, labels).checkpoint()
    everyone = edges.select(F.col("src").alias("id")).unionByName(
        edges.select(F.col("dst").alias("id")))
    if vertices is not None:
        everyone = everyone.unionByName(vertices.select("id"))
    return (everyone.distinct()
            .join(labels.select(F.col("hi").alias("id"), F.col("lo").alias("component")),
                  "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
