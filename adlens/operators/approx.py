"""Approximate statistics with bounded error, computed with mergeable sketches.

Every estimate here is a Spark aggregate whose partial state is a small
sketch (HyperLogLog for distinct counts, a Greenwald-Khanna summary for
quantiles), so a hot group is merged map-side like any other aggregate and
no group's rows are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count sketch as a power of two: a standard error of
# about 0.8%, and exact counts while a group's values fit the sketch's list.
DISTINCT_SKETCH_LOG2 = 14

# Rank accuracy of the quantile summary: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str = "estimate",
                    log2_size: int = DISTINCT_SKETCH_LOG2) -> DataFrame:
    """Estimated number of distinct ``value`` per group (NULL keys form groups)."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_size)).cast("double")
                 .alias(name)))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     quantiles: dict[str, float], count_name: str = "rows",
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per group.

    Each quantile is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    levels = list(quantiles.values())
    summary = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, levels, accuracy).alias("_q"))
    return summary.select(*keys, count_name,
                          *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(quantiles)])


def top_tokens(tokens: DataFrame, token: str, k: int, name: str = "count_estimate"
               ) -> DataFrame:
    """The ``k`` most frequent tokens with their counts.

    Counts are summed with a partial (map-side) aggregation, so the shuffle
    carries one row per distinct token per task; the top ``k`` are then
    taken with a distributed ``takeOrdered``-style limit.  The counts are
    exact, which meets any error bound; ties at the cut are broken by token.
    """
    counts = tokens.groupBy(token).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(token)).limit(k)
