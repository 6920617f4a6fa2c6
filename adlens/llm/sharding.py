"""A uniform shuffle of a table into shards of exact size.

How many rows each input file sends to each shard is drawn first, as a
communication matrix with hypergeometric entries: exactly the distribution
that one global shuffle would give.  Every file then permutes its rows
locally to decide which row goes where, the rows are exchanged, and each
shard permutes what it received.  Only the matrix of counts, one row per
file, is held on the driver.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import if_small, saved, with_row_ids

# Rows permuted together after the exchange; with texts of some kB, about 10 MB.
ROWS_PER_BUCKET = 2_000


def communication_matrix(rows_of: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each file sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = int(rows_of.sum())
    room = np.full(shards, total // shards, dtype=np.int64)
    room[:total % shards] += 1
    matrix = np.zeros((len(rows_of), shards), dtype=np.int64)
    for i, rows in enumerate(rows_of):
        matrix[i] = rng.multivariate_hypergeometric(room, int(rows), method="marginals")
        room -= matrix[i]
    return matrix


@lru_cache(maxsize=2)
def permuted_targets(sent: tuple[int, ...], seed: int, file: int) -> np.ndarray:
    """The shard of each row of a file that sends ``sent[i]`` rows to shard ``i``."""
    targets = np.repeat(np.arange(len(sent), dtype=np.int32), sent)
    np.random.default_rng([seed, file]).shuffle(targets)
    return targets


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (its place in the shard, from 0).

    Rows are dealt whatever they hold: repeated, NULL and empty rows count
    like any other.  Columns of ``docs`` named ``shard`` or ``slot`` are
    replaced.  An empty table gives an empty result.
    """
    kept = [F.col(f"document.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return shuffle_rows(with_row_ids(docs, packed="document"), shards, seed).select(
        *kept, "shard", "slot")


def shuffle_rows(rows: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """The same for rows that have ``row_file`` and ``row_index`` from ``with_row_ids``."""
    counts = sorted(rows.groupBy("row_file").count().collect())
    files = np.array([c[0] for c in counts], dtype=np.int64)
    matrix = communication_matrix(np.array([c[1] for c in counts], dtype=np.int64), shards, seed)
    shared = rows.sparkSession.sparkContext.broadcast((files, matrix))

    @F.pandas_udf("int")
    def shard_of(row_file: pd.Series, row_index: pd.Series) -> pd.Series:
        out = np.empty(len(row_file), dtype=np.int32)
        files, matrix = shared.value
        names, places = row_file.to_numpy(), row_index.to_numpy()
        for file in np.unique(names):
            own, at = names == file, int(np.searchsorted(files, file))
            out[own] = permuted_targets(tuple(matrix[at]), seed, at)[places[own]]
        return pd.Series(out)

    per_shard = sum(c[1] for c in counts) // shards + 1
    buckets = -(-per_shard // ROWS_PER_BUCKET)
    lot = F.xxhash64(F.lit(seed), "row_file", "row_index")

    def dealt(table: DataFrame) -> DataFrame:
        return (table.withColumn("shard", shard_of("row_file", "row_index"))
                .withColumn("_lot", lot).withColumn("_bucket", F.pmod("_lot", F.lit(buckets))))

    # A bucket's first slot is the number of rows in the shard's earlier buckets.
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = saved(dealt(rows.select("row_file", "row_index")).groupBy("shard", "_bucket").count()
                    .select("shard", "_bucket",
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")),
                    "shard-offsets")
    within = Window.partitionBy("shard", "_bucket").orderBy(
        F.xxhash64(F.lit(seed + 1), "_lot"), "row_file", "row_index")
    return (dealt(rows).withColumn("_place", F.row_number().over(within) - 1)
            .join(if_small(offsets), ["shard", "_bucket"])
            .withColumn("slot", F.col("_offset") + F.col("_place"))
            .select(*[f"`{c}`" for c in rows.columns if c not in ("row_file", "row_index")],
                    "shard", "slot"))
