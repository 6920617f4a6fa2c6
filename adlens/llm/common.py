"""Helpers shared by the corpus operators: stable row ids, saved tables, checked broadcasts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import run_dir

# A broadcast side may have this many rows, or elements in its lists, at most (some 50 MB);
# larger ones are shuffled.
BROADCAST_ROWS = 500_000
BROADCAST_ELEMENTS = 2_000_000
# Bytes of rows that a Python function gets at a time.
BATCH_BYTES = 4 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps read the finished table instead of computing it again, also
    after executors are lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, lists: str | None = None) -> DataFrame:
    """``df`` marked for broadcast if its counted rows are few; otherwise as it is.

    ``lists`` names an array column whose elements are counted instead.
    """
    if lists is None:
        small = df.count() <= BROADCAST_ROWS
    else:
        small = (df.agg(F.sum(F.size(lists) + 1)).first()[0] or 0) <= BROADCAST_ELEMENTS
    return F.broadcast(df) if small else df


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, of which Python functions get a few megabytes at a time.

    By default they get 10,000 rows, which for long texts fill the memory of
    Spark and Python alike.  The session setting that bounds a batch by its bytes
    is switched on.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def _reads_parquet(df: DataFrame) -> bool:
    """Whether ``df`` is a plain read of Parquet files, whose rows can be named by place."""
    plan = df._jdf.queryExecution().analyzed()
    return (plan.getClass().getSimpleName() == "LogicalRelation"
            and plan.relation().toString().lower() == "parquet")


def with_row_ids(df: DataFrame, packed: str | None = None) -> DataFrame:
    """``df`` with ``row_file`` and ``row_index``, which together name a row for good.

    They tell repeated rows apart and stay the same however a later job
    splits the files.  A frame that is not a plain read of Parquet files is
    saved first.  Columns of ``df`` with these names are replaced, unless all its
    columns are ``packed`` into one of that name, where no name can clash.
    """
    if not _reads_parquet(df):
        df = saved(df, "rows")
    if packed:
        kept = [F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(packed)]
    else:
        kept = [df[f"`{c}`"] for c in df.columns if c not in ("row_file", "row_index")]
    return df.select(*kept, F.xxhash64("_metadata.file_path").alias("row_file"),
                     F.col("_metadata.row_index").alias("row_index"))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows whose id falls into the fold kept away from training; never NULL."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
