"""Tables that a stream keeps up to date, with recent changes stored apart.

A micro-batch only writes its own changes.  Every ``merge_every`` batches the
changes since the last time are merged into the table, which is split into
parts by a hash of its key; parts without changes stay as they are.  Readers
merge the few changes that are still apart.

Each batch writes its changes to a place of its own, so a repeated batch
replaces them.  A merge first writes the new parts to a staged copy marked with
the batch number, then puts them in the place of the old ones.  A batch that is
repeated after a stop finds its finished staged copy and puts it in place again.
Either way no batch counts twice.  After a stop, the stream should run again
before the table is read.  Both places are reused, so nothing piles up.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Parts of a table, which keeps the number it was created with, and batches between merges.
PARTS, MERGE_EVERY = 64, 16


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class StreamedTable:
    """A table under ``root`` with the columns of ``schema``, split by ``key``.

    ``merge`` gets all stored rows and changes of some keys, with the ``batch``
    they came from (-1 for stored rows), and returns the new rows of these keys.
    """

    root: str
    key: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    parts: int = PARTS
    merge_every: int = MERGE_EVERY

    def _changes(self, spark: SparkSession, before: int | None) -> DataFrame:
        changes = _read(spark, f"{self.root}/changes", f"{self.schema}, batch bigint, slot int")
        return (changes if before is None else changes.where(F.col("batch") < before)).drop("slot")

    def _merged(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        keys = changes.select(self.key).distinct()
        old = stored.join(keys, self.key, "left_semi").withColumn("batch", F.lit(-1).cast("long"))
        return stored.join(keys, self.key, "left_anti").unionByName(
            self.merge(old.unionByName(changes)))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The rows after the last batch, or after the one ``before`` a given batch."""
        stored = _read(spark, f"{self.root}/table", f"{self.schema}, part int").drop("part")
        return self._merged(stored, self._changes(spark, before))

    def _staged_batch(self, spark: SparkSession) -> int | None:
        """The batch whose staged copy is finished (Spark marks it by ``_SUCCESS``), if any."""
        try:
            spark.read.text(f"{self.root}/staged/_SUCCESS")
            row = spark.read.parquet(f"{self.root}/staged").select("batch").first()
        except AnalysisException:
            return None
        return None if row is None else row[0]

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Take in the ``changes`` of one batch; repeating a batch changes nothing."""
        spark = changes.sparkSession
        # Finished before anything is written, as they may depend on the table itself.
        changes = changes.withColumn("batch", F.lit(batch_id).cast("long")).checkpoint()
        slot = batch_id % self.merge_every
        if slot == self.merge_every - 1:
            self._merge_all(changes, batch_id)
            changes = spark.createDataFrame([], changes.schema)
        # After a merge no changes are left, so the write without rows clears all places.
        mode = "static" if slot == self.merge_every - 1 else "dynamic"
        (changes.withColumn("slot", F.lit(slot)).write.mode("overwrite")
         .option("partitionOverwriteMode", mode).partitionBy("slot")
         .parquet(f"{self.root}/changes"))

    def _merge_all(self, changes: DataFrame, batch_id: int) -> None:
        """Bring the parts up to date with the stored changes and those of the last batch."""
        spark, staged = changes.sparkSession, f"{self.root}/staged"
        if self._staged_batch(spark) != batch_id:
            part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
            changes = self._changes(spark, batch_id).unionByName(changes)
            touched = [r[0] for r in changes.select(part).distinct().collect()]  # all parts at most
            if not touched:
                return
            stored = _read(spark, f"{self.root}/table", f"{self.schema}, part int").where(
                F.col("part").isin(touched)).drop("part")
            # Rebalancing gives files of an even size and splits large parts over several tasks.
            (self._merged(stored, changes)
             .withColumns({"batch": F.lit(batch_id).cast("long"), "part": part})
             .hint("rebalance", F.col("part"))
             .write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("part").parquet(staged))
        (spark.read.parquet(staged).drop("batch").hint("rebalance", F.col("part"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(f"{self.root}/table"))
