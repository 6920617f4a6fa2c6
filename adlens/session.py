"""Spark session settings and the shared work folder of a job run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every adlens job relies on.  Adaptive execution re-plans joins and
# shuffles from runtime sizes (coalescing small partitions, splitting skewed
# ones); the broadcast threshold bounds what Catalyst may copy to every task.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Target bytes per shuffle partition before adaptive coalescing.
SHUFFLE_BYTES_PER_PARTITION = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, minimum: int = 200) -> int:
    """An upper bound for ``spark.sql.shuffle.partitions`` for an input size.

    Adaptive execution coalesces small partitions at run time, so the setting
    only needs to be large enough that no partition of the largest shuffle
    outgrows executor memory: about one partition per 128 MB of input
    (100 TB of Parquet gives about 800,000).
    """
    return max(minimum, -(-input_bytes // SHUFFLE_BYTES_PER_PARTITION))


def build_session(app_name: str = "adlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the adlens defaults applied.

    For large inputs also pass ``spark.sql.shuffle.partitions`` from
    ``shuffle_partitions_for(input_bytes)``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (it has to be on a
    file system every executor can reach).  Only a local-mode session without
    the setting gets a private folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        folder = tempfile.mkdtemp(prefix="adlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/adlens-runs/{job}-{uuid.uuid4().hex[:12]}"

