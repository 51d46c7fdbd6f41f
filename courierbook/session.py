"""Spark session settings and shared scratch storage.

The engine relies on a handful of session settings: UTC as the session zone
(feed timestamps carry no zone and are kept as TIMESTAMP_NTZ), adaptive query
execution for runtime join selection, partition coalescing and skew splitting,
and a reliable checkpoint directory on shared storage for cutting lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, target_partition_bytes: int = 128 * 1024 ** 2) -> dict:
    """Shuffle and scan split settings for a job reading about ``input_bytes``.

    Shuffles start with one partition per ``target_partition_bytes`` of input
    (at least 200) so the largest stage fits executor memory without spilling;
    adaptive execution then coalesces small partitions and splits skewed ones.
    """
    partitions = max(200, int(input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }


def build_session(app_name: str = "courierbook", master: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the engine expects.

    Pass :func:`sizing_conf` of the expected input size in ``extra_conf`` on a
    cluster; tests and single machines set a small partition count instead.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or from the context's checkpoint
    directory. Jobs that cut lineage or stage tables write below it, so it must
    be on storage that every executor sees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint directory is set: configure spark.checkpoint.dir "
                "(a folder every executor sees) before running jobs that stage tables")
        # A single-machine session: a private temporary folder is shared by construction.
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="courierbook-"))
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint directory, or ``fallback`` only when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's work."""
    return f"{checkpoint_root(spark)}/courierbook/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage with files that every executor sees, so a result used
    several times is computed once and a lost executor costs only its own
    unfinished tasks. ``checkpoint()`` would compute the frame twice.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
