"""Session settings and the shared working folder.

Jobs that cut lineage or keep streaming progress need a folder that every executor and a restarted driver can
reach. That folder is the one the cluster names in ``spark.checkpoint.dir``; a session without it (a laptop or a
test) gets a fresh local folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Timestamps are stored without a zone, so the session zone is fixed to UTC to keep
# date arithmetic on wall time; JSON documents may repeat a key and the later value is meant.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Suggested settings for a large cluster (hundreds of executors, tens of terabytes of input); pass them to
# build_session(conf=LARGE_SCALE_CONF) or the cluster's defaults. The shuffle partition count is a ceiling that
# adaptive execution coalesces down to ~256 MB partitions, so one setting serves every job size; input splits of
# 512 MB keep task counts manageable; skewed join partitions are split once they are 4x the median; streaming state
# lives in RocksDB on local disk instead of the executor heap.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "marketlens", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints: ``spark.checkpoint.dir``. Only a local session without it gets a fresh
    temporary folder (set as the context's checkpoint folder; the setting itself is fixed at start-up); on a
    cluster the setting must name shared storage."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at storage every executor can reach (HDFS, S3, ...)"
            )
        configured = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stream_root(spark: SparkSession) -> str:
    """The folder for streaming progress and results: ``spark.checkpoint.dir`` itself (not the per-application
    subfolder Spark makes for RDD checkpoints), so that a restarted job finds its saved progress. A local session
    without the setting uses its checkpoint folder, which lasts as long as the session's files."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{configured.rstrip('/')}/marketlens-streams"
