"""Spark session settings and a shared scratch location for written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, AQE for runtime re-planning
# (coalescing, skew-join splitting, broadcast conversion), ANSI arithmetic.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for a large cluster. Shuffles start with many partitions and AQE
# merges them to about 128 MiB each at runtime, so one setting serves small
# and 100 TB inputs; scans split files at 256 MiB; a partition more than five
# times the median (and over 256 MiB) is split by the skew-join rule;
# streaming state lives in RocksDB on local disk, checkpointed to the
# shared checkpoint folder.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "kontora",
                  cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    With ``cluster=True`` the master comes from the launcher (``master`` is
    ignored) and ``CLUSTER_SETTINGS`` size partitions for large inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if not cluster and master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if cluster:
        for key, value in CLUSTER_SETTINGS.items():
            builder = builder.config(key, value)
    else:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage, and the cluster sets it. Only
    when the session has none (a local run or a test) is a fresh local folder
    created and installed as the checkpoint directory.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session has no local context; the server's setting applies
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder") from None
        return configured.rstrip("/")
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        if not configured:
            configured = tempfile.mkdtemp(prefix="kontora-ckpt-")
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/kontora/{name}-{uuid.uuid4().hex[:12]}"
