"""Session helpers: a tuned local session and the shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Settings for a large cluster (hundreds of executors, tens of TB per job). Adaptive
# execution starts from many shuffle partitions and coalesces them to about
# 256 MB each, splits partitions more than 4x the median (and over 256 MB) in
# sort-merge joins, and broadcasts join sides it measures below 64 MB. Scans read
# 256 MB splits. Stream state lives in RocksDB, on local disk, not the JVM heap, and
# each micro-batch checkpoints only its state changes.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_spark(master: str = "local[*]", shuffle_partitions: int | None = 8,
              app_name: str = "homescope", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and UTC time.

    ``shuffle_partitions=None`` leaves the setting to ``extra`` or the cluster.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir``. When the session names
    none and runs in local mode (a test session), a fresh folder is made and
    registered so that ``DataFrame.checkpoint()`` works too; on a cluster a
    machine-local folder would be wrong, so there the option must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="homescope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return "/".join([shared_root(spark), "homescope", *parts, uuid.uuid4().hex])

