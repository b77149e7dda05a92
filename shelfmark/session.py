"""Spark session construction and shared-storage locations.

Jobs that cut lineage (iterative graph algorithms) or keep streaming state need
a folder that every executor can reach. That folder is the session's
``spark.checkpoint.dir`` setting. On a cluster it must be set by whoever
launches the job; only a local-mode session gets a private temporary folder
when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "shelfmark",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Adaptive query execution re-plans joins and coalesces partitions at run
    time, and its skew-join handling splits oversized shuffle partitions; time
    is pinned to UTC so dates derived from timestamps do not depend on the
    machine. Streaming state is kept in RocksDB, since it may outgrow memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``. A local-mode session
    without the setting gets a fresh temporary folder; a cluster session
    without it is an error, because a machine-local folder is not visible to
    other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage reachable by all executors"
            )
        root = tempfile.mkdtemp(prefix="shelfmark-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job_name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{job_name}-{uuid.uuid4().hex[:12]}")
