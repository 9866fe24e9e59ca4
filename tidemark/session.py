"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables or cut lineage put their files under the folder the cluster
names in ``spark.checkpoint.dir``.  Only when a session has none (a laptop or a test)
is a fresh local folder chosen and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Streaming state kept in RocksDB on local disk rather than in executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    if not value:
        value = sc.getCheckpointDir()
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir``. A local session without one gets a fresh
    local folder; a cluster session without one is an error, since a machine-local
    folder would not be visible to other executors or survive their loss.
    """
    sc = spark.sparkContext
    value = _configured_checkpoint_dir(spark)
    if value is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "jobs write their tables, checkpoints and streams there"
            )
        # Only a local session (a laptop or a test) gets a folder of its own.
        value = tempfile.mkdtemp(prefix="tidemark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
