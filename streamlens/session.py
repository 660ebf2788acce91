"""Session helpers: time zone and the shared work folder for checkpoints and staging."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event-time windows align to the UTC epoch whatever the zone, but parsing
    zone-less text and rendering timestamps depend on it; every job runs in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged slices and job-owned tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). On a
    cluster it must be set to a folder every executor can reach. Only a
    ``local[...]`` session without one gets a fresh folder under the system
    temp directory, since there driver and executors share one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="streamlens-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/streamlens/{purpose}-{uuid.uuid4().hex[:12]}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state (dedup ids, join sides, open windows) in RocksDB.

    State then lives off the JVM heap and is checkpointed incrementally, so
    large state does not pressure executor memory. Set before the first
    stateful query of the session starts; a query keeps its provider for life.
    """
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def local_file_path(path: str) -> str:
    """A ``file:`` URI as a plain path (other paths unchanged), for non-Hadoop clients."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
