"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (deduplication, counts) lives off-heap and spills.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, partition_bytes: int = 256 << 20, cores: int | None = None) -> dict[str, str]:
    """Settings sized for jobs reading about ``input_bytes``.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each, so a
    task's data fits in executor memory; adaptive execution then coalesces
    small shuffle partitions and splits skewed ones. With ``cores`` the
    shuffle is at least one partition per core.
    """
    partitions = max(200, -(-input_bytes // partition_bytes), cores or 0)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "marthouse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs assume.

    Time arithmetic is done in UTC; adaptive execution re-plans shuffles,
    coalesces small partitions and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables below it, so they survive
    the loss of any executor. Raises when the session names no such folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for a job's own tables."""
    return "/".join([shared_dir(spark), "marthouse", *parts])


def new_run_id() -> str:
    """A run id that sorts by creation time and is unique across writers."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
