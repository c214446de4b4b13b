"""Session-level helpers: shared folders, block sizes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Rows per block of an ordered scan (see tandem.operators.scan). A block is the
# unit one window task holds in memory for one key, so a hot key never lands in
# a single task whole. Override per session with the conf keys below.
DEFAULT_BLOCK_ROWS = 1 << 20
BLOCK_ROWS_CONF = "tandem.scan.blockRows"
# Scans along a topic partition have few groups (one per partition), so their
# parallelism comes from blocks alone; they use smaller blocks.
DEFAULT_PARTITION_BLOCK_ROWS = 1 << 16
PARTITION_BLOCK_ROWS_CONF = "tandem.scan.partitionBlockRows"


def block_rows(spark: SparkSession) -> int:
    """Block size of scans per key (fk, left key, counter key, consumer group)."""
    value = spark.conf.get(BLOCK_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BLOCK_ROWS


def partition_block_rows(spark: SparkSession) -> int:
    """Block size of scans along a topic partition's offsets."""
    value = spark.conf.get(PARTITION_BLOCK_ROWS_CONF, None) or spark.conf.get(BLOCK_ROWS_CONF, None)
    return int(value) if value else DEFAULT_PARTITION_BLOCK_ROWS


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Stream checkpoints, stored views and lineage cuts live under it, so that
    they survive the loss of any executor or of the driver host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> None:
    """Set spark.checkpoint.dir only where the session leaves it unset."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", default)
        spark.sparkContext.setCheckpointDir(default)


def require_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write under spark.checkpoint.dir."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))

