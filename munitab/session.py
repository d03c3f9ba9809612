"""Session-level helpers: the shared work folder, checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session (tests,
    a laptop) without that setting gets a fresh folder of its own, which its
    context then keeps; a cluster session without it is an error,
    because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="munitab-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointing(spark: SparkSession, root: str | None = None) -> None:
    """Point reliable checkpoints (``DataFrame.checkpoint``) at the shared work root."""
    root = root or work_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)


def fresh_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder name below ``root`` (default: the shared work root).

    Jobs write their outputs only into such folders, created in the same run,
    so writing with overwrite semantics never removes anything that existed
    before the run.
    """
    base = (root or work_root(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, sized by the operator of the cluster for its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
