"""Session helpers: the shared checkpoint folder and reliable lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local session
    without the setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="segmint-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where later steps need the exact same rows and partitions again
    (global numbering, model fitting) and must survive executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_folder(spark: SparkSession) -> str:
    """The lasting folder of published tables, where later jobs find what earlier ones stored.

    ``spark.segmint.store.dir`` names it; without that setting it lies beside the checkpoints.
    """
    configured = spark.conf.get("spark.segmint.store.dir", None)
    beside = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return configured or f"{beside.rstrip('/')}/segmint-store"
