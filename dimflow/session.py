"""Session helpers: the shared work folder and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints under it, so every executor and
    a restarted driver see them. When the setting is absent and Spark runs in local mode (as
    in tests), a fresh local folder is taken and registered as the checkpoint directory; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="dimflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/dimflow/{name}-{uuid.uuid4().hex[:12]}"


def run_name(folder: str, name: str) -> str:
    """``name`` with the unique ending of a work folder, for tables that belong to one job run."""
    return f"{name}_{folder.rstrip('/').rsplit('-', 1)[-1]}"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
