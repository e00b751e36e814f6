"""Publishing a table as immutable snapshots behind a view.

Parquet tables cannot be updated in place, and a table cannot be overwritten while it is
being read. A new version of a table is therefore written as a new snapshot folder, and the
published name (a catalog view) is repointed only after that write has succeeded, so readers
never see a partial table. One writer per published name is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def snapshot_path(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/snapshot={stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new snapshot folder under ``root`` and return its path."""
    path = snapshot_path(root)
    df.write.mode("error").option("compression", "snappy").parquet(path)
    return path


def publish(spark: SparkSession, path: str, view: str) -> None:
    """Point the catalog view ``view`` at the snapshot stored in ``path``."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")


def publish_snapshot(df: DataFrame, root: str, view: str | None = None) -> str:
    """Write a new snapshot, then (only if the write succeeded) repoint ``view`` to it."""
    path = write_snapshot(df, root)
    if view:
        publish(df.sparkSession, path, view)
    return path


def snapshot_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the complete snapshots under ``root``: folders ``batch=<id>`` whose write ended."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(x.getPath().getParent().getName().split("=", 1)[1]) for x in found or [])


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
