"""Tables that a job stores between its steps, and removes once they have served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.session import new_work_dir


class Scratch:
    """A new folder under the shared checkpoint root, with the tables that one run stores there.

    Stored tables cut the lineage: a lost executor costs at most the step at work.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables = spark, new_work_dir(spark, name), set()

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        self.tables.add(name)
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables stored here; nothing may read them any more."""
        for name in names:
            self.tables.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all_but(self, *names: str) -> None:
        self.drop(*sorted(self.tables - set(names)))
