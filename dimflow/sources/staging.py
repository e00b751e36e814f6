"""Staging tables: emptied and reloaded on each non-empty run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ensure_table(spark: SparkSession, table: str, schema: T.StructType, location: str | None = None) -> None:
    """Create a Parquet catalog table with ``schema`` unless it exists (definition kept)."""
    if spark.catalog.tableExists(table):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet{where}")


def truncate_and_load(
    df: DataFrame,
    table: str,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> None:
    """Empty ``table``, keep its definition, and load the rows of ``df``.

    Catalog table: one ``INSERT OVERWRITE`` of the table's columns in table order, so the
    reload is a single job and a rerun leaves the same contents. The new files are
    committed before the old ones are replaced, and a failed job leaves the old contents.

    Database table (``jdbc_url`` given): Spark's JDBC writer in overwrite mode with
    ``truncate``, which empties the table with ``TRUNCATE`` instead of dropping it. That is a
    truncate followed by inserts, not one transaction: a failure in between leaves the
    table partly loaded until the next run.
    """
    if jdbc_url is not None:
        props = dict(jdbc_properties or {})
        df.write.option("truncate", True).jdbc(jdbc_url, table, mode="overwrite", properties=props)
        return
    target_cols = df.sparkSession.table(table).columns
    df.select(*target_cols).write.insertInto(table, overwrite=True)


def reload_if_not_empty(df: DataFrame, table: str, **kwargs) -> bool:
    """Reload ``table`` from ``df`` unless ``df`` is empty; return whether it was loaded.

    An empty source is a successful run that leaves staging with its previous contents.
    """
    if df.isEmpty():
        return False
    truncate_and_load(df, table, **kwargs)
    return True


def skip_if_empty(df: DataFrame, action) -> bool:
    """Run ``action(df)`` unless ``df`` has no rows (reads at most one row to decide).

    Returns whether the action ran; an empty input is a successful, skipped run.
    """
    if df.isEmpty():
        return False
    action(df)
    return True
