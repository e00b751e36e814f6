"""Column types of landing files: found in the files' footers, and repaired where a file was written wrongly."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.functions.columns import int_from_text, named
from dimflow.sources.landing import write_partitioned

WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint")


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    from pyarrow import fs
    from pyspark.sql.pandas.types import from_arrow_type

    def columns(path: str) -> list[dict]:
        if path.startswith("file:"):
            store, place = fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
        else:
            store, place = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
        return [{"name": f.name, "type": from_arrow_type(f.type).simpleString()} for f in pq.read_schema(place, filesystem=store)]

    for batch in batches:
        yield pd.DataFrame({"path": batch["path"], "columns": [columns(p) for p in batch["path"]]})


def file_columns(spark: SparkSession, path: str) -> DataFrame:
    """The name and Spark type of each column of every Parquet file below ``path``, one row per file.

    Tasks read footers only, so this also works where files disagree so much that the folder cannot be
    read as a table. Partition columns are not in the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    return files.mapInPandas(_read_footers, "path string, columns array<struct<name: string, type: string>>")


def retyped(value: Column, held: str, wanted: str) -> Column:
    """``value`` of type ``held`` as type ``wanted``, or NULL where it has no such value.

    Text becomes a whole number if it is a plain decimal number in range; a fraction in a column of a
    floating type does not become a whole number.
    """
    if held == wanted:
        return value
    if wanted in WHOLE_NUMBERS and held == "string":
        return int_from_text(value, target=wanted)
    converted = value.try_cast(wanted)
    return F.when(converted == value, converted) if wanted in WHOLE_NUMBERS else converted


def _repaired(rows: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """``rows`` with expected types, and the values that got lost as an array ``_lost``."""
    kinds = {c.lower(): (c, t) for c, t in expected.items()}
    columns, lost = [], []
    for name, held in rows.dtypes:
        as_named, wanted = kinds.get(name.lower(), (name, held))
        value = named(name)
        new = retyped(value, held, wanted)
        columns.append(new.alias(as_named))
        if held != wanted:
            lost.append(F.when(value.isNotNull() & new.isNull(), F.struct(F.lit(as_named).alias("column_name"), value.cast("string").alias("value"))))
    none = F.lit(None).cast("array<struct<column_name: string, value: string>>")
    return rows.select(*columns, (F.array_compact(F.array(*lost)) if lost else none).alias("_lost"))


def repair_column_types(spark: SparkSession, path: str, expected: Mapping[str, str], partition_types: Mapping[str, str], work: str) -> bool:
    """Rewrite the partitions of a landing folder in which some column has not its expected type.

    ``expected`` and ``partition_types`` map columns to Spark types. Partitions whose files are all right are
    neither read nor written; columns that ``expected`` does not name stay as they are. The repaired rows are
    first stored in ``work`` (a new folder), under ``rows``, and only then replace the old files. Values
    without an equivalent become NULL and are kept in ``work/quarantine`` with partition and column.
    Returns whether anything was wrong; a second repair finds nothing. After a run that failed, repeat it.

    The names of the files to repair pass through the driver, as those of any scan do.
    """
    kinds = F.create_map(*[F.lit(x) for c, t in expected.items() for x in (c.lower(), t)])
    right = lambda c: F.coalesce(F.try_element_at(kinds, F.lower(c["name"])) == c["type"], F.lit(True))
    files = file_columns(spark, path).withColumns({"wrong": ~F.forall("columns", right), "folder": F.regexp_extract("path", "^(.*)/", 1)})
    touched = files.withColumn("wrong", F.max("wrong").over(Window.partitionBy("folder"))).where("wrong")
    layouts = touched.groupBy("columns").agg(F.collect_list("path").alias("paths")).collect()
    if not layouts:
        return False

    parts = list(partition_types)
    pieces = []
    for layout in layouts:
        held = T.StructType()
        for name, kind in [*((c["name"], c["type"]) for c in layout["columns"]), *partition_types.items()]:
            held.add(name, T._parse_datatype_string(kind))
        pieces.append(_repaired(spark.read.schema(held).option("basePath", path).parquet(*layout["paths"]), expected))
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), pieces)
    write_partitioned(rows, f"{work}/rows", parts, mode="error")
    stored = spark.read.schema(rows.schema).parquet(f"{work}/rows")
    stored.select(*parts, F.inline("_lost")).write.parquet(f"{work}/quarantine")
    (
        stored.drop("_lost").hint("rebalance", *parts)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    )
    return True
