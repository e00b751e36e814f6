"""Inbound delimited file drops.

An inbound drop is a folder tree of small delimited text files (a header line, then one
record per line). Files are read whole, one row per file, so every file keeps its own header
and records are bound to columns by header name, never by position: files whose headers list
the columns in another order, or lack some, are read correctly side by side.

A file is parsed inside a single task then, so it must fit in a task's memory; a drop of many files
spreads over all tasks. Files of any size are read by :func:`read_large_files` instead, which lets
many tasks share a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.functions.columns import named
from dimflow.functions.delimited import parse_fields

FILE_COLUMNS = ("path", "modified_at", "content")


def read_inbound_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every file under ``path`` (recursively) as one row: ``path``, ``modified_at``, ``content``.

    Uses the text source in whole-file mode and the hidden ``_metadata`` column, so the scan
    is an ordinary distributed file scan.
    """
    raw = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", recursive)
        .load(path)
    )
    return file_rows(raw)


def read_delimited(
    spark: SparkSession,
    paths: str,
    columns: Sequence[str],
    sep: str = ";",
    quote: str = '"',
) -> DataFrame:
    """Every data record of every delimited file under ``paths`` (recursively), values bound
    to ``columns`` by each file's own header; see :func:`parse_records`."""
    return parse_records(read_inbound_files(spark, paths), columns, sep=sep, quote=quote)


def with_source_path(df: DataFrame, name: str = "source_path") -> DataFrame:
    """Add each row's source file path, taken from a file scan's hidden ``_metadata``."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def file_rows(raw: DataFrame) -> DataFrame:
    """Project a whole-text scan (batch or streaming) to ``path``, ``modified_at``, ``content``."""
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def header_columns(files: DataFrame, first: Sequence[str] = (), sep: str = ";", quote: str = '"') -> list[str]:
    """Every column that some file's header names: those of ``first``, then the others by name.

    Only distinct names reach the driver. Empty names are left out. Names that differ in letter case only would be one column
    to Spark, so they raise an error.
    """
    named = files.select(F.explode(header_fields(F.col("content"), sep, quote)).alias("name")).where("name <> ''").distinct()
    return _ordered([r["name"] for r in named.collect()], first)


def _ordered(names: Sequence[str], first: Sequence[str]) -> list[str]:
    columns = [*first, *sorted(set(names) - set(first))]
    if len({c.lower() for c in columns}) < len(columns):
        raise ValueError(f"columns that differ in letter case only: {', '.join(columns)}")
    return columns


def read_large_files(spark: SparkSession, path: str, first: Sequence[str] = (), sep: str = ";", quote: str = '"') -> DataFrame:
    """Every record of the delimited files under ``path`` (recursively), read in parallel also within a file.

    Returns ``path`` and a text column for each name in ``first`` and in any header. Files are grouped by their header line, and
    Spark's CSV reader takes each group with that header as its schema; so values are bound by name, never by position. Finding
    a header reads the start of one file, in a small job each: use it for files that are large, not many. A column that
    a file lacks is NULL; so is an empty field. No record may span lines. Files without a header give no rows.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).where("length > 0").select("path")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for (file,) in listed.collect():
        header = spark.read.text(file).select(header_fields(F.col("value"), sep, quote)).first()
        if header and header[0]:
            layouts.setdefault(tuple(header[0]), []).append(file)
    columns = _ordered([c for header in layouts for c in header if c], first)
    found = spark.createDataFrame([], ", ".join(f"`{c.replace('`', '``')}` string" for c in ["path", *columns]))
    for header, files in layouts.items():
        # Unnamed and repeated columns are read under a name of their own, and left out.
        schema = T.StructType([T.StructField(c if c and c not in header[:i] else f"_unnamed_{i}", T.StringType()) for i, c in enumerate(header)])
        rows = spark.read.schema(schema).options(header=True, sep=sep, quote=quote, escape=quote, enforceSchema=True, mode="PERMISSIVE").csv(files)
        rows = rows.select(F.col("_metadata.file_path").alias("path"), *[named(f.name) for f in schema.fields if not f.name.startswith("_unnamed_")])
        found = found.unionByName(rows, allowMissingColumns=True)
    return found


def _lines(content):
    body = F.regexp_replace(content, "^﻿", "")
    return F.split(body, "\r?\n")


def header_fields(content, sep: str = ";", quote: str = '"'):
    """The header line's column names, after a leading byte-order mark and a trailing CR."""
    first = F.regexp_replace(F.substring_index(F.regexp_replace(content, "^﻿", ""), "\n", 1), "\r$", "")
    return F.when(first == "", F.array().cast("array<string>")).otherwise(parse_fields(first, sep, quote))


def data_lines(content):
    """The data lines of a file: every line after the header, blank lines excluded.

    A trailing newline does not make an extra record.
    """
    lines = _lines(content)
    return F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda l: l != "")


def parse_records(
    files: DataFrame,
    columns: Sequence[str],
    sep: str = ";",
    quote: str = '"',
    keep: Sequence[str] = ("path", "modified_at"),
) -> DataFrame:
    """One row per data record of every file, values bound to ``columns`` by header name.

    Output: the ``keep`` columns of the file, ``record_no`` (the record's position among the
    file's data records, from 1) and one string column per name in ``columns``. Values are
    the parsed texts: quotes removed, doubled quotes undoubled, spaces and case kept, and both
    unquoted and quoted empty fields the empty string. A column missing from a file's header,
    or a field missing from a short record, is NULL. Header-only files give no rows.
    """
    per_file = files.select(
        *[F.col(c) for c in keep],
        header_fields(F.col("content"), sep, quote).alias("_header"),
        data_lines(F.col("content")).alias("_lines"),
    )
    positions = per_file.select(
        *[F.col(c) for c in keep],
        *[F.array_position(F.col("_header"), name).alias(f"_pos_{i}") for i, name in enumerate(columns)],
        "_lines",
    )
    records = positions.select(
        *[F.col(c) for c in keep],
        *[F.col(f"_pos_{i}") for i in range(len(columns))],
        F.posexplode("_lines").alias("_n", "_line"),
    )
    fields = records.select(
        *[F.col(c) for c in keep],
        *[F.col(f"_pos_{i}") for i in range(len(columns))],
        (F.col("_n") + 1).cast("int").alias("record_no"),
        parse_fields(F.col("_line"), sep, quote).alias("_fields"),
    )
    values = [
        F.when(F.col(f"_pos_{i}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_pos_{i}").cast("int"))).alias(name)
        for i, name in enumerate(columns)
    ]
    return fields.select(*[F.col(c) for c in keep], "record_no", *values)
