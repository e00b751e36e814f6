"""Conformance of drifting landing records to a typed, keyed staging form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.functions.columns import composite_key, from_epoch_millis, int_from_text


def ensure_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each expected column that ``df`` lacks as a typed NULL, leaving present ones alone.

    Presence is tested case-insensitively, as Spark resolves names, so a source holding
    ``companyid`` keeps its values for an expected ``companyId``.
    """
    present = {c.lower() for c in df.columns}
    missing = {c: F.lit(None).cast(t) for c, t in types.items() if c.lower() not in present}
    return df.withColumns(missing) if missing else df


def _source_type(df: DataFrame, name: str) -> T.DataType | None:
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f.dataType
    return None


def convert(df: DataFrame, source: str, kind: str) -> Column:
    """Source column converted to a staging kind: string, int, bigint, timestamp or
    epoch_millis (exact timestamp from epoch milliseconds)."""
    c = F.col(source)
    if kind == "string":
        return c.cast("string")
    if kind == "int":
        return int_from_text(c, _source_type(df, source))
    if kind == "bigint":
        return c.try_cast("long")
    if kind == "epoch_millis":
        return from_epoch_millis(c)
    if kind == "timestamp":
        return c.try_cast("timestamp")
    return c.try_cast(kind)


def conform(
    df: DataFrame,
    source_types: Mapping[str, str],
    mapping: Mapping[str, tuple[str, str]],
    key: str,
    key_parts: Sequence[str],
    keep: Sequence[str] = (),
    key_sep: str = "-",
) -> DataFrame:
    """Typed, keyed rows in staging form, one output row per input row.

    1. Absent expected columns become typed NULLs (case-insensitive presence test).
    2. ``key`` joins the key parts as text, skipping NULL parts.
    3. Each source column is converted to its staging kind under its staging name.
    4. Every empty string in a string column, the key included, becomes NULL.
       Nothing is trimmed or re-cased.
    ``keep`` columns (for example the ingest date parts) are carried unchanged at the end.
    """
    full = ensure_columns(df, source_types)
    projected = full.select(
        composite_key(*key_parts, sep=key_sep).alias(key),
        *[convert(full, src, kind).alias(dst) for src, (dst, kind) in mapping.items()],
        *[F.col(k) for k in keep],
    )
    strings = {f.name for f in projected.schema.fields if isinstance(f.dataType, T.StringType)}
    return projected.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c in strings and c not in keep else F.col(c) for c in projected.columns]
    )


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Drop the named columns when present, then select ``keep`` in order (a missing ``keep``
    column is an error)."""
    out = df.drop(*[c for c in drop if c in df.columns])
    return out.select(*keep) if keep is not None else out


def cast_and_rename(df: DataFrame, mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Map source columns to typed targets and discard the rest: ``mapping`` is
    source -> (target, kind) with kinds string, int, bigint, timestamp or epoch_millis."""
    return df.select(*[convert(df, src, kind).alias(dst) for src, (dst, kind) in mapping.items()])


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn exact empty strings into NULL in the given (default: all string) columns."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c) for c in df.columns])


def with_ingest_date(df: DataFrame, path_col: str = "path", drop_path: bool = True) -> DataFrame:
    """Add the string ingest year, month and day derived from a path column (see
    :func:`dimflow.functions.columns.ingest_date_parts`), dropping the path by default."""
    from dimflow.functions.columns import ingest_date_parts

    out = df.withColumns(ingest_date_parts(F.col(path_col)))
    return out.drop(path_col) if drop_path else out


def with_ingest_timestamp(df: DataFrame, at=None, name: str = "ingest_timestamp") -> DataFrame:
    """Stamp every row with the load time: ``at`` for repeatable runs, else the query's
    current timestamp (one value for the whole query)."""
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(name, value)
