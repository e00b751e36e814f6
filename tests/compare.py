"""Helpers to compare Spark results with rows computed another way."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

UTC = dt.timezone.utc


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list:
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def duckdb_rows(data_dir: str, sql: str, tables: list[str] | None = None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or sorted(f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet"))
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, df.collect()


def assert_same(spark_df, expected_cols, expected_rows, name=""):
    cols, rows = spark_rows(spark_df)
    assert list(cols) == list(expected_cols), f"{name}: columns {cols} != {expected_cols}"
    got, want = norm_rows(rows), norm_rows(expected_rows)
    if got != want:
        extra = [r for r in got if r not in want][:3]
        missing = [r for r in want if r not in got][:3]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")


def explain_text(df, mode: str = "formatted") -> str:
    """The text that ``df.explain(mode)`` prints."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
