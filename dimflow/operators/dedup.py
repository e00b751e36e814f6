"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.columns import named


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A 64-bit hash of the given (default: all) columns, used as a last, stable tiebreak."""
    cols = list(columns) if columns is not None else df.columns
    return F.xxhash64(*[named(c) for c in cols])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by`` (descending, NULLs last).

    Keys group with NULLs equal. ``tiebreak`` columns (already directed) decide among rows
    tied on ``order_by``; without one any tied row may win. The ``row_number() == 1`` shape
    lets Spark insert a partial top-1 per key before the shuffle (``WindowGroupLimit``), so a
    key holding a large share of rows sends at most one row per input partition across the
    network.
    """
    ordering = [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order_by]
    window = Window.partitionBy(*[named(k) for k in keys]).orderBy(*ordering, *tiebreak)
    rn = "__latest_rn"
    return df.withColumn(rn, F.row_number().over(window)).where(F.col(rn) == 1).drop(rn)
