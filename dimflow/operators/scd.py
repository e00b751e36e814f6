"""Slowly changing dimension merge: Type 2 versions with Type 1 overwrites.

For each staged row, with versions (the tracked column) compared null-safely:

* a current dimension row with the same non-NULL key and a different version is closed:
  ``valid_to`` takes the staged version and ``is_current`` becomes false;
* a current dimension row with the same non-NULL key and the same version has its
  attributes overwritten by the staged values, NULLs included (Type 1);
* a staged (key, version) found in no dimension row, current or closed, NULLs equal, is
  inserted as a new current version, ``valid_from`` being the later of
  coalesce(version, creation time) and the history floor, ``valid_to`` the open end.

Keys match with plain equality for the two updates but null-safely for the insert test, so
NULL keys are only ever inserted. Every test is made against the dimension before the load;
the three steps therefore collapse into one rewrite of the dimension plus one insert set.
The test is "different", not "newer": replaying an older, already seen version closes the
current row and inserts nothing, and the floor can leave a closed row ending before it starts.
A load must hold each non-NULL key at most once; :func:`profile_load` finds loads that do not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.operators.dedup import row_fingerprint

UTC = dt.timezone.utc


@dataclass(frozen=True)
class ScdSpec:
    """Column roles of a dimension.

    ``columns`` are the business columns in table order (key, tracked version, attributes and
    any others such as a load time); the history columns follow them.
    """

    key: str
    tracked: str
    created: str
    attributes: tuple[str, ...]
    columns: tuple[str, ...]
    floor: dt.datetime
    open_end: dt.datetime
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    is_current: str = "is_current"

    @property
    def history(self) -> tuple[str, str, str]:
        return (self.valid_from, self.valid_to, self.is_current)

    @property
    def dimension_columns(self) -> tuple[str, ...]:
        return self.columns + self.history


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal that means the same instant whatever the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------------------------------
# Load checks


@dataclass
class LoadProfile:
    rows: int
    repeated_keys: int
    bytes: int

    @property
    def empty(self) -> bool:
        return self.rows == 0

    @property
    def rejected(self) -> bool:
        return self.repeated_keys > 0


def row_bytes(df: DataFrame) -> Column:
    """Measured width of a row: text lengths in bytes plus 8 bytes per other value."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    return sum(parts[1:], parts[0]).cast("long") if parts else F.lit(0).cast("long")


def profile_loads(stage: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by`` (one row overall when empty): rows, repeated non-NULL keys and
    measured bytes. One partially aggregated pass, so a hot key is counted map-side."""
    per_key = stage.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(row_bytes(stage)).alias("b")
    )
    return per_key.groupBy(*by).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), True)).cast("long").alias("repeated_keys"),
        F.sum("b").cast("long").alias("bytes"),
    )


def profile_load(stage: DataFrame, key: str) -> LoadProfile:
    row = profile_loads(stage, key).collect()
    if not row or row[0]["rows"] is None:
        return LoadProfile(0, 0, 0)
    r = row[0]
    return LoadProfile(int(r["rows"]), int(r["repeated_keys"]), int(r["bytes"] or 0))


# ---------------------------------------------------------------------------------------
# The three steps, each on its own


def _staged(stage: DataFrame, spec: ScdSpec, names: Sequence[str]) -> DataFrame:
    return stage.select(*[F.col(c).alias(f"_s_{c}") for c in names])


def join_side(df: DataFrame, broadcast: bool | None) -> DataFrame:
    """``df`` marked to be broadcast, or to be shuffled (False), in its next join; None leaves it to Spark.

    Spark's own choice goes by the size of compressed files, of which rows in memory are a multiple.
    """
    return df if broadcast is None else df.hint("broadcast" if broadcast else "merge")


def _match(dim: DataFrame, stage: DataFrame, spec: ScdSpec, broadcast: bool | None) -> DataFrame:
    """Each dimension row with the staged row of its key when the row is current
    (left join; plain key equality, so NULL keys never match)."""
    s = join_side(_staged(stage, spec, [spec.key, spec.tracked, *spec.attributes]), broadcast)
    cond = (dim[spec.key] == s[f"_s_{spec.key}"]) & dim[spec.is_current]
    return dim.join(s, cond, "left")


def version_changed(left: Column, right: Column) -> Column:
    """True when two versions differ, NULL equal to NULL and unequal to any value."""
    return ~left.eqNullSafe(right)


def _flags(spec: ScdSpec) -> tuple[Column, Column]:
    matched = F.col(f"_s_{spec.key}").isNotNull()
    changed = version_changed(F.col(spec.tracked), F.col(f"_s_{spec.tracked}"))
    return matched & changed, matched & ~changed


def close_changed(dim: DataFrame, stage: DataFrame, spec: ScdSpec, broadcast: bool | None = None) -> DataFrame:
    """Current rows whose staged version differs, returned closed (Type 2 close)."""
    close, _ = _flags(spec)
    j = _match(dim, stage, spec, broadcast).where(close)
    return j.select(
        *[
            F.col(f"_s_{spec.tracked}").alias(c) if c == spec.valid_to
            else F.lit(False).alias(c) if c == spec.is_current
            else F.col(c)
            for c in spec.dimension_columns
        ]
    )


def overwrite_unchanged(dim: DataFrame, stage: DataFrame, spec: ScdSpec, broadcast: bool | None = None) -> DataFrame:
    """Current rows whose staged version is the same, with attributes overwritten (Type 1)."""
    _, overwrite = _flags(spec)
    attrs = set(spec.attributes)
    j = _match(dim, stage, spec, broadcast).where(overwrite)
    return j.select(*[F.col(f"_s_{c}").alias(c) if c in attrs else F.col(c) for c in spec.dimension_columns])


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    conds = [left[a].eqNullSafe(right[b]) for a, b in pairs]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def seen_versions(dim: DataFrame, stage: DataFrame, spec: ScdSpec, broadcast: bool | None = None) -> DataFrame:
    """Distinct staged (key, version) pairs that some dimension row carries, NULLs equal.

    With ``broadcast`` the staged pairs are broadcast and the dimension is only scanned
    (two columns), never shuffled; the result is at most the size of the load.
    """
    kv = stage.select(F.col(spec.key).alias("_k"), F.col(spec.tracked).alias("_v")).distinct()
    d = dim.select(F.col(spec.key).alias("_dk"), F.col(spec.tracked).alias("_dv"))
    kv = join_side(kv, broadcast)
    hits = d.join(kv, _null_safe_on(d, kv, [("_dk", "_k"), ("_dv", "_v")]), "left_semi")
    return hits.select(F.col("_dk").alias("_k"), F.col("_dv").alias("_v")).distinct()


def stamp_new_versions(rows: DataFrame, spec: ScdSpec) -> DataFrame:
    """Staged rows as new current versions: valid_from = greatest(coalesce(version,
    created), floor) (the floor when both are NULL), valid_to = open end, is_current."""
    start = F.greatest(F.coalesce(F.col(spec.tracked), F.col(spec.created)), ts_literal(spec.floor))
    return rows.select(
        *[F.col(c) for c in spec.columns],
        start.alias(spec.valid_from),
        ts_literal(spec.open_end).alias(spec.valid_to),
        F.lit(True).alias(spec.is_current),
    )


def unseen_versions(stage: DataFrame, dim: DataFrame, spec: ScdSpec, broadcast: bool | None = None) -> DataFrame:
    """Staged rows whose (key, version) is in no dimension row, stamped as new versions."""
    if broadcast:
        seen = F.broadcast(seen_versions(dim, stage, spec, broadcast=True))
        cond = _null_safe_on(stage, seen, [(spec.key, "_k"), (spec.tracked, "_v")])
        fresh = stage.join(seen, cond, "left_anti")
    else:
        d = join_side(dim.select(F.col(spec.key).alias("_dk"), F.col(spec.tracked).alias("_dv")), broadcast)
        fresh = stage.join(d, _null_safe_on(stage, d, [(spec.key, "_dk"), (spec.tracked, "_dv")]), "left_anti")
    return stamp_new_versions(fresh, spec)


# ---------------------------------------------------------------------------------------
# The merge


def rewrite_dimension(
    dim: DataFrame,
    stage: DataFrame,
    spec: ScdSpec,
    broadcast: bool | None = None,
    with_change: bool = False,
) -> DataFrame:
    """Every dimension row after the load's closes and Type 1 overwrites (no inserts)."""
    close, overwrite = _flags(spec)
    attrs = set(spec.attributes)
    j = _match(dim, stage, spec, broadcast)
    cols: list[Column] = []
    for c in spec.dimension_columns:
        if c in attrs:
            cols.append(F.when(overwrite, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        elif c == spec.valid_to:
            cols.append(F.when(close, F.col(f"_s_{spec.tracked}")).otherwise(F.col(c)).alias(c))
        elif c == spec.is_current:
            cols.append(F.when(close, F.lit(False)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    if with_change:
        differs = [~F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in spec.attributes]
        any_diff = differs[0]
        for d in differs[1:]:
            any_diff = any_diff | d
        cols.append(
            F.when(close, F.lit("closed")).when(overwrite & any_diff, F.lit("overwritten")).alias("change")
        )
    return j.select(*cols)


def merge_dimension(
    dim: DataFrame,
    stage: DataFrame,
    spec: ScdSpec,
    broadcast: bool | None = None,
    with_change: bool = False,
    inserts: DataFrame | None = None,
) -> DataFrame:
    """The whole new dimension after merging one load (no rows deleted; the row count grows
    by the inserted rows). The caller guarantees one staged row per non-NULL key.

    With ``broadcast`` (a load of checked, bounded size) the dimension is rewritten by a
    map-side broadcast hash join and never shuffled. With False both joins shuffle on their
    keys and AQE splits skewed partitions; None leaves the choice to Spark. ``inserts``, when the caller already knows which
    staged rows are unseen, replaces the insert test.

    ``with_change`` adds a ``change`` column: 'closed', 'overwritten' (some attribute
    differs null-safely), 'inserted', or NULL for rows left as they were.
    """
    updated = rewrite_dimension(dim, stage, spec, broadcast, with_change)
    inserted = unseen_versions(stage, dim, spec, broadcast) if inserts is None else stamp_new_versions(inserts, spec)
    if with_change:
        inserted = inserted.withColumn("change", F.lit("inserted"))
    return updated.unionByName(inserted)


@dataclass
class MergeResult:
    """Outcome of applying one load: ``status`` is 'merged', 'empty' or 'rejected'."""

    status: str
    dimension: DataFrame
    profile: LoadProfile
    broadcast: bool = False
    notes: list[str] = field(default_factory=list)


#: Largest load that is broadcast. Every broadcast passes through Spark's driver, once for each load,
#: so a long series of large loads is joined by shuffles instead.
DEFAULT_BROADCAST_BYTES = 8 * 1024 * 1024


def apply_load(
    dim: DataFrame,
    stage: DataFrame,
    spec: ScdSpec,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES,
    profile: LoadProfile | None = None,
    with_change: bool = False,
    inserts: DataFrame | None = None,
) -> MergeResult:
    """Check a load, then merge it.

    A load holding a non-NULL key twice is rejected and an empty load changes nothing; in
    both cases the dimension is returned as it was. The load is broadcast only when its
    measured size is within ``broadcast_limit_bytes``.
    """
    profile = profile or profile_load(stage, spec.key)
    if profile.rejected:
        return MergeResult("rejected", dim, profile)
    if profile.empty:
        return MergeResult("empty", dim, profile)
    use_broadcast = profile.bytes <= broadcast_limit_bytes
    merged = merge_dimension(
        dim, stage.select(*spec.columns), spec, broadcast=use_broadcast, with_change=with_change, inserts=inserts
    )
    return MergeResult("merged", merged, profile, broadcast=use_broadcast)


def scd_merge(
    dim: DataFrame,
    stage: DataFrame,
    spec: ScdSpec,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """The dimension after merging one load (rejected or empty loads leave it unchanged);
    see :func:`apply_load`."""
    return apply_load(dim, stage, spec, broadcast_limit_bytes).dimension


# ---------------------------------------------------------------------------------------
# Repair


def reopen_latest(dim: DataFrame, spec: ScdSpec) -> tuple[DataFrame, DataFrame]:
    """Give every key without a current row one again: (the reopened rows, the whole repaired dimension).

    Replaying a version that is closed already leaves its key without a current row. Of such a key,
    the row with the latest version is reopened (NULL versions lowest; among ties one whole row,
    always the same); no other row changes. NULL keys stay as they are. Keys are tested in one
    partially aggregated pass over two columns, and only rows of the keys at fault are then ranked.
    """
    live = F.coalesce(F.col(spec.is_current), F.lit(False))
    lost = dim.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.bool_or(live).alias("live")).where(~F.col("live")).select(F.col(spec.key).alias("_lost"))
    at_fault = dim.join(lost, dim[spec.key] == F.col("_lost"), "left_semi")
    order = Window.partitionBy(spec.key).orderBy(F.col(spec.tracked).desc_nulls_last(), row_fingerprint(dim, spec.dimension_columns).desc())
    ranked = at_fault.withColumn("_first", F.row_number().over(order) == 1)
    changes = {spec.valid_to: ts_literal(spec.open_end), spec.is_current: F.lit(True)}
    repaired = ranked.select(*[F.when(F.col("_first"), changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in spec.dimension_columns], "_first")
    untouched = dim.join(lost, dim[spec.key] == F.col("_lost"), "left_anti").select(*spec.dimension_columns)
    return repaired.where("_first").drop("_first"), untouched.unionByName(repaired.drop("_first"))
