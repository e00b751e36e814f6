"""Dimension history over many loads: sequential replay and a one-pass rebuild."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.operators.scd import (
    DEFAULT_BROADCAST_BYTES,
    LoadProfile,
    ScdSpec,
    apply_load,
    profile_loads,
    seen_versions,
    ts_literal,
)
from dimflow.session import new_work_dir

log = logging.getLogger(__name__)


def store_apart(df: DataFrame, column: str) -> DataFrame:
    """Store rows in a new shared folder, apart by the integer ``column``, and read them back.

    A filter on that column then opens only its own files. Storing also cuts the lineage: the plan
    does not grow with every load, and a lost executor does not replay earlier loads.
    """
    folder = new_work_dir(df.sparkSession, "replay")
    df.write.partitionBy(column).parquet(folder)
    kinds = T.StructType([f for f in df.schema.fields if f.name != column] + [df.schema[column]])
    return df.sparkSession.read.schema(kinds).parquet(folder)


@dataclass
class ReplayResult:
    dimension: DataFrame
    merged: list = field(default_factory=list)
    skipped: list = field(default_factory=list)
    empty: list = field(default_factory=list)
    summary: list = field(default_factory=list)


def replay_loads(
    dim: DataFrame,
    loads: DataFrame,
    spec: ScdSpec,
    load_col: str = "load_seq",
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES,
    on_load: Callable[[object, DataFrame], None] | None = None,
    summarize: bool = False,
) -> ReplayResult:
    """Merge every load of ``loads`` in ascending ``load_col`` order, each against the
    dimension left by the one before. Loads repeating a non-NULL key are skipped whole.

    All loads are profiled in one aggregate pass, and the inserts of every load are decided
    in one set-based pass (:func:`first_sightings`). A merge only ever changes current rows
    (closes and overwrites match ``is_current`` rows; inserts are current), so closed history
    is immutable: each load rewrites only the current slice, and the rows it closes are kept
    as an appended piece. The work per load therefore follows the number of current rows,
    not the length of the history. Loads are stored apart from each other, and current rows apart from closed ones;
    ``on_load(load, dimension)`` receives the whole dimension after a load. With
    ``summarize``, ``summary`` lists per load (load, status, rows, closed, overwritten,
    inserted).
    """
    profiles = {
        r[load_col]: LoadProfile(int(r["rows"]), int(r["repeated_keys"]), int(r["bytes"] or 0))
        for r in profile_loads(loads, spec.key, by=[load_col]).collect()
    }
    rejected = sorted(seq for seq, p in profiles.items() if p.rejected)
    total_bytes = sum(p.bytes for p in profiles.values())
    flagged = store_apart(first_sightings(dim, loads, spec, load_col, rejected, broadcast=total_bytes <= broadcast_limit_bytes), load_col)
    result = ReplayResult(dim)
    # Rows whose flag is NULL can never be matched, so they stay with the immutable part.
    live = F.coalesce(F.col(spec.is_current), F.lit(False))
    closed_pieces = [dim.where(~live)]
    current = dim.where(live)

    def whole() -> DataFrame:
        out = current
        for piece in closed_pieces:
            out = out.unionByName(piece)
        return out

    for seq in sorted(profiles):
        this = flagged.where(F.col(load_col) == F.lit(seq))
        stage = this.select(*spec.columns)
        inserts = this.where(F.col("_first_sighting")).select(*spec.columns)
        step = apply_load(
            current, stage, spec, broadcast_limit_bytes, profile=profiles[seq], with_change=summarize, inserts=inserts
        )
        if step.status in ("rejected", "empty"):
            (result.skipped if step.status == "rejected" else result.empty).append(seq)
            if summarize:
                result.summary.append((seq, step.status, profiles[seq].rows, 0, 0, 0))
            log.warning("load %s %s", seq, step.status)
            continue
        piece = store_apart(step.dimension.withColumn("_live", live.cast("int")), "_live")
        if summarize:
            counts = {r[0]: r[1] for r in piece.groupBy("change").count().collect() if r[0] is not None}
            result.summary.append(
                (seq, "merged", profiles[seq].rows, counts.get("closed", 0), counts.get("overwritten", 0), counts.get("inserted", 0))
            )
            piece = piece.drop("change")
        current = piece.where("_live = 1").drop("_live")
        closed_pieces.append(piece.where("_live = 0").drop("_live"))
        result.merged.append(seq)
        if on_load is not None:
            on_load(seq, whole())
    result.dimension = whole()
    return result


def first_sightings(
    dim: DataFrame,
    loads: DataFrame,
    spec: ScdSpec,
    load_col: str,
    rejected: Sequence = (),
    broadcast: bool | None = None,
) -> DataFrame:
    """Staged rows of the accepted loads, flagged ``_first_sighting`` when the merge of their
    load inserts them.

    After a load is merged, every (key, version) it staged is in the dimension (it was there
    or it was inserted), and merges never delete rows or change keys or versions. So a staged
    row is inserted exactly when its (key, version), NULLs equal, is in neither the starting
    dimension nor any earlier accepted load: one set-based pass decides the inserts of all
    loads, and the sequential merges only apply closes and overwrites.

    With ``broadcast`` (all loads together of checked, bounded size) the loads' pairs are
    broadcast and the dimension is only scanned, never shuffled.
    """
    k, v = spec.key, spec.tracked
    accepted = loads.where(~F.col(load_col).isin(list(rejected))) if rejected else loads
    first = accepted.groupBy(k, v).agg(F.min(load_col).alias("_first_load"))
    first = first.select(F.col(k).alias("_fk"), F.col(v).alias("_fv"), "_first_load")
    known = seen_versions(dim, accepted, spec, broadcast=broadcast).select(
        F.col("_k").alias("_dk"), F.col("_v").alias("_dv"), F.lit(True).alias("_known")
    )
    flagged = accepted.join(first, accepted[k].eqNullSafe(first["_fk"]) & accepted[v].eqNullSafe(first["_fv"]), "left")
    flagged = flagged.join(known, flagged[k].eqNullSafe(known["_dk"]) & flagged[v].eqNullSafe(known["_dv"]), "left")
    return flagged.select(
        *[F.col(c) for c in spec.columns],
        F.col(load_col),
        ((F.col(load_col) == F.col("_first_load")) & F.col("_known").isNull()).alias("_first_sighting"),
    )


def rebuild_history(loads: DataFrame, spec: ScdSpec, order: Sequence[str]) -> DataFrame:
    """The dimension that merging ``loads`` one after another from an empty dimension gives,
    computed in one windowed pass instead of one merge per load.

    ``loads`` holds at most one row per key and load; ``order`` columns order the loads.
    From an empty start each key evolves on its own, and for a non-NULL key:

    * every distinct version (NULLs equal) is inserted exactly once, at its first load;
    * that row stays current through the run of consecutive loads that repeat the version,
      each overwriting its attributes, so it ends with the attributes of the run's last
      row, while its load time and ``valid_from`` come from the inserting row;
    * the next load after the run closes it with ``valid_to`` = that load's version;
    * a version seen again later (not in its first run) inserts and overwrites nothing.

    A NULL key is never closed or overwritten: each distinct version is inserted once from
    its first load and stays current. Windows are partitioned by key over at most one row
    per load, so a key's work is bounded by the number of loads, not by its landing rows.
    """
    k, v = spec.key, spec.tracked
    attrs = set(spec.attributes)
    fixed = [c for c in spec.columns if c not in attrs]
    inserting_cols = fixed + ([spec.created] if spec.created in attrs else [])
    by_key = Window.partitionBy(k).orderBy("_pos")
    by_version = Window.partitionBy(k, v)
    by_run = Window.partitionBy(k, "_run")

    seq = loads.select(*[F.col(c) for c in spec.columns], F.struct(*[F.col(c) for c in order]).alias("_pos"))
    prev = F.lag(F.struct(F.col(v).alias("v"))).over(by_key)
    seq = seq.withColumn("_run_start", F.when(prev.isNull() | ~F.col(v).eqNullSafe(prev["v"]), 1).otherwise(0))
    seq = seq.withColumn("_run", F.sum("_run_start").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    seq = seq.withColumn("_next", F.lead(F.struct(F.col(v).alias("v"))).over(by_key))
    seq = (
        seq.withColumn("_first_of_version", F.min("_pos").over(by_version))
        .withColumn("_run_first", F.min("_pos").over(by_run))
        .withColumn("_run_last", F.max("_pos").over(by_run))
        .withColumn("_ins", F.min_by(F.struct(*[F.col(c) for c in inserting_cols]), F.col("_pos")).over(by_run))
    )

    # Non-NULL keys: one row per first run of a version, taken at the run's last load.
    # NULL keys: each distinct version once, from its first load, left current.
    # Both kinds are selected and shaped in one projection, so the windows run once.
    null_key = F.col(k).isNull()
    keep = (
        ~null_key & (F.col("_run_first") == F.col("_first_of_version")) & (F.col("_pos") == F.col("_run_last"))
    ) | (null_key & (F.col("_pos") == F.col("_first_of_version")))

    def inserted(c):
        return F.when(null_key, F.col(c)).otherwise(F.col(f"_ins.{c}"))

    created_at_insert = inserted(spec.created) if spec.created in inserting_cols else F.col(spec.created)
    start = F.greatest(F.coalesce(F.col(v), created_at_insert), ts_literal(spec.floor))
    open_row = null_key | F.col("_next").isNull()
    return seq.where(keep).select(
        *[F.col(c) if c in attrs else inserted(c).alias(c) for c in spec.columns],
        start.alias(spec.valid_from),
        F.when(open_row, ts_literal(spec.open_end)).otherwise(F.col("_next.v")).alias(spec.valid_to),
        open_row.alias(spec.is_current),
    )


def order_versions(versions: DataFrame, spec: ScdSpec) -> DataFrame:
    """The dimension in which each key's versions follow one another in time, however they arrived.

    ``versions`` holds one row per key and version (NULLs equal). A version is valid until the next one
    starts, the last one is current, and a NULL version comes first. So the intervals of a key
    neither overlap nor leave gaps. Versions of the NULL key are no history of one thing: each is
    current, and each is a window of its own, so that many of them do not meet in one task.
    """
    k, v = F.col(spec.key), F.col(spec.tracked)
    starts = F.least(F.greatest(F.coalesce(v, F.col(spec.created)), ts_literal(spec.floor)), ts_literal(spec.open_end))
    following = Window.partitionBy(k, F.when(k.isNull(), v)).orderBy(v.asc_nulls_first())
    placed = versions.withColumn("_from", starts).withColumn("_next", F.lead("_from").over(following))
    end = F.coalesce("_next", ts_literal(spec.open_end))
    return placed.select(
        *spec.columns,
        F.least("_from", end).alias(spec.valid_from),
        end.alias(spec.valid_to),
        F.col("_next").isNull().alias(spec.is_current),
    )
