"""Vehicle dimension jobs and reports: merges of staged loads into the history dimension,
replays, a rebuild from landing, and audits of the published dimension."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.functions.columns import text_of
from dimflow.operators.dedup import latest_per_key, row_fingerprint
from dimflow.operators.history import order_versions, rebuild_history, replay_loads
from dimflow.operators.scd import (
    ScdSpec,
    apply_load,
    close_changed,
    profile_load,
    overwrite_unchanged,
    profile_loads,
    reopen_latest,
    ts_literal,
    unseen_versions,
)
from dimflow.plans.vehicle import conform_vehicles, raw_vehicle_key, vehicle_landing
from dimflow.schema import (
    INGEST_PARTS,
    VEHICLE_ATTRIBUTES,
    VEHICLE_CREATED,
    VEHICLE_DIMENSION_COLUMNS,
    VEHICLE_KEY,
    VEHICLE_STAGING_COLUMNS,
    VEHICLE_TRACKED,
    vehicle_dimension_schema,
)
from dimflow.session import load_table, new_work_dir, run_name
from dimflow.sources.history_store import HistoryStore
from dimflow.sources.snapshots import publish_snapshot

UTC = dt.timezone.utc

VEHICLE_SPEC = ScdSpec(
    key=VEHICLE_KEY,
    tracked=VEHICLE_TRACKED,
    created=VEHICLE_CREATED,
    attributes=VEHICLE_ATTRIBUTES,
    columns=VEHICLE_STAGING_COLUMNS,
    floor=dt.datetime(2026, 3, 1, tzinfo=UTC),
    open_end=dt.datetime(9999, 12, 31, tzinfo=UTC),
)

LOAD_COL = "load_seq"


def vehicle_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "vehicle_dim").select(*VEHICLE_DIMENSION_COLUMNS)


def staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "vehicle_stage_loads")


def staged_load(spark: SparkSession, data_dir: str, seq: int = 1) -> DataFrame:
    """The rows of one staged load, without the load number."""
    loads = staged_loads(spark, data_dir)
    return loads.where(F.col(LOAD_COL) == F.lit(seq)).select(*VEHICLE_STAGING_COLUMNS)


# ---------------------------------------------------------------------------------------
# One load against the published dimension


def vehicle_scd_close_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows that load 1 closes, as they are after closing (Type 2 close)."""
    return close_changed(vehicle_dimension(spark, data_dir), staged_load(spark, data_dir), VEHICLE_SPEC)


def vehicle_scd_type1_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows that load 1 overwrites, with the staged attributes (Type 1 update)."""
    return overwrite_unchanged(vehicle_dimension(spark, data_dir), staged_load(spark, data_dir), VEHICLE_SPEC)


def vehicle_scd_unseen_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of load 1 whose (key, version) the dimension lacks, stamped as new versions."""
    return unseen_versions(staged_load(spark, data_dir), vehicle_dimension(spark, data_dir), VEHICLE_SPEC)


def staging_to_dimension(
    dim: DataFrame,
    stage: DataFrame,
    store_root: str,
    view: str,
) -> tuple[str, int | None]:
    """Merge one staged load into the dimension kept under ``store_root`` and publish it.

    The dimension is a :class:`~dimflow.sources.history_store.HistoryStore`; ``dim`` is the
    starting dimension, used when the store holds no version yet. A load repeating a
    non-NULL key is rejected and an empty load changes nothing (nothing is written);
    otherwise the next version is written (current rows, plus the rows the load closed) and
    ``view`` is repointed to it only after the write succeeded. Returns the status
    ('merged', 'rejected' or 'empty') and the new version (or None).
    """
    spark = dim.sparkSession
    profile = profile_load(stage, VEHICLE_KEY)
    if profile.rejected or profile.empty:
        return ("rejected" if profile.rejected else "empty"), None
    store = HistoryStore(spark, store_root, VEHICLE_SPEC, dim.select(*VEHICLE_DIMENSION_COLUMNS).schema)
    versions = store.versions()
    version = versions[-1] + 1 if versions else 0
    loads = stage.select(*VEHICLE_STAGING_COLUMNS).withColumn(LOAD_COL, F.lit(1))
    store.write_version(version, loads, LOAD_COL, initial=dim if version == 0 else None, profiles={1: profile})
    store.publish(view, version)
    return "merged", version


def vehicle_staging_to_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge load 1 into the dimension, publish it, and return the published dimension."""
    work = new_work_dir(spark, "vehicle_dimension")
    view = "dim_vehicles_" + os.path.basename(work).rsplit("-", 1)[-1]
    dim = vehicle_dimension(spark, data_dir)
    status, version = staging_to_dimension(dim, staged_load(spark, data_dir), work + "/dimension", view)
    if version is None:
        return dim
    return spark.table(view).select(*VEHICLE_DIMENSION_COLUMNS)


def vehicle_dimension_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted, closed or overwritten by merging load 1 into the dimension.

    A rejected or empty load changes nothing, so it lists no rows.
    """
    dim = vehicle_dimension(spark, data_dir)
    stage = staged_load(spark, data_dir)
    result = apply_load(dim, stage, VEHICLE_SPEC, with_change=True)
    cols = ["change", VEHICLE_KEY, VEHICLE_TRACKED, "valid_from", "valid_to", "is_current"]
    if result.status != "merged":
        return dim.select(F.lit(None).cast("string").alias("change"), *cols[1:]).where(F.lit(False))
    return result.dimension.where(F.col("change").isNotNull()).select(*cols)


def vehicle_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new text of each attribute that load 1's Type 1 overwrites would change."""
    dim = vehicle_dimension(spark, data_dir)
    stage = staged_load(spark, data_dir)
    s = stage.select(*[F.col(c).alias(f"_s_{c}") for c in VEHICLE_STAGING_COLUMNS])
    j = dim.join(s, (dim[VEHICLE_KEY] == s[f"_s_{VEHICLE_KEY}"]) & dim["is_current"], "inner").where(
        F.col(VEHICLE_TRACKED).eqNullSafe(F.col(f"_s_{VEHICLE_TRACKED}"))
    )
    types = {f.name: f.dataType for f in vehicle_dimension_schema().fields}
    changes = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"_s_{c}")),
                F.struct(
                    F.lit(c).alias("attribute"),
                    text_of(F.col(c), types[c]).alias("old_value"),
                    text_of(F.col(f"_s_{c}"), types[c]).alias("new_value"),
                ),
            )
            for c in VEHICLE_ATTRIBUTES
        ]
    )
    exploded = j.select(VEHICLE_KEY, VEHICLE_TRACKED, F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
    return exploded.select(VEHICLE_KEY, VEHICLE_TRACKED, "c.attribute", "c.old_value", "c.new_value")


# ---------------------------------------------------------------------------------------
# All staged loads


def replay_all_loads(spark: SparkSession, data_dir: str):
    dim = vehicle_dimension(spark, data_dir)
    loads = staged_loads(spark, data_dir)
    return replay_loads(dim, loads, VEHICLE_SPEC, load_col=LOAD_COL)


def vehicle_dimension_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension after merging every staged load in load order (loads repeating a
    non-NULL key skipped), stored by checkpoint between loads."""
    return replay_all_loads(spark, data_dir).dimension


def vehicle_replay_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged load, in replay order: whether it was merged, skipped (repeated key) or
    empty, its rows, and how many dimension rows it closed, overwrote and inserted."""
    dim = vehicle_dimension(spark, data_dir)
    loads = staged_loads(spark, data_dir)
    result = replay_loads(dim, loads, VEHICLE_SPEC, load_col=LOAD_COL, summarize=True)
    return spark.createDataFrame(
        result.summary,
        "load_seq int, status string, rows long, closed long, overwritten long, inserted long",
    )


def vehicle_fleet_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with a valid version at 23:59:59 UTC of each month end, March to June 2026,
    after all staged loads are merged."""
    dim = replay_all_loads(spark, data_dir).dimension
    ends = [dt.datetime(2026, m, d, 23, 59, 59, tzinfo=UTC) for m, d in ((3, 31), (4, 30), (5, 31), (6, 30))]
    return month_end_counts(spark, dim, ends)


def month_end_counts(spark: SparkSession, dim: DataFrame, instants: list[dt.datetime]) -> DataFrame:
    """Distinct non-NULL keys having a row valid at each instant (valid_from <= t < valid_to).

    Each row is matched against the short list of instants in place (a filtered array,
    exploded), so there is no join; the distinct count is a two-level aggregation.
    """
    ts = F.array(*[ts_literal(t) for t in instants])
    live = dim.where(F.col(VEHICLE_KEY).isNotNull() & F.col("valid_to").isNotNull())
    hits = live.select(
        VEHICLE_KEY,
        F.explode(F.filter(ts, lambda t: (F.col("valid_from") <= t) & (t < F.col("valid_to")))).alias("month_end"),
    )
    counted = hits.groupBy("month_end").agg(F.count_distinct(VEHICLE_KEY).alias("vehicles"))
    wanted = spark.createDataFrame([(t,) for t in instants], "month_end timestamp")
    return wanted.join(counted, "month_end", "left").select(
        "month_end", F.coalesce(F.col("vehicles"), F.lit(0)).cast("long").alias("vehicles")
    )


def vehicle_merge_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each staged row would do to the published dimension, each load judged alone:
    overwrite, close_and_insert, close_only, insert or none."""
    dim = vehicle_dimension(spark, data_dir)
    loads = staged_loads(spark, data_dir)
    # Per dimension (key, version): does it exist, and is one of its rows current?
    versions = dim.groupBy(VEHICLE_KEY, VEHICLE_TRACKED).agg(F.max(F.col("is_current").cast("int")).alias("_cur_same"))
    current_keys = dim.where(F.col("is_current") & F.col(VEHICLE_KEY).isNotNull()).select(
        F.col(VEHICLE_KEY).alias("_ck")
    ).distinct()
    v = versions.select(F.col(VEHICLE_KEY).alias("_vk"), F.col(VEHICLE_TRACKED).alias("_vv"), "_cur_same")
    j = loads.join(
        v, loads[VEHICLE_KEY].eqNullSafe(v["_vk"]) & loads[VEHICLE_TRACKED].eqNullSafe(v["_vv"]), "left"
    ).join(current_keys, F.col(VEHICLE_KEY) == F.col("_ck"), "left")
    # A matched (key, version) group always carries a non-NULL flag, even for NULL keys.
    seen = F.col("_cur_same").isNotNull()
    has_current = F.col("_ck").isNotNull()
    same_current = F.col(VEHICLE_KEY).isNotNull() & (F.col("_cur_same") == 1)
    action = (
        F.when(same_current, "overwrite")
        .when(has_current & ~seen, "close_and_insert")
        .when(has_current & seen, "close_only")
        .when(~seen, "insert")
        .otherwise("none")
    )
    return j.select(LOAD_COL, VEHICLE_KEY, VEHICLE_TRACKED, action.alias("action"))


def vehicle_stage_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged load: rows, NULL keys and versions, repeated keys, keys new to the
    dimension, and whether the load is rejected."""
    loads = staged_loads(spark, data_dir)
    dim_keys = vehicle_dimension(spark, data_dir).where(F.col(VEHICLE_KEY).isNotNull()).select(
        F.col(VEHICLE_KEY).alias("_dk")
    ).distinct()
    per_key = loads.groupBy(LOAD_COL, VEHICLE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(VEHICLE_TRACKED).isNull(), True)).alias("nv"),
    )
    flagged = per_key.join(dim_keys, per_key[VEHICLE_KEY] == dim_keys["_dk"], "left")
    return flagged.groupBy(LOAD_COL).agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col(VEHICLE_KEY).isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_keys"),
        F.sum("nv").cast("long").alias("null_versions"),
        F.count(F.when(F.col(VEHICLE_KEY).isNotNull() & (F.col("n") > 1), True)).cast("long").alias("repeated_keys"),
        F.count(F.when(F.col(VEHICLE_KEY).isNotNull() & F.col("_dk").isNull(), True)).cast("long").alias("new_keys"),
    ).withColumn("rejected", F.col("repeated_keys") > 0)


def vehicle_staging_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL vehicle keys staged more than once in one load; their loads are rejected."""
    loads = staged_loads(spark, data_dir)
    return (
        loads.where(F.col(VEHICLE_KEY).isNotNull())
        .groupBy(LOAD_COL, VEHICLE_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )


def rejected_loads(loads: DataFrame) -> DataFrame:
    """The load numbers holding a repeated non-NULL key, which merges must reject."""
    prof = profile_loads(loads, VEHICLE_KEY, by=[LOAD_COL])
    return prof.where(F.col("repeated_keys") > 0).select(LOAD_COL, F.lit(True).alias("rejected"))


def vehicle_unmerged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions (key, modification time; NULLs equal) that landing delivered but the dimension never received.

    The dimension received its own versions and those of every accepted load; a load that repeats
    a non-NULL key is rejected whole. Landing is reduced to distinct versions before it meets them.
    """
    landing = vehicle_landing(spark, data_dir).select(
        raw_vehicle_key().alias(VEHICLE_KEY), F.col("lastModifiedDate").alias(VEHICLE_TRACKED), "ingest_timestamp")
    landed = landing.groupBy(VEHICLE_KEY, VEHICLE_TRACKED).agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingest_timestamp").alias("first_landed"), F.max("ingest_timestamp").alias("last_landed"))
    loads = staged_loads(spark, data_dir)
    accepted = loads.join(rejected_loads(loads), LOAD_COL, "left_anti")
    version = F.col(VEHICLE_KEY).alias("_key"), F.col(VEHICLE_TRACKED).alias("_version")
    received = vehicle_dimension(spark, data_dir).select(*version).union(accepted.select(*version)).distinct()
    return landed.join(received, landed[VEHICLE_KEY].eqNullSafe(F.col("_key")) & landed[VEHICLE_TRACKED].eqNullSafe(F.col("_version")), "left_anti")


def vehicle_dimension_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair vehicles without a current row and publish the whole dimension as a new snapshot; returns the reopened rows."""
    work = new_work_dir(spark, "vehicle_reopen")
    return repair_dimension(vehicle_dimension(spark, data_dir), work, run_name(work, "dim_vehicles_repaired"))


def repair_dimension(dim: DataFrame, root: str, view: str) -> DataFrame:
    """Reopen the latest version of every vehicle without a current row, store the dimension as a new
    snapshot under ``root`` and point ``view`` to it. Returns the reopened rows; a second repair returns none."""
    reopened, repaired = reopen_latest(dim, VEHICLE_SPEC)
    publish_snapshot(repaired, root, view)
    return reopened


def vehicle_dimension_ordered_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension rebuilt from its own and all staged versions, each in its place in time, and published."""
    work = new_work_dir(spark, "vehicle_ordered")
    view = run_name(work, "dim_vehicles_ordered")
    rebuild_in_order(vehicle_dimension(spark, data_dir), staged_loads(spark, data_dir), work, view)
    return spark.table(view)


def rebuild_in_order(dim: DataFrame, loads: DataFrame, root: str, view: str) -> list:
    """Rebuild the dimension so that late and replayed versions leave no gap, overlap or vehicle without a current row.

    A version keeps the attributes delivered last: by the greatest load, or by ``dim`` if no load has
    it. Among rows of one load the earliest created wins, then the smallest by all columns. The result
    is a new snapshot under ``root``, to which ``view`` then points. Loads that repeat a non-NULL key are
    skipped whole; their numbers are returned.
    """
    skipped = sorted(r[0] for r in rejected_loads(loads).where(F.col(LOAD_COL).isNotNull()).collect())
    accepted = loads.where(F.col(LOAD_COL).isNull() | ~F.col(LOAD_COL).isin(skipped))
    staged = accepted.select(*VEHICLE_STAGING_COLUMNS, F.lit(True).alias("_staged"), F.col(LOAD_COL).alias("_load"))
    held = dim.select(*VEHICLE_STAGING_COLUMNS, F.lit(False).alias("_staged"), F.lit(None).cast("int").alias("_load"))
    versions = latest_per_key(
        staged.unionByName(held),
        [VEHICLE_KEY, VEHICLE_TRACKED],
        ["_staged", "_load"],
        tiebreak=[F.col(VEHICLE_CREATED).asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in VEHICLE_STAGING_COLUMNS]],
    )
    publish_snapshot(order_versions(versions, VEHICLE_SPEC), root, view)
    return skipped


def vehicle_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles current in the dimension that no staged load mentions."""
    dim = vehicle_dimension(spark, data_dir)
    loads = staged_loads(spark, data_dir).select(F.col(VEHICLE_KEY).alias("_lk"))
    current = dim.where(F.col("is_current") & F.col(VEHICLE_KEY).isNotNull())
    per_key = current.groupBy(VEHICLE_KEY).agg(
        F.count(F.lit(1)).alias("current_rows"), F.max("valid_from").alias("latest_valid_from")
    )
    return per_key.join(loads, per_key[VEHICLE_KEY] == loads["_lk"], "left_anti")


# ---------------------------------------------------------------------------------------
# Reports on the dimension


def vehicle_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version(s) of every vehicle."""
    return vehicle_dimension(spark, data_dir).where(F.col("is_current"))


def as_of(dim: DataFrame, instant: dt.datetime) -> DataFrame:
    """Rows valid at ``instant``: valid_from <= instant < valid_to (NULL valid_to never)."""
    t = ts_literal(instant)
    return dim.where((F.col("valid_from") <= t) & (F.col("valid_to") > t))


def vehicle_dimension_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension as valid at 2026-03-10 00:00:00 UTC."""
    return as_of(vehicle_dimension(spark, data_dir), dt.datetime(2026, 3, 10, tzinfo=UTC))


def vehicle_readings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed odometer reading with the dimension version that was valid when it landed."""
    readings = vehicle_landing(spark, data_dir).select(raw_vehicle_key().alias(VEHICLE_KEY), "ingest_timestamp", F.col("lastOdometer").alias("last_odometer"))
    return versions_at(readings, vehicle_dimension(spark, data_dir), "ingest_timestamp")


def versions_at(rows: DataFrame, dim: DataFrame, instant: str) -> DataFrame:
    """Add to each row the start, modification time and leasing company of its vehicle's version valid at ``instant``.

    Of several valid versions the one that starts last wins, then the one modified last. Rows without a
    valid version, or without a key, get NULLs. Versions meet each distinct pair of key and instant
    once, so repeated rows of a busy vehicle are not multiplied by its versions.
    """
    key, at = F.col(VEHICLE_KEY), F.col(instant)
    version = F.struct("valid_from", VEHICLE_TRACKED, "leasing_company")
    versions = dim.select(key.alias("_key"), "valid_from", "valid_to", version.alias("_version"))
    valid = (key == F.col("_key")) & (F.col("valid_from") <= at) & (at < F.col("valid_to"))
    found = rows.select(key, at).distinct().join(versions, valid).groupBy(VEHICLE_KEY, instant).agg(F.max("_version").alias("_version"))
    return rows.join(found, [VEHICLE_KEY, instant], "left").select(
        *rows.columns,
        F.col("_version.valid_from").alias("version_from"),
        F.col(f"_version.{VEHICLE_TRACKED}").alias("version_modified"),
        F.col("_version.leasing_company").alias("leasing_company"),
    )


def vehicle_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: versions, current rows, first/last validity start and modification."""
    dim = vehicle_dimension(spark, data_dir)
    return dim.groupBy(VEHICLE_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_current"), True)).alias("current_rows"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
        F.min(VEHICLE_TRACKED).alias("first_modified"),
        F.max(VEHICLE_TRACKED).alias("last_modified"),
    )


def vehicle_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For successive versions of each vehicle, the attributes that changed between them.

    Keys holding a repeated version are left out, since their order is not defined.
    """
    dim = vehicle_dimension(spark, data_dir).where(F.col(VEHICLE_KEY).isNotNull())
    repeated = (
        dim.groupBy(VEHICLE_KEY, VEHICLE_TRACKED).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.col(VEHICLE_KEY).alias("_rk")).distinct()
    )
    clean = dim.join(repeated, dim[VEHICLE_KEY] == repeated["_rk"], "left_anti")
    w = Window.partitionBy(VEHICLE_KEY).orderBy(F.col(VEHICLE_TRACKED).asc_nulls_first())
    prev = F.lag(F.struct(*[F.col(c) for c in (VEHICLE_TRACKED, *VEHICLE_ATTRIBUTES)])).over(w)
    with_prev = clean.select(VEHICLE_KEY, VEHICLE_TRACKED, *VEHICLE_ATTRIBUTES, prev.alias("_p"))
    names = sorted(VEHICLE_ATTRIBUTES)
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p.{c}")), F.lit(c)) for c in names]),
        lambda x: x.isNotNull(),
    )
    return with_prev.where(F.col("_p").isNotNull()).select(
        VEHICLE_KEY,
        VEHICLE_TRACKED,
        F.col(f"_p.{VEHICLE_TRACKED}").alias("previous_modified"),
        changed.alias("changed"),
    )


def vehicle_validity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive versions of a vehicle whose validity intervals do not meet.

    Rows with a non-NULL key and validity start are ordered per key by valid_from, then
    valid_to (NULL last), then last_modified_date (NULL first). For each row after the
    first: 'overlap' when the previous row ends after this one starts or has no end, 'gap'
    when it ends before; rows that meet exactly are left out.
    """
    dim = vehicle_dimension(spark, data_dir).where(F.col(VEHICLE_KEY).isNotNull() & F.col("valid_from").isNotNull())
    w = Window.partitionBy(VEHICLE_KEY).orderBy(
        F.col("valid_from").asc(), F.col("valid_to").asc_nulls_last(), F.col(VEHICLE_TRACKED).asc_nulls_first()
    )
    prev = F.lag(F.struct(F.col("valid_from").alias("f"), F.col("valid_to").alias("t"), F.lit(1).alias("seen"))).over(w)
    rows = dim.select(VEHICLE_KEY, VEHICLE_TRACKED, "valid_from", "valid_to", prev.alias("_p"))
    kind = (
        F.when(F.col("_p.t").isNull() | (F.col("_p.t") > F.col("valid_from")), F.lit("overlap"))
        .when(F.col("_p.t") < F.col("valid_from"), F.lit("gap"))
    )
    return rows.where(F.col("_p.seen").isNotNull()).select(
        VEHICLE_KEY,
        F.col("_p.f").alias("previous_valid_from"),
        F.col("_p.t").alias("previous_valid_to"),
        "valid_from",
        VEHICLE_TRACKED,
        kind.alias("kind"),
    ).where(F.col("kind").isNotNull())


def vehicle_fleet_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vehicles per (company id, vehicle type) as stored."""
    dim = vehicle_dimension(spark, data_dir).where(F.col("is_current") & F.col(VEHICLE_KEY).isNotNull())
    return dim.groupBy("company_id", "vehicle_type").agg(F.count_distinct(VEHICLE_KEY).alias("vehicles"))


def vehicle_lease_contract_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leasing contract references held by two or more current vehicles."""
    dim = vehicle_dimension(spark, data_dir).where(
        F.col("is_current") & F.col(VEHICLE_KEY).isNotNull() & F.col("leasing_contract_ref").isNotNull()
    )
    pairs = dim.select("leasing_contract_ref", VEHICLE_KEY).distinct()
    return (
        pairs.groupBy("leasing_contract_ref")
        .agg(F.array_sort(F.collect_list(VEHICLE_KEY)).alias("vehicle_keys"))
        .withColumn("key_count", F.size("vehicle_keys").cast("long"))
        .where(F.col("key_count") >= 2)
        .select("leasing_contract_ref", "key_count", "vehicle_keys")
    )


def vehicle_odometer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions whose last odometer reading is below the initial one."""
    dim = vehicle_dimension(spark, data_dir)
    bad = dim.where(
        F.col("is_current")
        & F.col("initial_odometer").isNotNull()
        & F.col("last_odometer").isNotNull()
        & (F.col("last_odometer") < F.col("initial_odometer"))
    )
    return bad.select(
        VEHICLE_KEY,
        VEHICLE_TRACKED,
        "initial_odometer",
        "last_odometer",
        (F.col("initial_odometer").cast("long") - F.col("last_odometer")).cast("int").alias("shortfall_km"),
    )


def vehicle_floored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions whose validity start was raised to the history floor."""
    dim = vehicle_dimension(spark, data_dir)
    natural = F.coalesce(F.col(VEHICLE_TRACKED), F.col(VEHICLE_CREATED))
    floored = dim.where(natural.isNull() | (natural < ts_literal(VEHICLE_SPEC.floor)))
    return floored.select(
        VEHICLE_KEY,
        VEHICLE_TRACKED,
        VEHICLE_CREATED,
        "valid_from",
        "valid_to",
        "is_current",
        F.when(F.col("valid_to").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("valid_to") < F.col("valid_from"))
        .alias("ends_before_start"),
    )


def vehicle_dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys without exactly one current row, or with inverted intervals, open-ended
    (NULL) ends or repeated versions."""
    dim = vehicle_dimension(spark, data_dir)
    per_version = dim.groupBy(VEHICLE_KEY, VEHICLE_TRACKED).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_current"), True)).alias("cur"),
        F.count(F.when(F.col("valid_to") < F.col("valid_from"), True)).alias("inv"),
        F.count(F.when(F.col("valid_to").isNull(), True)).alias("nulls"),
    )
    per_key = per_version.groupBy(VEHICLE_KEY).agg(
        F.sum("n").cast("long").alias("versions"),
        F.sum("cur").cast("long").alias("current_rows"),
        F.sum("inv").cast("long").alias("inverted_rows"),
        F.sum("nulls").cast("long").alias("null_ends"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_versions"),
    )
    return per_key.where(
        (F.col("current_rows") != 1) | (F.col("inverted_rows") > 0) | (F.col("null_ends") > 0) | (F.col("repeated_versions") > 0)
    )


# ---------------------------------------------------------------------------------------
# Rebuild from landing


def daily_loads(landing: DataFrame) -> DataFrame:
    """Conformed landing rows, one per vehicle key and ingest date (ties: latest ingest
    time, then a stable row hash), with the ingest date parts kept for ordering."""
    conformed = conform_vehicles(landing)
    return latest_per_key(
        conformed,
        [VEHICLE_KEY, *INGEST_PARTS],
        [],
        tiebreak=[F.col("ingest_timestamp").desc_nulls_last(), row_fingerprint(conformed, VEHICLE_STAGING_COLUMNS).desc()],
    )


def vehicle_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension rebuilt from nothing out of all landing drops, each ingest date merged
    as one load in date order (computed in one pass, see ``rebuild_history``)."""
    loads = daily_loads(vehicle_landing(spark, data_dir))
    return rebuild_history(loads, VEHICLE_SPEC, list(INGEST_PARTS)).select(*VEHICLE_DIMENSION_COLUMNS)
