"""Vehicle landing jobs and reports: both schema vintages -> conformed rows -> staging.

The vehicle feed lands daily drops partitioned by ingest year, month and day. Older files
lack ten columns that were added later; they read as NULL. A vehicle is identified by its
company id and vehicle code joined with '-'.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.functions.columns import composite_key, utc_date
from dimflow.operators.conform import conform, ensure_columns
from dimflow.operators.dedup import latest_per_key, row_fingerprint
from dimflow.schema import (
    INGEST_PARTS,
    VEHICLE_KEY,
    VEHICLE_KEY_PARTS,
    VEHICLE_LATER_COLUMNS,
    VEHICLE_SOURCE_TYPES,
    VEHICLE_STAGING_COLUMNS,
    VEHICLE_STAGING_MAP,
    vehicle_source_schema,
    vehicle_staging_schema,
)
from dimflow.session import load_table, new_work_dir
from dimflow.sources.landing import register_dataset
from dimflow.sources.staging import ensure_table, truncate_and_load

# ---------------------------------------------------------------------------------------
# Building blocks


def vehicle_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both drop tables of a data folder as one table of the 30 source columns; columns the
    older vintage lacks are NULL on its rows."""
    new = load_table(spark, data_dir, "vehicle_drops")
    old = load_table(spark, data_dir, "vehicle_drops_old")
    both = new.unionByName(old, allowMissingColumns=True)
    return ensure_columns(both, VEHICLE_SOURCE_TYPES).select(*VEHICLE_SOURCE_TYPES)


def conform_vehicles(landing: DataFrame, keep_ingest_parts: bool = True) -> DataFrame:
    """Landing rows in the typed, keyed staging form (one row per input row)."""
    return conform(
        landing,
        VEHICLE_SOURCE_TYPES,
        VEHICLE_STAGING_MAP,
        key=VEHICLE_KEY,
        key_parts=VEHICLE_KEY_PARTS,
        keep=INGEST_PARTS if keep_ingest_parts else (),
    )


def raw_vehicle_key(landing: DataFrame | None = None):
    """The vehicle key of a raw landing row, NULL when it comes out empty."""
    return F.nullif(composite_key(*VEHICLE_KEY_PARTS), F.lit(""))


def latest_vehicle_rows(conformed: DataFrame) -> DataFrame:
    """One conformed row per vehicle key (NULL keys one group): the greatest ingest date.

    Ties on the date go to the latest ``ingest_timestamp``, then to a stable row hash.
    """
    staged = list(VEHICLE_STAGING_COLUMNS)
    return latest_per_key(
        conformed,
        [VEHICLE_KEY],
        list(INGEST_PARTS),
        tiebreak=[F.col("ingest_timestamp").desc_nulls_last(), row_fingerprint(conformed, staged).desc()],
    ).select(*staged)


@dataclass
class StagingResult:
    loaded: bool
    table: str


def landing_to_vehicle_staging(landing: DataFrame, staging_table: str, **sink) -> StagingResult:
    """Reload vehicle staging with one typed, keyed row per vehicle.

    An empty source leaves staging as it was; otherwise staging is emptied (definition
    kept) and loaded with the 28 staging columns.
    """
    if landing.isEmpty():
        return StagingResult(False, staging_table)
    truncate_and_load(latest_vehicle_rows(conform_vehicles(landing)), staging_table, **sink)
    return StagingResult(True, staging_table)


def conform_to_staging(spark: SparkSession, source: str | DataFrame, staging_table: str, **sink) -> StagingResult:
    """Reload vehicle staging from a landing catalog table (by name) or a DataFrame."""
    landing = spark.table(source) if isinstance(source, str) else source
    return landing_to_vehicle_staging(ensure_columns(landing, VEHICLE_SOURCE_TYPES), staging_table, **sink)


def register_vehicle_landing(spark: SparkSession, path: str, database: str | None = None, prefix: str = "table_") -> str:
    """Catalog table ``prefix + folder name`` over a vehicle landing folder of any schema
    vintages: file schemas merged, int partition columns, all partitions recovered."""
    name = prefix + os.path.basename(path.rstrip("/"))
    return register_dataset(
        spark, path, name, {p: "int" for p in INGEST_PARTS}, database=database, merge_schema=True,
        empty_schema=vehicle_source_schema(),
    )


# ---------------------------------------------------------------------------------------
# Jobs over the drop tables of a data folder


def vehicle_conformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing row of both vintages in conformed staging form, ingest date kept."""
    return conform_vehicles(vehicle_landing(spark, data_dir))


def vehicle_landing_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a vehicle staging table from both landing vintages and return its rows."""
    work = new_work_dir(spark, "vehicle_staging")
    table = "stg_vehicles_" + os.path.basename(work).rsplit("-", 1)[-1]
    ensure_table(spark, table, vehicle_staging_schema(), location=work + "/staging")
    landing_to_vehicle_staging(vehicle_landing(spark, data_dir), table)
    return spark.table(table)


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = vehicle_landing(spark, data_dir)
    return landing.withColumn(VEHICLE_KEY, raw_vehicle_key(landing))


def vehicle_registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence plates carried under two or more distinct vehicle keys."""
    rows = _keyed(spark, data_dir).select(
        F.nullif(F.col("registrationNumber"), F.lit("")).alias("registration_number"), VEHICLE_KEY
    )
    return _shared_values(rows, "registration_number")


def _shared_values(rows: DataFrame, value: str) -> DataFrame:
    """Values held by two or more distinct non-NULL keys, with the sorted keys."""
    pairs = rows.where(F.col(value).isNotNull() & F.col(VEHICLE_KEY).isNotNull()).select(value, VEHICLE_KEY).distinct()
    return (
        pairs.groupBy(value)
        .agg(F.array_sort(F.collect_list(VEHICLE_KEY)).alias("vehicle_keys"))
        .withColumn("key_count", F.size("vehicle_keys").cast("long"))
        .where(F.col("key_count") >= 2)
        .select(value, "key_count", "vehicle_keys")
    )


def vehicle_chassis_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chassis numbers that appear under two or more distinct vehicle keys."""
    rows = conform_vehicles(vehicle_landing(spark, data_dir)).select("chassis_number", VEHICLE_KEY)
    return _shared_values(rows, "chassis_number")


def vehicle_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle keys produced by two or more distinct (companyId, code) pairs."""
    rows = _keyed(spark, data_dir)
    per_pair = rows.groupBy(VEHICLE_KEY, "companyId", "code").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy(VEHICLE_KEY)
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("rows"))
        .where(F.col("pairs") >= 2)
    )


def vehicle_key_whitespace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle keys equal once white space is removed and letters upper-cased."""
    rows = conform_vehicles(vehicle_landing(spark, data_dir)).where(F.col(VEHICLE_KEY).isNotNull())
    per_key = rows.groupBy(VEHICLE_KEY).agg(F.count(F.lit(1)).alias("n"))
    normal = F.upper(F.regexp_replace(F.col(VEHICLE_KEY), r"\s+", ""))
    return (
        per_key.withColumn("normal_key", normal)
        .groupBy("normal_key")
        .agg(F.array_sort(F.collect_list(VEHICLE_KEY)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.size("variants") >= 2)
        .select("normal_key", "variants", "rows")
    )


def vehicle_landing_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows, schema vintage and conflicting column types of every landing partition.

    Works on the listing of landing files with the columns that their footers declare, so that
    conflicts show before registering or reading the folder fails on them.
    """
    return partition_audit(load_table(spark, data_dir, "vehicle_landing_files"))


def partition_audit(files: DataFrame) -> DataFrame:
    """Audit landing files given as rows (columns, row_count and the ingest date parts).

    ``vintage`` is 'newer' if every file has some of the columns added later, 'older' if none
    has, else 'mixed'; ``conflicts`` names the columns that a file declares with another type than expected.
    Names match without regard to letter case or order. Only distinct column names are gathered per partition.
    """
    expected = {c: t for c, t in VEHICLE_SOURCE_TYPES.items() if c not in INGEST_PARTS}
    names = F.create_map(*[F.lit(x) for c in expected for x in (c.lower(), c)])
    types = F.create_map(*[F.lit(x) for c, t in expected.items() for x in (c.lower(), t)])
    later = F.array(*[F.lit(c.lower()) for c in VEHICLE_LATER_COLUMNS])
    declared = F.filter("columns", lambda c: c["name"].isNotNull() & c["type"].isNotNull())
    per_file = files.select(
        *INGEST_PARTS, "row_count",
        F.arrays_overlap(F.transform(declared, lambda c: F.lower(c["name"])), later).alias("newer"),
        F.transform(F.filter(declared, lambda c: types[F.lower(c["name"])] != c["type"]), lambda c: names[F.lower(c["name"])]).alias("conflicts"),
    )
    return per_file.groupBy(*INGEST_PARTS).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("row_count").alias("rows"),
        F.when(F.bool_and("newer"), "newer").when(F.bool_or("newer"), "mixed").otherwise("older").alias("vintage"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("conflicts")))).alias("conflicts"),
    )


def vehicle_hot_keys(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` vehicle keys by landing rows, with their share of all rows.

    Counting is a partially aggregated group-by, so a hot key is summed map-side; the top
    ``top`` are taken with a distributed ordered limit and the total is a scalar subquery.
    """
    keys = _keyed(spark, data_dir).select(VEHICLE_KEY)
    counts = keys.groupBy(VEHICLE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    total = keys.agg(F.count(F.lit(1))).scalar()
    ranked = counts.orderBy(F.col("rows").desc(), F.col(VEHICLE_KEY).asc_nulls_last()).limit(top)
    order = Window.orderBy(F.col("rows").desc(), F.col(VEHICLE_KEY).asc_nulls_last())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        VEHICLE_KEY,
        "rows",
        (F.col("rows") / total).cast("double").alias("share"),
    )


def _heavy_hitter_summary(capacity: int):
    """Per-partition Misra-Gries summary: counts of the partition's keys, after every batch reduced
    to at most ``capacity`` counters (each count lowered by the (capacity+1)-th largest)."""

    def summarise(batches):
        import pandas as pd

        counts = None
        for pdf in batches:
            vc = pdf[VEHICLE_KEY].value_counts(dropna=False)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            # Lowered after every batch, so no more than a batch's keys are held besides.
            if len(counts) > capacity:
                counts = counts.sort_values(ascending=False)
                counts = counts.iloc[:capacity] - counts.iloc[capacity]
                counts = counts[counts > 0]
        if counts is None or counts.empty:
            return
        yield pd.DataFrame({VEHICLE_KEY: counts.index.astype(object), "count": counts.values.astype("int64")})

    return summarise


def vehicle_hot_keys_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, capacity: int = 4000
) -> DataFrame:
    """Keys holding at least ``min_share`` of landing rows, from mergeable Misra-Gries
    summaries (one pass; memory per task and rows shuffled bounded by ``capacity``).

    Each summary under-counts a key by at most N/(capacity+1), so every key at or above
    ``min_share`` is reported, no key below half of it is, and estimates are within 10%
    of the true counts for ``capacity`` >= 2000.
    """
    keys = _keyed(spark, data_dir).select(VEHICLE_KEY)
    summaries = keys.mapInPandas(_heavy_hitter_summary(capacity), f"{VEHICLE_KEY} string, count long")
    merged = summaries.groupBy(VEHICLE_KEY).agg(F.sum("count").alias("count"))
    # Merging summaries: lower every merged count by the (capacity+1)-th largest one.
    cut = merged.orderBy(F.col("count").desc()).limit(capacity + 1).agg(
        F.when(F.count(F.lit(1)) > capacity, F.min("count")).otherwise(F.lit(0))
    ).scalar()
    total = keys.agg(F.count(F.lit(1))).scalar()
    est = (F.col("count") - cut).cast("double")
    return merged.select(VEHICLE_KEY, est.alias("est_rows")).where(F.col("est_rows") >= F.lit(min_share / 2) * total)


def vehicle_distinct_keys_monthly_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per ingest month (HyperLogLog++, relative error ``rsd``)."""
    rows = _keyed(spark, data_dir)
    return rows.groupBy("ingest_year", "ingest_month").agg(
        F.approx_count_distinct(VEHICLE_KEY, rsd).cast("double").alias("approx_vehicles")
    )


def vehicle_odometer_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of last odometer readings per vehicle type
    (as stored: case, spaces, NULL and '' distinct); rank error at most n / ``accuracy``."""
    rows = vehicle_landing(spark, data_dir).where(F.col("lastOdometer").isNotNull())
    q = F.percentile_approx("lastOdometer", [0.5, 0.9], accuracy)
    return (
        rows.groupBy(F.col("vehicleType").alias("vehicle_type"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("vehicle_type", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def _partition_date():
    return F.make_date(F.col("ingest_year"), F.col("ingest_month"), F.col("ingest_day"))


def vehicle_drop_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing ingest date: rows, distinct vehicles, rows landed on a later UTC date than
    their partition date, exact repeats, and the schema width of the drop."""
    parts = []
    for name in ("vehicle_drops", "vehicle_drops_old"):
        t = load_table(spark, data_dir, name)
        parts.append(t.withColumn("schema_columns", F.lit(len(t.columns))))
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    cols = [c for c in both.columns if c != "schema_columns"]
    keyed = both.withColumn(VEHICLE_KEY, raw_vehicle_key(both))
    per_row = keyed.groupBy(*cols, "schema_columns", VEHICLE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(*INGEST_PARTS)
        .agg(
            F.sum("n").alias("rows"),
            F.count_distinct(VEHICLE_KEY).alias("vehicles"),
            F.sum(F.when(utc_date(F.col("ingest_timestamp")) > _partition_date(), F.col("n")).otherwise(0)).alias("late_rows"),
            (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
            F.max("schema_columns").cast("int").alias("schema_columns"),
        )
    )


def vehicle_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source column: non-NULL values, NULLs, exact blanks and distinct values.

    The table is unpivoted to (column, value-as-text) and counted per value with a
    partially aggregated group-by, then rolled up per column: one shuffle, no per-column
    distinct aggregates.
    """
    landing = vehicle_landing(spark, data_dir)
    strings = {f.name for f in landing.schema.fields if f.dataType.typeName() == "string"}
    cols = list(VEHICLE_SOURCE_TYPES)
    times = {f.name for f in landing.schema.fields if f.dataType.typeName() == "timestamp"}
    # Instants as numbers: their text repeats an hour when a session's time zone changes clocks.
    as_text = landing.select(*[(F.unix_micros(c) if c in times else F.col(c)).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank_cols = F.array(*[F.lit(c) for c in cols if c in strings])
    return (
        per_value.groupBy("column_name")
        .agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.sum(
                F.when((F.col("value") == "") & F.array_contains(blank_cols, F.col("column_name")), F.col("n")).otherwise(0)
            ).alias("blanks"),
            F.count(F.col("value")).alias("distinct_values"),
        )
        .select("column_name", *[F.col(c).cast("long").alias(c) for c in ("non_null", "nulls", "blanks", "distinct_values")])
    )


def vehicle_same_day_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose latest ingest date holds rows that differ in a staging column."""
    conformed = conform_vehicles(vehicle_landing(spark, data_dir))
    date = F.struct(*INGEST_PARTS)
    latest = conformed.groupBy(VEHICLE_KEY).agg(F.max(date).alias("d")).select(VEHICLE_KEY, "d.*")
    c, l = conformed.alias("c"), latest.alias("l")
    on_latest = c.join(
        l,
        [F.col(f"c.{VEHICLE_KEY}").eqNullSafe(F.col(f"l.{VEHICLE_KEY}"))] + [F.col(f"c.{p}") == F.col(f"l.{p}") for p in INGEST_PARTS],
        "left_semi",
    )
    per_row = on_latest.groupBy(*VEHICLE_STAGING_COLUMNS, *INGEST_PARTS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(VEHICLE_KEY, *INGEST_PARTS)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
        .select(VEHICLE_KEY, *INGEST_PARTS, "rows", "distinct_rows")
    )


def vehicle_stale_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows re-sending an older modification time than an earlier ingest date
    already carried for the vehicle, grouped by (key, ingest date, modification time)."""
    conformed = conform_vehicles(vehicle_landing(spark, data_dir)).where(
        F.col(VEHICLE_KEY).isNotNull() & F.col("last_modified_date").isNotNull()
    )
    groups = conformed.groupBy(VEHICLE_KEY, *INGEST_PARTS, "last_modified_date").agg(F.count(F.lit(1)).alias("rows"))
    per_date = groups.groupBy(VEHICLE_KEY, *INGEST_PARTS).agg(F.max("last_modified_date").alias("newest_on_date"))
    earlier = Window.partitionBy(VEHICLE_KEY).orderBy(*INGEST_PARTS).rowsBetween(Window.unboundedPreceding, -1)
    before = per_date.select(VEHICLE_KEY, *INGEST_PARTS, F.max("newest_on_date").over(earlier).alias("newest_before"))
    return (
        groups.join(before, [VEHICLE_KEY, *INGEST_PARTS])
        .where(F.col("newest_before") > F.col("last_modified_date"))
        .select(VEHICLE_KEY, *INGEST_PARTS, "last_modified_date", "newest_before", "rows")
    )


def vehicle_landing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle key (conformed; NULL as one key): the drops (ingest dates) and rows that
    carried it, its first and last ingest date, and the span and number of distinct
    modification times it was delivered with."""
    conformed = conform_vehicles(vehicle_landing(spark, data_dir))
    per_date = conformed.groupBy(VEHICLE_KEY, *INGEST_PARTS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("last_modified_date").alias("lo"),
        F.max("last_modified_date").alias("hi"),
    )
    versions = (
        conformed.where(F.col("last_modified_date").isNotNull())
        .groupBy(VEHICLE_KEY, "last_modified_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(VEHICLE_KEY)
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    dates = per_date.withColumn("_d", _partition_date())
    summary = dates.groupBy(VEHICLE_KEY).agg(
        F.count(F.lit(1)).alias("drops"),
        F.sum("n").alias("rows"),
        F.min("_d").alias("first_ingest_date"),
        F.max("_d").alias("last_ingest_date"),
        F.min("lo").alias("first_modified"),
        F.max("hi").alias("last_modified"),
    )
    return summary.join(versions, summary[VEHICLE_KEY].eqNullSafe(versions[VEHICLE_KEY]), "left").select(
        summary[VEHICLE_KEY],
        "drops",
        "rows",
        "first_ingest_date",
        "last_ingest_date",
        "first_modified",
        "last_modified",
        F.coalesce(versions["versions"], F.lit(0)).cast("long").alias("versions"),
    )
