"""Station-mapping jobs: inbound CSV drops -> landing -> staging, and reports on the drops.

Inbound files carry station mapping records: a station id of the fuel-station system, its
SAP station number, a station name and an optional note. The jobs here take the files as rows of
(``path``, ``modified_at``, ``content``), whether scanned from a folder with
:func:`dimflow.sources.inbound.read_inbound_files` or kept in a table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.functions.columns import ingest_date_parts, utc_date
from dimflow.operators.dedup import latest_per_key, row_fingerprint
from dimflow.schema import (
    INGEST_PARTS,
    STATION_COLUMNS,
    STATION_KEY,
    STATION_LANDING_COLUMNS,
    STATION_STAGING_COLUMNS,
    station_landing_schema,
    station_staging_schema,
)
from dimflow.session import load_table, new_work_dir, run_name
from dimflow.operators.conform import blank_to_null
from dimflow.sources.inbound import data_lines, header_fields, parse_records
from dimflow.sources.landing import register_dataset, write_partitioned
from dimflow.sources.staging import ensure_table, truncate_and_load

# ---------------------------------------------------------------------------------------
# Building blocks


def station_records(files: DataFrame) -> DataFrame:
    """Every data record of every file, bound by header name, values as parsed texts.

    Columns: path, modified_at, record_no and the four station columns.
    """
    return parse_records(files, STATION_COLUMNS)


def station_rows(files: DataFrame) -> DataFrame:
    """Station records with empty strings made NULL (nothing trimmed)."""
    return blank_to_null(station_records(files), STATION_COLUMNS)


def landing_records(files: DataFrame) -> DataFrame:
    """Records with the station columns, the string ingest date parts taken from each file's path, and ``modified_at``."""
    parts = ingest_date_parts(F.col("path"))
    return station_rows(files).select(*STATION_COLUMNS, *[parts[p].alias(p) for p in INGEST_PARTS], "modified_at")


def landing_rows(records: DataFrame, ingest_time: dt.datetime | Column, *more: Column) -> DataFrame:
    """:func:`landing_records` shaped as landing rows of the run at ``ingest_time``, with ``more`` columns. Not yet deduplicated."""
    return records.select(*STATION_COLUMNS, F.lit(ingest_time).cast("timestamp").alias("ingest_timestamp"), *INGEST_PARTS, *more)


def latest_station_rows(rows: DataFrame, by_ingest_time: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """One landing row per (station id, SAP number) pair, NULLs equal: the greatest ingest
    (year, month, day) as strings, NULL lowest; with ``by_ingest_time`` the later
    ``ingest_timestamp`` wins among those. Remaining ties go to a stable row hash. Rows that
    differ in the columns ``within`` do not compete."""
    order = list(INGEST_PARTS) + (["ingest_timestamp"] if by_ingest_time else [])
    return latest_per_key(rows, [*within, *STATION_KEY], order, tiebreak=[row_fingerprint(rows).desc()])


@dataclass
class RunResult:
    """Outcome of a load: ``loaded`` is False when the input had no rows to load."""

    loaded: bool
    target: str


def inbound_to_landing(
    files: DataFrame,
    target: str,
    ingest_time: dt.datetime | None = None,
    quarantine: str | None = None,
) -> RunResult:
    """Land the latest row per station mapping pair from inbound files.

    Files are parsed by header name, blanks become NULL, the ingest date comes from each
    path, one row per pair is kept, and the winners are appended to ``target`` as Snappy
    Parquet partitioned by ingest year, month and day. Without any data record nothing is
    written and the run still succeeds. All rows of a run share one ``ingest_timestamp``,
    the run's start time.

    With ``quarantine``, files whose header lacks a key column are appended there as
    (path, modified_at, content) and left out of landing.
    """
    ingest_time = ingest_time or dt.datetime.now(dt.timezone.utc)
    if quarantine is not None:
        files, rejected = quarantine_files(files)
        if not rejected.isEmpty():
            rejected.select("path", "modified_at", "content").write.mode("append").parquet(quarantine)
    rows = landing_rows(landing_records(files), ingest_time)
    if rows.isEmpty():
        return RunResult(False, target)
    write_partitioned(latest_station_rows(rows), target, INGEST_PARTS, mode="append")
    return RunResult(True, target)


def read_station_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a station landing folder with partition values kept as strings ('03' stays '03')."""
    return spark.read.schema(station_landing_schema()).parquet(path).select(*STATION_LANDING_COLUMNS)


def register_station_landing(spark: SparkSession, path: str, database: str | None = None, prefix: str = "table_") -> str:
    """Catalog table ``prefix + folder name`` over a station landing folder, partition
    columns declared as strings and all partitions recovered."""
    name = prefix + os.path.basename(path.rstrip("/"))
    return register_dataset(
        spark, path, name, {p: "string" for p in INGEST_PARTS}, database=database, schema=station_landing_schema()
    )


def landing_to_staging(spark: SparkSession, landing_table: str, staging_table: str, **sink) -> RunResult:
    """Reload station staging with id, SAP number and ingest time of every landing row.

    Nothing is deduplicated or trimmed. An empty landing table leaves staging as it was.
    """
    rows = spark.table(landing_table).select(*STATION_STAGING_COLUMNS)
    if rows.isEmpty():
        return RunResult(False, staging_table)
    truncate_and_load(rows, staging_table, **sink)
    return RunResult(True, staging_table)


def compact_landing(spark: SparkSession, path: str, scratch: str) -> DataFrame:
    """Keep one row per mapping pair in a landing folder that several runs appended to.

    The winner has the greatest ingest date (NULL lowest), then the latest
    ``ingest_timestamp``. The winners are decided once and stored in ``scratch`` (a new folder);
    only partitions that lose rows are then replaced from there. A partition all of whose rows
    are superseded is emptied. Returns the compacted landing rows.
    """
    rows = read_station_landing(spark, path)
    latest_station_rows(rows, by_ingest_time=True).write.partitionBy(*INGEST_PARTS).parquet(scratch)
    winners = read_station_landing(spark, scratch)
    before = rows.groupBy(*INGEST_PARTS).agg(F.count(F.lit(1)).alias("n_before"))
    after = winners.groupBy(*INGEST_PARTS).agg(F.count(F.lit(1)).alias("n_after"))
    same_part = lambda x, y: [x[p].eqNullSafe(y[p]) for p in INGEST_PARTS]
    counts = before.join(after, same_part(before, after), "left")
    shrunk = counts.where(F.coalesce("n_after", F.lit(0)) < F.col("n_before")).select(*[before[p] for p in INGEST_PARTS], "n_after")
    # One row per landing partition; decided before any old file is replaced.
    changed = shrunk.collect()
    kept = spark.createDataFrame([tuple(r[p] for p in INGEST_PARTS) for r in changed if r["n_after"]], ", ".join(f"{p} string" for p in INGEST_PARTS))
    (
        winners.join(F.broadcast(kept), same_part(winners, kept), "left_semi")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*INGEST_PARTS)
        .parquet(path)
    )
    if emptied := [r for r in changed if not r["n_after"]]:
        table = register_station_landing(spark, path, prefix="compact_")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in station_landing_schema().fields if f.name not in INGEST_PARTS)
        for part in emptied:
            spec = ", ".join(f"{p} = {'NULL' if part[p] is None else repr(str(part[p]))}" for p in INGEST_PARTS)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {nothing} WHERE false")
    return read_station_landing(spark, path)


# ---------------------------------------------------------------------------------------
# Jobs over a table of inbound files (``station_files`` in a data folder)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "station_files")


def station_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inbound record bound by header name, with its file path and record number."""
    recs = station_records(_files(spark, data_dir))
    return recs.select("path", "record_no", *STATION_COLUMNS)


def station_ingest_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest year, month and day strings of every inbound file, as landing partitions them."""
    files = _files(spark, data_dir)
    parts = ingest_date_parts(F.col("path"))
    return files.select("path", *[parts[p].alias(p) for p in INGEST_PARTS])


def station_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header layout and record count; files without both key columns, or with
    the keys out of the standard order, are the ones positional reading would misread."""
    files = _files(spark, data_dir)
    header = header_fields(F.col("content"))
    k1, k2 = STATION_KEY
    return files.select(
        "path",
        header.alias("header_columns"),
        F.size(data_lines(F.col("content"))).cast("long").alias("record_count"),
    ).select(
        "path",
        "header_columns",
        "record_count",
        (F.array_contains("header_columns", k1) & F.array_contains("header_columns", k2)).alias("has_keys"),
        (
            (F.size("header_columns") >= 2)
            & (F.try_element_at("header_columns", F.lit(1)) == k1)
            & (F.try_element_at("header_columns", F.lit(2)) == k2)
        ).alias("standard_order"),
    )


def quarantine_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split inbound files into (accepted, quarantined): a file is quarantined when its
    header does not name both key columns."""
    header = header_fields(F.col("content"))
    k1, k2 = STATION_KEY
    ok = F.array_contains(header, k1) & F.array_contains(header, k2)
    return files.where(ok), files.where(~ok)


def station_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations mapped to two or more distinct SAP numbers across all drops."""
    rows = station_rows(_files(spark, data_dir))
    k1, k2 = STATION_KEY
    pairs = rows.where(F.col(k1).isNotNull() & F.col(k2).isNotNull())
    return (
        pairs.groupBy(k1)
        .agg(
            F.array_sort(F.collect_set(k2)).alias("sap_numbers"),
            F.count_distinct("path").alias("files"),
        )
        .withColumn("sap_count", F.size("sap_numbers").cast("long"))
        .where(F.col("sap_count") >= 2)
        .select(k1, "sap_count", "sap_numbers", "files")
    )


def station_sap_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAP station numbers that two or more distinct stations map to."""
    rows = station_rows(_files(spark, data_dir))
    k1, k2 = STATION_KEY
    pairs = rows.where(F.col(k1).isNotNull() & F.col(k2).isNotNull()).select(k2, k1).distinct()
    return (
        pairs.groupBy(k2)
        .agg(F.array_sort(F.collect_list(k1)).alias("stations"))
        .withColumn("station_count", F.size("stations").cast("long"))
        .where(F.col("station_count") >= 2)
        .select(k2, "station_count", "stations")
    )


def station_mapping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each mapping pair: files and records delivering it, first and last delivery."""
    rows = station_rows(_files(spark, data_dir))
    k1, k2 = STATION_KEY
    return rows.groupBy(k1, k2).agg(
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("records"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )


def station_file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each dated file's folder date and its arrival (UTC date of modified_at)."""
    files = _files(spark, data_dir)
    y = F.regexp_extract("path", r"year=(\d{4})", 1)
    m = F.regexp_extract("path", r"month=(\d{1,2})", 1)
    d = F.regexp_extract("path", r"day=(\d{1,2})", 1)
    dated = files.where((y != "") & (m != "") & (d != ""))
    folder_date = F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")
    out = dated.select("path", folder_date.alias("folder_date"), "modified_at")
    return out.where(F.col("folder_date").isNotNull()).select(
        "path",
        "folder_date",
        "modified_at",
        F.datediff(utc_date(F.col("modified_at")), F.col("folder_date")).cast("int").alias("lag_days"),
    )


def station_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeated within one file (exact text, NULLs equal), with their copy count."""
    recs = station_records(_files(spark, data_dir))
    return (
        recs.groupBy("path", *STATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("path", *STATION_COLUMNS, "copies")
    )


def station_key_whitespace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that differ only by surrounding white space, per key column."""
    rows = station_rows(_files(spark, data_dir))
    per_col = [
        rows.where(F.col(c).isNotNull()).select(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
        for c in STATION_KEY
    ]
    values = per_col[0].unionByName(per_col[1])
    trimmed = F.regexp_replace(F.col("raw"), r"^\s+|\s+$", "")
    return (
        values.withColumn("trimmed_value", trimmed)
        .groupBy("column_name", "trimmed_value")
        .agg(F.array_sort(F.collect_set("raw")).alias("variants"), F.count(F.lit(1)).alias("records"))
        .where(F.size("variants") >= 2)
        .select("column_name", "trimmed_value", "variants", "records")
    )


def station_distinct_pairs_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct complete mapping pairs per folder (year, month), HyperLogLog++
    with relative standard deviation ``rsd``."""
    rows = station_rows(_files(spark, data_dir))
    parts = ingest_date_parts(F.col("path"))
    k1, k2 = STATION_KEY
    return (
        rows.select(parts["ingest_year"].alias("ingest_year"), parts["ingest_month"].alias("ingest_month"), k1, k2)
        .groupBy("ingest_year", "ingest_month")
        .agg(F.approx_count_distinct(F.when(F.col(k1).isNotNull() & F.col(k2).isNotNull(), F.struct(k1, k2)), rsd).cast("double").alias("approx_pairs"))
    )


def station_current_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the SAP numbers of its latest delivery and those they replaced.

    Taken from the landed rows, which hold each pair once with the latest ingest date that
    delivered it. The numbers of the greatest date are in force; all others have been replaced.
    """
    return current_mapping(station_inbound_to_landing(spark, data_dir))


def current_mapping(landing: DataFrame) -> DataFrame:
    """The mapping in force and the replaced numbers of every station in a landing table.

    Only complete pairs count. Each station's distinct (date, number) pairs are gathered once, and its
    two lists are cut from them, so that no number can be in both.
    """
    k1, k2 = STATION_KEY
    date = F.struct(*INGEST_PARTS)
    latest = landing.where(F.col(k1).isNotNull() & F.col(k2).isNotNull()).groupBy(k1, k2).agg(F.max(date).alias("date"))
    per_station = latest.groupBy(k1).agg(F.max("date").alias("last"), F.collect_list(F.struct("date", k2)).alias("pairs"))
    numbers = lambda in_force: F.array_sort(F.transform(F.filter("pairs", lambda p: p["date"].eqNullSafe(F.col("last")) == in_force), lambda p: p[k2]))
    return per_station.select(k1, numbers(True).alias("sap_numbers"), numbers(False).alias("replaced_numbers"), "last.*")


def repeated_pairs(staging: DataFrame) -> DataFrame:
    """Station pairs (NULLs equal) that a staging table holds more than once, with their ``copies``."""
    return staging.groupBy(*STATION_KEY).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def station_mapping_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station, the files (in arrival order: modified_at, then path) whose set of
    SAP numbers for it differs from the previous file's set. A station's first file is not
    a change. Empty values are NULL and are ignored; values compare exactly."""
    rows = station_rows(_files(spark, data_dir))
    k1, k2 = STATION_KEY
    per_file = (
        rows.where(F.col(k1).isNotNull() & F.col(k2).isNotNull())
        .groupBy(k1, "path", "modified_at")
        .agg(F.array_sort(F.collect_set(k2)).alias("sap_numbers"))
    )
    order = Window.partitionBy(k1).orderBy("modified_at", "path")
    with_prev = per_file.withColumn("previous_sap_numbers", F.lag("sap_numbers").over(order))
    return with_prev.where(
        F.col("previous_sap_numbers").isNotNull() & (F.col("previous_sap_numbers") != F.col("sap_numbers"))
    ).select(k1, "path", "modified_at", "previous_sap_numbers", "sap_numbers")


def station_inbound_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all inbound files once into a new landing folder and return the landed rows."""
    target = new_work_dir(spark, "station_landing") + "/station_mapping"
    inbound_to_landing(_files(spark, data_dir), target)
    return read_station_landing(spark, target)


def station_landing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all inbound files, register the landing folder as a catalog table and scan it."""
    work = new_work_dir(spark, "station_landing")
    target = f"{work}/{run_name(work, 'station_mapping')}"
    inbound_to_landing(_files(spark, data_dir), target)
    table = register_station_landing(spark, target)
    return spark.table(table).select(*STATION_LANDING_COLUMNS)


def station_landing_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all inbound files, then reload a station staging table from the landing table."""
    work = new_work_dir(spark, "station_staging")
    target = f"{work}/{run_name(work, 'station_mapping')}"
    inbound_to_landing(_files(spark, data_dir), target)
    landing = register_station_landing(spark, target)
    staging = run_name(work, "stg_station_mapping")
    ensure_table(spark, staging, station_staging_schema(), location=work + "/staging")
    landing_to_staging(spark, landing, staging)
    return spark.table(staging)


def station_landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all inbound files twice (a later run second), then compact the landing folder."""
    work = new_work_dir(spark, "station_compaction")
    target = f"{work}/{run_name(work, 'station_mapping')}"
    files = _files(spark, data_dir)
    first = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    inbound_to_landing(files, target, ingest_time=first)
    inbound_to_landing(files, target, ingest_time=first + dt.timedelta(hours=1))
    return compact_landing(spark, target, work + "/compaction_scratch")
