"""Incremental station landing and staging.

Each run lands only inbound files that no committed run has taken; landing rows are
written under an extra ``run_id`` folder level (the streaming batch id) below the ingest
date folders, so a retried run replaces its own files and never duplicates rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.functions.columns import utc_date
from dimflow.plans.station import landing_records, landing_rows, landing_to_staging, latest_station_rows
from dimflow.schema import INGEST_PARTS, STATION_LANDING_COLUMNS, STATION_STAGING_COLUMNS, station_landing_schema
from dimflow.sources.landing import add_partitions, partition_folder, register_dataset
from dimflow.sources.snapshots import folder_exists
from dimflow.sources.staging import truncate_and_load
from dimflow.streaming.sources import inbound_file_stream, run_available

RUN_COL = "run_id"
#: Tasks that list the partitions of a landing table.
LISTING_TASKS = 32


def land_batch(files: DataFrame, batch_id: int, landing: str, ingest_time: dt.datetime | None = None) -> list[dict]:
    """Land one run's files; see :func:`land_run`."""
    return land_run(landing_records(files), batch_id, landing, ingest_time)


def land_run(records: DataFrame, batch_id: int, landing: str, ingest_time: dt.datetime | None = None, by_day: bool = False) -> list[dict]:
    """Land one run's records: latest row per pair among them, written to the run's own partitions
    (replacing them if the run is retried). Returns those partitions, none without records.

    With ``by_day`` the files of each UTC day of ``modified_at`` are a run of their own, and one job lands
    them all, so that many days cost little more than one. Such a run is numbered by batch and date; its
    ingest time is the batch's, moved on by a microsecond for each day.
    """
    if records.isEmpty():
        return []
    run, time = F.lit(int(batch_id)).cast("long"), F.lit(ingest_time or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    if by_day:
        day = utc_date("modified_at")
        run = run * 100_000_000 + F.coalesce(F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(0))
        time = F.timestamp_micros(F.unix_micros(time) + F.coalesce(F.unix_date(day), F.lit(0)))
    written = Observation()
    winners = latest_station_rows(landing_rows(records, time, run.alias(RUN_COL)), within=[RUN_COL])
    parts = [*INGEST_PARTS, RUN_COL]
    # The folders are small and many: by default one task would write nearly all of them.
    records.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    (
        # Observed where each partition is in one task, or a few: every task reports its partitions.
        winners.hint("rebalance", *parts)
        .observe(written, F.collect_set(F.struct(*parts)).alias("partitions"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*parts)
        .parquet(landing)
    )
    return sorted((p.asDict() for p in written.get["partitions"]), key=lambda p: p[RUN_COL])


def land_new_files(spark: SparkSession, inbound: str, landing: str, checkpoint: str) -> None:
    """One incremental run: land every inbound file not taken by an earlier committed run.

    All new files form one batch (no per-trigger file cap), so the latest-row rule sees the
    whole run. A rerun without new files does nothing.
    """
    land_file_stream(inbound_file_stream(spark, inbound), landing, checkpoint)


def land_file_stream(
    files: DataFrame, landing: str, checkpoint: str, after_run: Callable[[SparkSession, list[dict]], None] | None = None, by_day: bool = False
) -> None:
    """Incremental runs over a stream of file rows (path, modified_at, content), one for each micro-batch, or
    ``by_day`` one for each day of its files; see :func:`land_run`.

    ``after_run(session, partitions)`` follows every micro-batch that landed rows and belongs to it: one that
    stops before its end is repeated whole. Files are parsed by the stream itself, whose plan is made
    once and not for every run.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if (partitions := land_run(batch, batch_id, landing, by_day=by_day)) and after_run:
            after_run(batch.sparkSession, partitions)

    run_available(landing_records(files).writeStream.foreachBatch(run), checkpoint)


def register_incremental_landing(spark: SparkSession, path: str, table: str, database: str | None = None) -> str:
    """Catalog table over a folder landed by incremental runs, the run being a partition column."""
    parts = {p: "string" for p in INGEST_PARTS} | {RUN_COL: "bigint"}
    return register_dataset(spark, path, table, parts, database=database, schema=station_landing_schema())


def incremental_landing_schema() -> T.StructType:
    return T.StructType(station_landing_schema().fields + [T.StructField(RUN_COL, T.LongType())])


def read_incremental_landing(spark: SparkSession, landing: str) -> DataFrame:
    """All rows landed by incremental runs (the run level dropped)."""
    return spark.read.schema(incremental_landing_schema()).parquet(landing).select(*STATION_LANDING_COLUMNS)


def stage_new_landing_rows(spark: SparkSession, landing: str, staging_table: str, partitions: list[dict]) -> None:
    """Reload staging with only the landing rows of one run (id, SAP number and ingest time, nothing deduplicated).

    Only the folders of the run's ``partitions`` are listed and read, however many runs landed before.
    """
    rows = spark.read.schema(incremental_landing_schema()).option("basePath", landing).parquet(*[partition_folder(landing, p) for p in partitions])
    truncate_and_load(rows.select(*STATION_STAGING_COLUMNS), staging_table)


def land_and_stage_new(files: DataFrame, landing: str, staging_table: str, checkpoint: str, by_day: bool = False) -> None:
    """Incremental runs over a stream of file rows: land the new files of each, then reload staging with what it landed.

    A run without data records leaves staging as it was. With ``by_day`` the runs of a micro-batch are landed
    together, and staging is then reloaded for each of them in turn.
    """

    def stage(session: SparkSession, partitions: list[dict]) -> None:
        for _, landed in groupby(partitions, key=lambda p: p[RUN_COL]):
            stage_new_landing_rows(session, landing, staging_table, list(landed))

    land_file_stream(files, landing, checkpoint, stage, by_day)
    # A stream has a session of its own; this one may still know the files of an earlier load.
    files.sparkSession.catalog.refreshTable(staging_table)


def land_and_restage(spark: SparkSession, files: DataFrame, landing: str, table: str, staging_table: str, checkpoint: str, by_day: bool = False) -> None:
    """Incremental runs over a stream of file rows: land the new files of each, add them to the catalog table over
    ``landing``, then reload staging with every row of that table, those of earlier runs included.

    With ``by_day`` a micro-batch holds a run for each day, and staging is reloaded once after all of them.

    Landing takes each file once. What earlier runs landed is registered at the start, so a landing
    run without the other two steps is made good by the next call, also if that one has no new files.
    Without any landed row, staging stays as it was.
    """
    staged = []

    def restage(session: SparkSession, partitions: list[dict]) -> None:
        # Every run lists all partitions: by few tasks, not by one each.
        session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)
        if staged or registered:
            add_partitions(session, table, partitions)
        else:
            register_incremental_landing(session, landing, table)
        landing_to_staging(session, table, staging_table)
        staged.append(partitions[0][RUN_COL])

    registered = folder_exists(spark, landing) and register_incremental_landing(spark, landing, table)
    land_file_stream(files, landing, checkpoint, restage, by_day)
    if staged:
        # The stream has a session of its own; this one may still know the files of an earlier run.
        spark.catalog.refreshTable(table)
        spark.catalog.refreshTable(staging_table)
    elif registered:
        landing_to_staging(spark, table, staging_table)
