"""Streaming vehicle jobs: incremental staging, keyed upserts, daily counts and merges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.operators.dedup import latest_per_key, row_fingerprint
from dimflow.plans.dimension import LOAD_COL, VEHICLE_SPEC
from dimflow.plans.vehicle import conform_vehicles, landing_to_vehicle_staging, raw_vehicle_key
from dimflow.schema import INGEST_PARTS, VEHICLE_KEY, VEHICLE_STAGING_COLUMNS, vehicle_staging_schema
from dimflow.sources.history_store import HistoryStore
from dimflow.sources.snapshots import snapshot_batches
from dimflow.streaming.sources import run_available

# ---------------------------------------------------------------------------------------
# Incremental staging


def stage_new_landing_files(stream: DataFrame, staging_table: str, checkpoint: str) -> None:
    """One incremental run: reload staging with the latest row per vehicle among only the
    landing files that earlier committed runs did not read. No new files: staging kept."""

    def load(batch: DataFrame, batch_id: int) -> None:
        landing_to_vehicle_staging(batch, staging_table)

    run_available(stream.writeStream.foreachBatch(load), checkpoint)


# ---------------------------------------------------------------------------------------
# Keyed upsert of staging from a stream of landing rows


def _rank_struct(conformed: DataFrame):
    """Ordering of candidate rows for one key: later ingest date first; on the same date
    the row that arrived first (earliest ingest time) stays; then a stable row hash."""
    return F.struct(
        *[F.col(p) for p in INGEST_PARTS],
        (-F.unix_micros(F.col("ingest_timestamp"))).alias("_arrival"),
        row_fingerprint(conformed, VEHICLE_STAGING_COLUMNS).alias("_hash"),
        F.struct(*[F.col(c) for c in VEHICLE_STAGING_COLUMNS]).alias("_row"),
    )


def latest_per_vehicle_stream(landing_stream: DataFrame) -> DataFrame:
    """Streaming aggregation keeping, per vehicle key, the best row seen so far.

    The state holds one row per key; partial aggregation happens before the shuffle, so a
    key with many rows costs one state update per micro-batch partition.
    """
    conformed = conform_vehicles(landing_stream)
    return conformed.groupBy(VEHICLE_KEY).agg(F.max(_rank_struct(conformed)).alias("_best")).select(
        *[F.col(f"_best._row.{c}").alias(c) for c in VEHICLE_STAGING_COLUMNS]
    )


def upsert_staging_stream(
    spark: SparkSession, landing_stream: DataFrame, staging_root: str, checkpoint: str, compact_every: int = 20
) -> None:
    """Keep vehicle staging current: every micro-batch stores the keys whose best row changed.

    Batch ``n`` writes only its own rows, to ``<staging_root>/changes/batch=<n>``. After every
    ``compact_every`` batches the latest row of each key is stored whole, in
    ``<staging_root>/full/batch=<n>``, so that a reader meets a bounded number of changes. A
    retried batch rewrites its own folders and is applied once.
    """
    updates = latest_per_vehicle_stream(landing_stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staging_root}/changes/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            staged_vehicles(spark, staging_root, before=batch_id).write.mode("overwrite").parquet(f"{staging_root}/full/batch={batch_id}")

    run_available(updates.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def staged_vehicles(spark: SparkSession, staging_root: str, before: int | None = None) -> DataFrame:
    """Vehicle staging as :func:`upsert_staging_stream` left it: one row per key, from the last batch that changed it.

    Reads the newest full copy (older than batch ``before``, if given) and the changes after it. Without any batch it is empty.
    """
    schema = T.StructType([*vehicle_staging_schema().fields, T.StructField("batch", T.LongType())])
    stored = {kind: snapshot_batches(spark, f"{staging_root}/{kind}") for kind in ("full", "changes")}
    full = max((b for b in stored["full"] if before is None or b < before), default=-1)
    stored_rows = []
    if full >= 0:
        copy = spark.read.schema(vehicle_staging_schema()).parquet(f"{staging_root}/full/batch={full}")
        stored_rows.append(copy.withColumn("batch", F.lit(full).cast("long")))
    if stored["changes"] and stored["changes"][-1] > full:
        changes = spark.read.schema(schema).parquet(f"{staging_root}/changes")
        stored_rows.append(changes.where(F.col("batch").between(full + 1, stored["changes"][-1])))
    if not stored_rows:
        return spark.createDataFrame([], vehicle_staging_schema())
    rows = reduce(DataFrame.unionByName, stored_rows)
    return latest_per_key(rows, [VEHICLE_KEY], ["batch"]).select(*VEHICLE_STAGING_COLUMNS)


# ---------------------------------------------------------------------------------------
# Daily counts with a watermark


def daily_counts(landing_stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Rows and distinct vehicles per partition date, each date emitted once final.

    Event time is the end of the partition date. The watermark trails the latest date end
    seen by ``lateness`` plus one day, which is never ahead of "latest ingest time minus
    ``lateness``" while rows land on or after their partition date; rows of a finalized date
    are dropped. Two chained aggregations in append mode: (date, key) -> count, then per date
    the row sum and the number of non-NULL keys.
    """
    days = int(lateness.split()[0]) + 1
    keyed = landing_stream.select(
        *[F.col(p) for p in INGEST_PARTS],
        raw_vehicle_key(landing_stream).alias(VEHICLE_KEY),
        F.timestamp_add(
            "DAY",
            F.lit(1),
            F.make_timestamp(F.col("ingest_year"), F.col("ingest_month"), F.col("ingest_day"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")),
        ).alias("_date_end"),
    ).withWatermark("_date_end", f"{days} days")
    per_key = keyed.groupBy("_date_end", *INGEST_PARTS, VEHICLE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("_date_end", *INGEST_PARTS).agg(
        F.sum("n").cast("long").alias("rows"), F.count(VEHICLE_KEY).cast("long").alias("vehicles")
    )


def run_daily_counts(landing_stream: DataFrame, sink: str, checkpoint: str, lateness: str = "2 days") -> None:
    """Append final daily counts to the Parquet folder ``sink`` (exactly once)."""
    counts = daily_counts(landing_stream, lateness)
    writer = counts.writeStream.format("parquet").option("path", sink).outputMode("append")
    run_available(writer, checkpoint)


def open_daily_counts(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Counts of the dates not final yet, read from the (date, key) state of the stream."""
    operators = spark.read.format("state-metadata").load(checkpoint).select("operatorId").distinct().orderBy("operatorId").collect()
    for op in (r[0] for r in operators):
        state = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
        key_fields = [f.name for f in state.schema["key"].dataType.fields]
        if VEHICLE_KEY in key_fields:
            count_field = state.schema["value"].dataType.fields[0].name
            return state.groupBy(*[F.col(f"key.{p}").alias(p) for p in INGEST_PARTS]).agg(
                F.sum(F.col("value").getField(count_field)).cast("long").alias("rows"), F.count(F.col(f"key.{VEHICLE_KEY}")).cast("long").alias("vehicles")
            )
    return None


def daily_counts_result(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Final daily counts plus the provisional counts of dates still open."""
    final = spark.read.parquet(sink).select(*INGEST_PARTS, "rows", "vehicles")
    pending = open_daily_counts(spark, checkpoint)
    if pending is None:
        return final
    fresh = pending.join(final.select(*INGEST_PARTS), list(INGEST_PARTS), "left_anti")
    return final.unionByName(fresh)


# ---------------------------------------------------------------------------------------
# Merging staged loads as they arrive


def merge_load_stream(
    spark: SparkSession,
    load_stream: DataFrame,
    initial: DataFrame,
    root: str,
    checkpoint: str,
    spec=VEHICLE_SPEC,
    load_col: str = LOAD_COL,
    view: str | None = None,
) -> list:
    """Merge each arriving staged load into the dimension, publishing after each load.

    The dimension lives in a :class:`~dimflow.sources.history_store.HistoryStore` under
    ``root``: micro-batch ``n`` writes version ``n`` (its current rows, and the rows its
    loads closed) from version ``n - 1`` (or ``initial``), merging its loads in ascending
    ``load_seq``; a retried batch rewrites the same folders, so each load is applied once,
    and the rows written per load follow the current set, not the whole history. ``view``,
    when given, is repointed to each version after it is written. Loads repeating a
    non-NULL key are skipped; their numbers are returned.
    """
    store = HistoryStore(spark, root, spec, initial.select(*spec.dimension_columns).schema)
    skipped: list = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        skipped.extend(store.write_version(batch_id, batch, load_col, initial=initial))
        if view:
            store.publish(view, batch_id)

    run_available(load_stream.writeStream.foreachBatch(apply), checkpoint)
    return skipped


def merged_dimension(spark: SparkSession, root: str, schema: T.StructType, spec=VEHICLE_SPEC) -> DataFrame:
    """The dimension left by the last completed batch of :func:`merge_load_stream`."""
    return HistoryStore(spark, root, spec, schema).read()
