"""Withdrawing a faulty daily drop of vehicles from landing and staging."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.conform import ensure_columns
from dimflow.plans.vehicle import conform_vehicles, latest_vehicle_rows, raw_vehicle_key
from dimflow.schema import INGEST_PARTS, VEHICLE_KEY, VEHICLE_SOURCE_TYPES
from dimflow.sources.staging import truncate_and_load

STAGED_PARTS = ("staged_year", "staged_month", "staged_day")


def _of_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``rows`` whose vehicle key is (``left_semi``) or is not (``left_anti``) in ``keys``; NULL is one key."""
    return rows.join(keys, rows[VEHICLE_KEY].eqNullSafe(keys[VEHICLE_KEY]), how)


def recall_drop(spark: SparkSession, landing_table: str, staging_table: str, ingest_date: tuple[int, int, int], work: str) -> DataFrame:
    """Withdraw the drop of ``ingest_date`` (year, month, day) from the landing table, and bring staging in line.

    Vehicles staged from that drop get their latest remaining record, or leave staging if none remains; all
    others keep their staged rows. Returns one row per vehicle so changed: its rows in the drop, and the
    ingest date that its staged row now comes from (NULL if it left).

    ``work`` is a new folder. It keeps the withdrawn rows (``withdrawn``), the report and the new staging rows.
    The landing partition is emptied last, so a run that failed can be repeated with another folder.
    Withdrawing a drop that is not there changes nothing and returns no rows.
    """
    landing = spark.table(landing_table)
    in_drop = reduce(and_, [F.col(p).eqNullSafe(F.lit(v)) for p, v in zip(INGEST_PARTS, ingest_date)])
    keyed = ensure_columns(landing, VEHICLE_SOURCE_TYPES).withColumn(VEHICLE_KEY, raw_vehicle_key())
    remaining = keyed.where(~in_drop)

    withdrawn = keyed.where(in_drop).groupBy(VEHICLE_KEY).agg(F.count(F.lit(1)).alias("rows_withdrawn"))
    last = _of_keys(remaining, withdrawn, "left_semi").groupBy(F.col(VEHICLE_KEY).alias("_key")).agg(F.max(F.struct(*INGEST_PARTS)).alias("_last"))
    dropped = F.struct(*[F.lit(v).alias(p) for p, v in zip(INGEST_PARTS, ingest_date)])
    changed = withdrawn.join(last, withdrawn[VEHICLE_KEY].eqNullSafe(last["_key"]), "left").where(F.col("_last").isNull() | (F.col("_last") < dropped))
    changed.select(VEHICLE_KEY, "rows_withdrawn", *[F.col(f"_last.{p}").alias(s) for p, s in zip(INGEST_PARTS, STAGED_PARTS)]).write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    drop = landing.where(in_drop)
    if drop.isEmpty():
        return report

    drop.write.parquet(f"{work}/withdrawn")
    replaced = latest_vehicle_rows(conform_vehicles(_of_keys(remaining, report, "left_semi").drop(VEHICLE_KEY)))
    _of_keys(spark.table(staging_table), report, "left_anti").unionByName(replaced).write.parquet(f"{work}/staging")
    truncate_and_load(spark.read.parquet(f"{work}/staging"), staging_table)

    partition = ", ".join(f"{p} = {int(v)}" for p, v in zip(INGEST_PARTS, ingest_date))
    nothing = ", ".join(f"CAST(NULL AS {t})" for c, t in landing.dtypes if c not in INGEST_PARTS)
    spark.sql(f"INSERT OVERWRITE TABLE {landing_table} PARTITION ({partition}) SELECT {nothing} WHERE false")
    spark.sql(f"ALTER TABLE {landing_table} DROP IF EXISTS PARTITION ({partition})")
    return report
