"""Corrections of landing after it was written: columns of wrong types and withdrawn drops."""

import datetime as dt
import os

from pyspark.sql import functions as F

from dimflow.plans import vehicle
from dimflow.plans.recall import recall_drop
from dimflow.schema import vehicle_staging_schema
from dimflow.sources.column_types import file_columns, repair_column_types
from dimflow.sources.staging import ensure_table


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_only_partitions_with_wrong_types_are_rewritten(spark, scratch):
    path = f"{scratch}/landing"
    # Made-up readings; the second and third day were written with other types.
    days = [
        ("01", "n int, big bigint, t timestamp, extra string", [(1, 2**40, dt.datetime(2026, 1, 1), "a"), (None, None, None, None)]),
        ("02", "N string, big string, t timestamp", [("7", str(2**40), dt.datetime(2026, 1, 2)), ("7 km", "", None), (None, "1e3", None), ("99999999999", "-3", None)]),
        ("03", "n double, big bigint", [(5.0, 1), (5.5, 2), (float("nan"), 3), (1e12, 4), (None, 5)]),
    ]
    for day, schema, rows in days:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/day={day}")
    # A right file in a wrong partition stays whole.
    spark.createDataFrame([(8, 9)], "n int, big bigint").coalesce(1).write.mode("append").parquet(f"{path}/day=02")
    before = _files(f"{path}/day=01")
    assert {tuple(c) for r in file_columns(spark, f"{path}/day=02").collect() for c in r["columns"]} == {
        ("N", "string"), ("big", "string"), ("t", "timestamp"), ("n", "int"), ("big", "bigint")}

    expected, parts = {"n": "int", "big": "bigint", "t": "timestamp"}, {"day": "string"}
    assert repair_column_types(spark, path, expected, parts, f"{scratch}/repair")
    got = spark.read.option("mergeSchema", True).schema("n int, big bigint, t timestamp, extra string, day string").parquet(path)
    assert sorted(((r["day"], r["n"], r["big"]) for r in got.collect()), key=str) == sorted(
        [("01", 1, 2**40), ("01", None, None), ("02", 7, 2**40), ("02", None, None), ("02", None, None), ("02", None, -3), ("02", 8, 9),
         ("03", 5, 1), ("03", None, 2), ("03", None, 3), ("03", None, 4), ("03", None, 5)], key=str)
    assert got.where("t = '2026-01-02'").count() == 1
    lost = {tuple(r) for r in spark.read.schema("column_name string, value string, day string").parquet(f"{scratch}/repair/quarantine").select("day", "column_name", "value").collect()}
    assert lost == {("02", "n", "7 km"), ("02", "n", "99999999999"), ("02", "big", ""), ("02", "big", "1e3"),
                    ("03", "n", "5.5"), ("03", "n", "NaN"), ("03", "n", "1.0E12")}
    assert _files(f"{path}/day=01") == before
    after = _files(path)
    assert not repair_column_types(spark, path, expected, parts, f"{scratch}/again") and _files(path) == after


def test_withdrawn_drop_leaves_landing_and_staging(spark, scratch):
    tag = os.path.basename(scratch).replace("-", "_")
    path, staging = f"{scratch}/vehicles_{tag}", f"staged_{tag}"
    at = dt.datetime(2026, 6, 1)
    # Made-up vehicles: model names tell the drop that a row came with.
    rows = [
        ("C", "kept", "june", at, 2026, 6, 29), ("C", "back", "june", at, 2026, 6, 29), ("C", "back", "faulty", at, 2026, 6, 30), ("C", "back", "faulty", at, 2026, 6, 30),
        ("C", "gone", "faulty", at, 2026, 6, 30), ("C", "newer", "faulty", at, 2026, 6, 30), ("C", "newer", "july", at, 2026, 7, 1),
        (None, "", "faulty", at, 2026, 6, 30), (None, None, "may", at, 2026, 5, 31),
    ]
    schema = "companyId string, code string, model string, ingest_timestamp timestamp, ingest_year int, ingest_month int, ingest_day int"
    spark.createDataFrame(rows, schema).write.partitionBy("ingest_year", "ingest_month", "ingest_day").parquet(path)
    table = vehicle.register_vehicle_landing(spark, path)
    ensure_table(spark, staging, vehicle_staging_schema(), location=f"{scratch}/staged")
    vehicle.conform_to_staging(spark, table, staging)
    others = {f: t for f, t in _files(path).items() if "ingest_day=30" not in f}

    report = recall_drop(spark, table, staging, (2026, 6, 30), f"{scratch}/recall")
    assert {tuple(r) for r in report.collect()} == {("C-back", 2, 2026, 6, 29), ("C-gone", 1, None, None, None), (None, 1, 2026, 5, 31)}
    staged = {(r["vehicle_key"], r["model"]) for r in spark.table(staging).collect()}
    assert staged == {("C-kept", "june"), ("C-back", "june"), ("C-newer", "july"), (None, "may")}
    assert spark.table(table).where(F.col("model") == "faulty").isEmpty() and spark.read.parquet(path).count() == 4
    assert {f: t for f, t in _files(path).items() if "ingest_day=30" not in f} == others
    assert spark.read.parquet(f"{scratch}/recall/withdrawn").count() == 5
    assert recall_drop(spark, table, staging, (2026, 6, 30), f"{scratch}/again").isEmpty()
    assert {(r["vehicle_key"], r["model"]) for r in spark.table(staging).collect()} == staged
