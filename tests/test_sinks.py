"""Catalog registration, staging reloads and snapshot publication."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from dimflow.plans.station import inbound_to_landing, landing_to_staging, register_station_landing
from dimflow.plans.vehicle import register_vehicle_landing
from dimflow.schema import station_staging_schema
from dimflow.sources.snapshots import publish_snapshot
from dimflow.sources.staging import ensure_table, reload_if_not_empty, truncate_and_load


def _tmp():
    return tempfile.mkdtemp(prefix="dimflow-sinks-")


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, modified_at timestamp, content string")


def test_station_catalog_keeps_partition_text_and_sees_new_partitions(spark):
    root = _tmp()
    landing = os.path.join(root, "station_mapping")
    t = dt.datetime(2026, 1, 1)
    inbound_to_landing(_files(spark, [("in/year=2026/month=3/day=5/a.csv", t, "tokheim_id_company_station;sap_station_number\nT1;1\n")]), landing)
    table = register_station_landing(spark, landing)
    assert table.strip("`") == "table_station_mapping"
    rows = spark.table(table).collect()
    assert [(r.ingest_year, r.ingest_month, r.ingest_day) for r in rows] == [("2026", "03", "05")]
    inbound_to_landing(_files(spark, [("in/undated/b.csv", t, "tokheim_id_company_station;sap_station_number\nT2;2\n")]), landing)
    table = register_station_landing(spark, landing)
    got = sorted((r.tokheim_id_company_station, r.ingest_year, r.ingest_month) for r in spark.table(table).collect())
    assert got == [("T1", "2026", "03"), ("T2", None, "00")]
    assert spark.table(table).count() == 2  # a second call without new files returns the same rows


def test_vehicle_catalog_merges_vintages_and_rejects_type_conflicts(spark):
    root = _tmp()
    landing = os.path.join(root, "vehicles")
    old = spark.createDataFrame([("C", "1", 2026, 2, 1)], "companyId string, code string, ingest_year int, ingest_month int, ingest_day int")
    new = spark.createDataFrame([("C", "2", "AC", 2026, 3, 1)], "companyId string, code string, powerSupply string, ingest_year int, ingest_month int, ingest_day int")
    for df in (old, new):
        df.write.mode("append").partitionBy("ingest_year", "ingest_month", "ingest_day").parquet(landing)
    table = register_vehicle_landing(spark, landing)
    got = sorted((r.code, r.powerSupply, r.ingest_month) for r in spark.table(table).collect())
    assert got == [("1", None, 2), ("2", "AC", 3)]
    assert dict(spark.table(table).dtypes)["ingest_month"] == "int"
    bad = spark.createDataFrame([("C", 3, 2026, 4, 1)], "companyId string, code int, ingest_year int, ingest_month int, ingest_day int")
    bad.write.mode("append").partitionBy("ingest_year", "ingest_month", "ingest_day").parquet(landing)
    with pytest.raises(Exception):
        register_vehicle_landing(spark, landing)


def test_staging_reload_truncates_and_empty_source_keeps_contents(spark):
    root = _tmp()
    name = "stg_test_" + uuid.uuid4().hex[:8]
    ensure_table(spark, name, station_staging_schema(), location=os.path.join(root, "stg"))
    t = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame([("T1", "1", t), ("T1", "1", t)], station_staging_schema())
    assert reload_if_not_empty(first, name)
    assert spark.table(name).count() == 2
    assert reload_if_not_empty(first, name)
    assert spark.table(name).count() == 2  # a rerun leaves the same staging
    second = spark.createDataFrame([("T2", "2", t)], station_staging_schema())
    truncate_and_load(second, name)
    assert [r.tokheim_id_company_station for r in spark.table(name).collect()] == ["T2"]
    empty = spark.createDataFrame([], station_staging_schema())
    assert not reload_if_not_empty(empty, name)
    assert [r.tokheim_id_company_station for r in spark.table(name).collect()] == ["T2"]


def test_landing_to_staging_skips_empty_landing(spark):
    root = _tmp()
    landing = os.path.join(root, "empty_landing")
    spark.createDataFrame([], "tokheim_id_company_station string, sap_station_number string, station_name string, note string, "
                          "ingest_timestamp timestamp, ingest_year string, ingest_month string, ingest_day string") \
        .write.partitionBy("ingest_year", "ingest_month", "ingest_day").parquet(landing)
    table = register_station_landing(spark, landing)
    name = "stg_test_" + uuid.uuid4().hex[:8]
    ensure_table(spark, name, station_staging_schema(), location=os.path.join(root, "stg"))
    spark.createDataFrame([("keep", "1", dt.datetime(2026, 1, 1))], station_staging_schema()).write.insertInto(name, overwrite=True)
    res = landing_to_staging(spark, table, name)
    assert not res.loaded and spark.table(name).count() == 1


def test_publish_repoints_view_only_after_write(spark):
    root = _tmp()
    view = "dim_test_" + uuid.uuid4().hex[:8]
    p1 = publish_snapshot(spark.range(3), root, view)
    assert spark.table(view).count() == 3
    p2 = publish_snapshot(spark.range(5), root, view)
    assert p1 != p2 and spark.table(view).count() == 5
    failing = spark.range(2).select((F.col("id") / F.lit(0)).cast("int").alias("id")).where(F.raise_error(F.lit("boom")).isNull())
    with pytest.raises(Exception):
        publish_snapshot(failing, root, view)
    assert spark.table(view).count() == 5


def test_history_store_versions_equal_replay(spark):
    from dimflow.operators.history import replay_loads
    from dimflow.sources.history_store import HistoryStore
    from test_history import LOADS_SCHEMA, _loads
    from test_scd import DIM_SCHEMA, SPEC, _random_state, _sort

    rows = _loads(21, n_loads=3)
    loads = spark.createDataFrame(rows, LOADS_SCHEMA)
    dim = spark.createDataFrame(_random_state(spark, 4)[0], DIM_SCHEMA)
    store = HistoryStore(spark, _tmp(), SPEC, dim.schema)
    for version, seq in enumerate(sorted({r[-1] for r in rows})):
        store.write_version(version, loads.where(F.col("seq") == seq), "seq", initial=dim if version == 0 else None)
    view = "dim_store_" + uuid.uuid4().hex[:8]
    store.publish(view, store.versions()[-1])
    want = _sort([tuple(r) for r in replay_loads(dim, loads, SPEC, load_col="seq").dimension.collect()])
    assert _sort([tuple(r) for r in store.read().collect()]) == want
    assert _sort([tuple(r) for r in spark.table(view).collect()]) == want
    # An earlier version stays readable.
    assert store.read(0).count() >= dim.count()


def test_a_small_load_rewrites_only_the_buckets_it_touches(spark):
    from dimflow.sources.history_store import HistoryStore
    from test_scd import DIM_SCHEMA, OPEN, SPEC, d, stage_df

    rows = [(f"k{i}", "a", d(3, 10), d(4, 1), d(6, 1), d(4, 1), OPEN, True) for i in range(200)]
    root = _tmp()
    store = HistoryStore(spark, root, SPEC, spark.createDataFrame([], DIM_SCHEMA).schema, buckets=8)
    load = lambda key, day: stage_df(spark, [(d(5, day), "b")], key=key).withColumn("seq", F.lit(1))
    store.write_version(0, load("k1", 1), "seq", initial=spark.createDataFrame(rows, DIM_SCHEMA))
    store.write_version(1, load("k2", 2), "seq")
    store.write_version(1, load("k2", 2), "seq")  # retried
    rejected = load("k3", 3).unionByName(load("k3", 4))
    assert store.write_version(2, rejected, "seq") == [1]
    for version, more in ((0, 1), (1, 2), (2, 2)):
        assert store.read(version).count() == 200 + more and store.read(version).where("is_current").count() == 200
    buckets = lambda version: sorted(os.listdir(f"{root}/rows/batch={version}/live=1")) if os.path.isdir(f"{root}/rows/batch={version}") else []
    assert [len([b for b in buckets(v) if b.startswith("bucket=")]) for v in (-1, 0, 1, 2)] == [8, 1, 1, 0]
