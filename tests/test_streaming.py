"""Incremental and streaming jobs: exactly-once progress across runs and restarts."""

import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from dimflow.operators.history import replay_loads
from dimflow.streaming import station as station_stream
from dimflow.streaming import vehicle as vehicle_stream
from dimflow.streaming.sources import parquet_stream
from test_inbound import _write_drop
from test_scd import DIM_SCHEMA, _sort

UTC = dt.timezone.utc


def _tmp():
    return tempfile.mkdtemp(prefix="dimflow-stream-")


def _touch(path, when):
    ts = when.replace(tzinfo=UTC).timestamp()
    os.utime(path, (ts, ts))


def test_incremental_landing_takes_each_file_once(spark):
    root = _tmp()
    inbound, landing, ck = (os.path.join(root, x) for x in ("inbound", "landing", "ck"))
    # Made-up station drops arriving on two days.
    _write_drop(inbound, {"year=2026/month=1/day=1/a.csv": "tokheim_id_company_station;sap_station_number\nT1;1\nT1;1\nT2;2\n"})
    station_stream.land_new_files(spark, inbound, landing, ck)
    _write_drop(inbound, {"year=2026/month=1/day=2/b.csv": "tokheim_id_company_station;sap_station_number\nT1;1\nT3;3\n"})
    station_stream.land_new_files(spark, inbound, landing, ck)
    station_stream.land_new_files(spark, inbound, landing, ck)  # rerun without new files
    rows = sorted(
        (r.tokheim_id_company_station, r.sap_station_number, r.ingest_day)
        for r in station_stream.read_incremental_landing(spark, landing).collect()
    )
    assert rows == [("T1", "1", "01"), ("T1", "1", "02"), ("T2", "2", "01"), ("T3", "3", "02")]


def test_retried_landing_batch_replaces_its_output(spark):
    root = _tmp()
    landing = os.path.join(root, "landing")
    files = spark.createDataFrame(
        [("in/year=2026/month=1/day=1/a.csv", dt.datetime(2026, 1, 1), "tokheim_id_company_station;sap_station_number\nT1;1\n")],
        "path string, modified_at timestamp, content string",
    )
    station_stream.land_batch(files, 7, landing)
    station_stream.land_batch(files, 7, landing)
    assert station_stream.read_incremental_landing(spark, landing).count() == 1


VEH_SCHEMA = "companyId string, code string, model string, ingest_timestamp timestamp, ingest_year int, ingest_month int, ingest_day int"


def _write_arrival(spark, folder, rows, when):
    spark.createDataFrame(rows, VEH_SCHEMA).coalesce(1).write.parquet(folder)
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            _touch(os.path.join(folder, f), when)


@pytest.mark.parametrize("compact_every", [1, 2, 20])
def test_upsert_stream_keeps_latest_date_and_survives_restart(spark, compact_every):
    from dimflow.schema import vehicle_source_schema

    root = _tmp()
    src, staging, ck = (os.path.join(root, x) for x in ("src", "staging", "ck"))
    t = dt.datetime
    _write_arrival(spark, os.path.join(src, "a1"), [("C", "1", "old", t(2026, 3, 1, 9), 2026, 3, 1), ("C", "2", "x", t(2026, 3, 1, 9), 2026, 3, 1)], t(2026, 3, 1))
    _write_arrival(spark, os.path.join(src, "a2"), [("C", "1", "new", t(2026, 3, 5, 9), 2026, 3, 5)], t(2026, 3, 5))
    schema = vehicle_source_schema()
    vehicle_stream.upsert_staging_stream(spark, parquet_stream(spark, src, schema, 1, recursive=True), staging, ck, compact_every)
    # A row landed late under an old date arrives after a restart; it must not win.
    _write_arrival(spark, os.path.join(src, "a3"), [("C", "1", "late", t(2026, 3, 9, 9), 2026, 3, 2), (None, "", "n", t(2026, 3, 9), 2026, 3, 9)], t(2026, 3, 9))
    vehicle_stream.upsert_staging_stream(spark, parquet_stream(spark, src, schema, 1, recursive=True), staging, ck, compact_every)
    staged = vehicle_stream.staged_vehicles(spark, staging)
    got = sorted(((r.vehicle_key, r.model) for r in staged.collect()), key=str)
    assert got == sorted([("C-1", "new"), ("C-2", "x"), (None, "n")], key=str)
    # The second batch changed one vehicle and stores no other.
    assert [r.model for r in spark.read.parquet(os.path.join(staging, "changes", "batch=1")).collect()] == ["new"]


def test_daily_counts_finalize_and_flush(spark):
    from dimflow.schema import vehicle_source_schema

    root = _tmp()
    src, sink, ck = (os.path.join(root, x) for x in ("src", "sink", "ck"))
    t = dt.datetime
    for i, day in enumerate(range(1, 9)):
        rows = [("C", str(k), "m", t(2026, 3, day, 10), 2026, 3, day) for k in range(3)] + [("C", "0", "m", t(2026, 3, day, 11), 2026, 3, day)]
        _write_arrival(spark, os.path.join(src, f"d{day:02d}"), rows, t(2026, 3, day, 12))
    # Far too late for 3/1 (lands on 3/20) and on time for 3/7.
    _write_arrival(spark, os.path.join(src, "late"), [("C", "9", "m", t(2026, 3, 20), 2026, 3, 1), ("C", "9", "m", t(2026, 3, 8, 23), 2026, 3, 7)], t(2026, 3, 20))
    stream = parquet_stream(spark, src, vehicle_source_schema(), 1, recursive=True)
    vehicle_stream.run_daily_counts(stream, sink, ck)
    got = {(r.ingest_day): (r.rows, r.vehicles) for r in vehicle_stream.daily_counts_result(spark, sink, ck).collect()}
    assert set(got) == set(range(1, 9))
    assert got[2] == (4, 3)
    assert got[7] == (5, 4)
    assert got[1] in ((4, 3), (5, 4))


@pytest.mark.parametrize("start", ["empty", "random"])
def test_stream_merge_equals_replay(spark, start):
    from test_history import LOADS_SCHEMA, _loads
    from test_scd import SPEC, _random_state

    rows = _loads(5, n_loads=4)
    # A load that repeats a key is skipped by both.
    rows.append(("B", "dup", None, dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 1), 2))
    rows.append(("B", "dup2", None, dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 1), 2))
    loads = spark.createDataFrame(rows, LOADS_SCHEMA).withColumnRenamed("seq", "load_seq")
    root = _tmp()
    src = os.path.join(root, "loads")
    for i, seq in enumerate(sorted({r[-1] for r in rows})):
        folder = os.path.join(src, f"l{seq}")
        loads.where(F.col("load_seq") == seq).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                _touch(os.path.join(folder, f), dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i))
    dim = spark.createDataFrame([] if start == "empty" else _random_state(spark, 7)[0], DIM_SCHEMA)
    expected = replay_loads(dim, loads, SPEC, load_col="load_seq").dimension
    got = _merge_stream(spark, loads.schema, src, dim, os.path.join(root, "dim"), os.path.join(root, "ck"), SPEC)
    assert _sort([tuple(r) for r in got.collect()]) == _sort([tuple(r) for r in expected.collect()])


def _merge_stream(spark, schema, src, dim, out, ck, spec):
    import uuid

    view = "dim_stream_" + uuid.uuid4().hex[:8]
    stream = parquet_stream(spark, src, schema, 1, recursive=True)
    vehicle_stream.merge_load_stream(spark, stream, dim, out, ck, spec=spec, view=view)
    merged = vehicle_stream.merged_dimension(spark, out, dim.schema, spec=spec)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, spark.table(view).collect()), key=str)
    return merged
