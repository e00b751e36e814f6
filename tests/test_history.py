"""Replay and one-pass rebuild agree with step-by-step merging."""

import datetime as dt
import os
import random

import pytest

from dimflow.operators.history import rebuild_history, replay_loads
from scd_model import merge as model_merge
from test_scd import DIM_SCHEMA, SPEC, STAGE_SCHEMA, _sort

LOADS_SCHEMA = STAGE_SCHEMA + ", seq int"


def _loads(seed, n_loads=8):
    rnd = random.Random(seed)
    keys = ["A", "B", "C", "D", None]
    versions = [None, dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1), dt.datetime(2026, 1, 1)]
    rows = []
    for seq in range(1, n_loads + 1):
        for k in keys:
            if rnd.random() < 0.6:
                rows.append((k, rnd.choice(["a", "b", None]), rnd.choice([dt.datetime(2026, 3, 10), None]),
                             rnd.choice(versions), dt.datetime(2026, 6, seq), seq))
    return rows


def _model(rows, start=()):
    names = ["k", "attr", "created", "modified", "loaded_at"]
    dim = [dict(r) for r in start]
    for seq in sorted({r[-1] for r in rows}):
        stage = [dict(zip(names, r[:-1])) for r in rows if r[-1] == seq]
        keys = [s["k"] for s in stage if s["k"] is not None]
        if len(keys) != len(set(keys)):
            continue
        dim = model_merge(dim, stage, "k", "modified", "created", SPEC.attributes)
    cols = names + ["valid_from", "valid_to", "is_current"]
    return _sort([tuple(r[c] for c in cols) for r in dim])


@pytest.mark.parametrize("seed", range(8))
def test_rebuild_equals_sequential_merges(spark, seed):
    rows = _loads(seed)
    loads = spark.createDataFrame(rows, LOADS_SCHEMA)
    got = _sort([tuple(r) for r in rebuild_history(loads, SPEC, ["seq"]).collect()])
    assert got == _model(rows)


@pytest.mark.parametrize("limit", [64 * 1024 * 1024, 0], ids=["broadcast", "shuffle"])
@pytest.mark.parametrize("seed", range(4))
def test_replay_equals_sequential_merges(spark, seed, limit):
    rows = _loads(seed, n_loads=5)
    # One load repeats a key and must be skipped whole.
    rows.append(("A", "dup", None, dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 1), 3))
    rows.append(("A", "dup2", None, dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 1), 3))
    loads = spark.createDataFrame(rows, LOADS_SCHEMA)
    dim = spark.createDataFrame([], DIM_SCHEMA)
    result = replay_loads(dim, loads, SPEC, load_col="seq", broadcast_limit_bytes=limit)
    assert 3 in result.skipped
    assert _sort([tuple(r) for r in result.dimension.collect()]) == _model(rows)


def test_backfill_on_landing_matches_model(spark, data_root):
    from dimflow.plans.dimension import VEHICLE_SPEC, daily_loads
    from dimflow.plans.vehicle import vehicle_landing
    from dimflow.schema import INGEST_PARTS, VEHICLE_DIMENSION_COLUMNS, VEHICLE_STAGING_COLUMNS

    data_dir = os.path.join(data_root, "sf0.001")
    loads = daily_loads(vehicle_landing(spark, data_dir))
    got = rebuild_history(loads, VEHICLE_SPEC, list(INGEST_PARTS)).select(*VEHICLE_DIMENSION_COLUMNS)
    rows = loads.collect()
    by_date = {}
    for r in rows:
        by_date.setdefault((r.ingest_year, r.ingest_month, r.ingest_day), []).append(
            {c: r[c] for c in VEHICLE_STAGING_COLUMNS}
        )
    import scd_model

    dim = []
    for date in sorted(by_date):
        dim = scd_model.merge(dim, by_date[date], "vehicle_key", "last_modified_date", "creation_date", VEHICLE_SPEC.attributes)
    want = _sort([tuple(r[c] for c in VEHICLE_DIMENSION_COLUMNS) for r in dim])
    have = _sort([tuple(r) for r in got.collect()])
    assert have == want


def test_replay_summary_agrees_with_single_steps(spark, data_root):
    from dimflow.plans import dimension

    d = os.path.join(data_root, "sf0.001")
    summary = {r.load_seq: r for r in dimension.vehicle_replay_load_summary(spark, d).collect()}
    first = summary[min(summary)]
    if first.status == "merged":
        assert first.closed == dimension.vehicle_scd_close_changed(spark, d).count()
        assert first.inserted == dimension.vehicle_scd_unseen_versions(spark, d).count()
        assert first.overwritten == dimension.vehicle_dimension_snapshot_diff(spark, d).where("change = 'overwritten'").count()
    skipped = {r.load_seq for r in dimension.vehicle_staging_duplicate_keys(spark, d).select("load_seq").distinct().collect()}
    assert {k for k, r in summary.items() if r.status == "rejected"} == skipped


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vehicle_replay_matches_model_on_tables(spark, data_root, folder):
    from dimflow.plans import dimension
    from dimflow.schema import VEHICLE_DIMENSION_COLUMNS, VEHICLE_STAGING_COLUMNS
    import scd_model

    d = os.path.join(data_root, folder)
    dim_rows = [r.asDict() for r in dimension.vehicle_dimension(spark, d).collect()]
    loads = dimension.staged_loads(spark, d).collect()
    model = [dict(r) for r in dim_rows]
    for seq in sorted({r.load_seq for r in loads}):
        stage = [{c: r[c] for c in VEHICLE_STAGING_COLUMNS} for r in loads if r.load_seq == seq]
        keys = [s["vehicle_key"] for s in stage if s["vehicle_key"] is not None]
        if len(keys) != len(set(keys)):
            continue
        model = scd_model.merge(model, stage, "vehicle_key", "last_modified_date", "creation_date", dimension.VEHICLE_SPEC.attributes)
    want = _sort([tuple(r[c] for c in VEHICLE_DIMENSION_COLUMNS) for r in model])
    got = _sort([tuple(r) for r in dimension.vehicle_dimension_replay(spark, d).collect()])
    assert got == want


def test_replay_keeps_rows_with_unknown_current_flag(spark):
    dim = spark.createDataFrame(
        [("A", "x", None, dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 2), dt.datetime(2026, 4, 1), None, None)],
        DIM_SCHEMA,
    )
    rows = [("A", "y", None, dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2), 1)]
    loads = spark.createDataFrame(rows, LOADS_SCHEMA)
    out = replay_loads(dim, loads, SPEC, load_col="seq").dimension.collect()
    assert len(out) == 2 and sorted(str(r.is_current) for r in out) == ["None", "True"]
