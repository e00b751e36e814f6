"""History merge: the fixture cases, load checks, and agreement of the broadcast and
shuffle plans."""

import datetime as dt

import pytest

from dimflow.operators.scd import (
    LoadProfile,
    ScdSpec,
    apply_load,
    close_changed,
    merge_dimension,
    overwrite_unchanged,
    profile_load,
    reopen_latest,
    unseen_versions,
)
from compare import explain_text
from scd_model import merge as model_merge

UTC = dt.timezone.utc
SPEC = ScdSpec(
    key="k",
    tracked="modified",
    created="created",
    attributes=("attr", "created"),
    columns=("k", "attr", "created", "modified", "loaded_at"),
    floor=dt.datetime(2026, 3, 1, tzinfo=UTC),
    open_end=dt.datetime(9999, 12, 31, tzinfo=UTC),
)
STAGE_SCHEMA = "k string, attr string, created timestamp, modified timestamp, loaded_at timestamp"
DIM_SCHEMA = STAGE_SCHEMA + ", valid_from timestamp, valid_to timestamp, is_current boolean"
OPEN = dt.datetime(9999, 12, 31)


def d(month, day):
    return dt.datetime(2026, month, day)


def stage_df(spark, rows, key="K", created=d(3, 10), loaded=d(6, 1)):
    return spark.createDataFrame([(key, a, created, m, loaded) for m, a in rows], STAGE_SCHEMA)


def run_loads(spark, loads, **kw):
    dim = spark.createDataFrame([], DIM_SCHEMA)
    for load in loads:
        res = apply_load(dim, stage_df(spark, load, **kw), SPEC)
        dim = res.dimension.checkpoint(eager=True) if res.status == "merged" else dim
    return _sort([(r.modified, r.attr, r.valid_from, r.valid_to, r.is_current) for r in dim.collect()])


CASES = [
    ("new key", [[(d(4, 1), "a")]], [(d(4, 1), "a", d(4, 1), OPEN, True)]),
    ("never modified", [[(None, "a")]], [(None, "a", d(3, 10), OPEN, True)]),
    ("before the floor", [[(dt.datetime(2026, 1, 15), "a")]], [(dt.datetime(2026, 1, 15), "a", d(3, 1), OPEN, True)]),
    ("new version", [[(d(4, 1), "a")], [(d(5, 1), "b")]],
     [(d(4, 1), "a", d(4, 1), d(5, 1), False), (d(5, 1), "b", d(5, 1), OPEN, True)]),
    ("type 1 overwrite", [[(d(4, 1), "a")], [(d(4, 1), "b")]], [(d(4, 1), "b", d(4, 1), OPEN, True)]),
    ("overwrite with null", [[(d(4, 1), "a")], [(d(4, 1), None)]], [(d(4, 1), None, d(4, 1), OPEN, True)]),
    ("null version twice", [[(None, "a")], [(None, "b")]], [(None, "b", d(3, 10), OPEN, True)]),
    ("first modification", [[(None, "a")], [(d(4, 1), "b")]],
     [(None, "a", d(3, 10), d(4, 1), False), (d(4, 1), "b", d(4, 1), OPEN, True)]),
    ("key absent from load 2", [[(d(4, 1), "a")], []], [(d(4, 1), "a", d(4, 1), OPEN, True)]),
    ("replay", [[(d(4, 1), "a")], [(d(5, 1), "b")], [(d(4, 1), "a")]],
     [(d(4, 1), "a", d(4, 1), d(5, 1), False), (d(5, 1), "b", d(5, 1), d(4, 1), False)]),
    ("late version", [[(d(5, 1), "a")], [(d(4, 1), "b")]],
     [(d(4, 1), "b", d(4, 1), OPEN, True), (d(5, 1), "a", d(5, 1), d(4, 1), False)]),
    ("change before the floor", [[(dt.datetime(2026, 1, 15), "a")], [(dt.datetime(2026, 2, 1), "b")]],
     [(dt.datetime(2026, 1, 15), "a", d(3, 1), dt.datetime(2026, 2, 1), False), (dt.datetime(2026, 2, 1), "b", d(3, 1), OPEN, True)]),
    ("version turns null", [[(d(4, 1), "a")], [(None, "b")]],
     [(None, "b", d(3, 10), OPEN, True), (d(4, 1), "a", d(4, 1), None, False)]),
]


def _sort(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name,loads,expected", CASES, ids=[c[0] for c in CASES])
def test_fixture_cases(spark, name, loads, expected):
    assert _sort(run_loads(spark, loads)) == _sort(expected)


def test_creation_date_null_too(spark):
    got = run_loads(spark, [[(None, "a")]], created=None)
    assert got == [(None, "a", d(3, 1), OPEN, True)]


def test_null_key_is_only_inserted(spark):
    got = run_loads(spark, [[(d(4, 1), "a")], [(d(5, 1), "b")]], key=None)
    assert _sort(got) == _sort([(d(4, 1), "a", d(4, 1), OPEN, True), (d(5, 1), "b", d(5, 1), OPEN, True)])


def test_overwrite_keeps_old_load_time(spark):
    dim = spark.createDataFrame([], DIM_SCHEMA)
    dim = apply_load(dim, stage_df(spark, [(d(4, 1), "a")], loaded=d(4, 2)), SPEC).dimension
    dim = apply_load(dim, stage_df(spark, [(d(4, 1), "b")], loaded=d(6, 2)), SPEC).dimension
    (row,) = dim.collect()
    assert row.attr == "b" and row.loaded_at == d(4, 2)


def test_repeated_key_rejects_the_load(spark):
    dim = spark.createDataFrame([("K", "a", d(3, 10), d(4, 1), d(4, 2), d(4, 1), OPEN, True)], DIM_SCHEMA)
    stage = stage_df(spark, [(d(5, 1), "b"), (d(6, 1), "c")])
    res = apply_load(dim, stage, SPEC)
    assert res.status == "rejected"
    assert res.dimension.collect() == dim.collect()


def test_empty_load_changes_nothing(spark):
    dim = spark.createDataFrame([("K", "a", d(3, 10), d(4, 1), d(4, 2), d(4, 1), OPEN, True)], DIM_SCHEMA)
    res = apply_load(dim, stage_df(spark, []), SPEC)
    assert res.status == "empty" and res.dimension.collect() == dim.collect()


def test_repeated_null_keys_are_allowed(spark):
    stage = stage_df(spark, [(d(5, 1), "b"), (d(6, 1), "c")], key=None)
    prof = profile_load(stage, "k")
    assert prof.rows == 2 and prof.repeated_keys == 0


def _random_state(spark, seed):
    import random

    rnd = random.Random(seed)
    keys = ["A", "B", "C", None]
    versions = [None, d(4, 1), d(5, 1), d(6, 1), dt.datetime(2026, 1, 1)]
    dim_rows = []
    for k in keys:
        for v in rnd.sample(versions, rnd.randint(0, 3)):
            dim_rows.append((k, rnd.choice(["x", None]), rnd.choice([d(3, 10), None]), v, d(4, 2),
                             d(3, 1), rnd.choice([OPEN, d(5, 1), None]), rnd.random() < 0.6))
    stage_rows, used = [], set()
    for _ in range(rnd.randint(0, 6)):
        k = rnd.choice(keys)
        if k is not None and k in used:
            continue
        used.add(k)
        stage_rows.append((k, rnd.choice(["y", None]), rnd.choice([d(3, 12), None]), rnd.choice(versions), d(6, 2)))
    return dim_rows, stage_rows


@pytest.mark.parametrize("seed", range(12))
def test_merge_matches_step_model_both_plans(spark, seed):
    dim_rows, stage_rows = _random_state(spark, seed)
    dim = spark.createDataFrame(dim_rows, DIM_SCHEMA)
    stage = spark.createDataFrame(stage_rows, STAGE_SCHEMA)
    names = [f.name for f in dim.schema.fields]
    expected = model_merge([dict(zip(names, r)) for r in dim_rows],
                           [dict(zip(STAGE_SCHEMA_NAMES, r)) for r in stage_rows],
                           "k", "modified", "created", SPEC.attributes)
    want = _sort([tuple(r[n] for n in names) for r in expected])
    for broadcast in (True, False):
        got = _sort([tuple(r) for r in merge_dimension(dim, stage, SPEC, broadcast=broadcast).collect()])
        assert got == want, (broadcast, got, want)


STAGE_SCHEMA_NAMES = ["k", "attr", "created", "modified", "loaded_at"]


def test_steps_partition_the_merge(spark):
    dim_rows, stage_rows = _random_state(spark, 3)
    dim = spark.createDataFrame(dim_rows, DIM_SCHEMA)
    stage = spark.createDataFrame(stage_rows, STAGE_SCHEMA)
    merged = merge_dimension(dim, stage, SPEC, with_change=True)
    assert merged.where("change = 'closed'").drop("change").collect().__len__() == close_changed(dim, stage, SPEC).count()
    assert merged.where("change = 'inserted'").count() == unseen_versions(stage, dim, SPEC).count()
    assert merged.count() == dim.count() + unseen_versions(stage, dim, SPEC).count()
    assert overwrite_unchanged(dim, stage, SPEC).count() >= merged.where("change = 'overwritten'").count()


def test_broadcast_plan_never_shuffles_the_dimension(spark):
    dim = spark.createDataFrame([("K", "a", d(3, 10), d(4, 1), d(4, 2), d(4, 1), OPEN, True)], DIM_SCHEMA)
    stage = stage_df(spark, [(d(5, 1), "b")])
    plan = explain_text(merge_dimension(dim, stage, SPEC, broadcast=True))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_reopen_latest_gives_every_key_a_current_row(spark):
    row = lambda key, modified, current, attr="a", to=d(6, 1): (key, attr, d(3, 10), modified, d(6, 1), d(4, 1), to, current)
    rows = [
        row("lost", d(4, 1), False), row("lost", d(5, 1), False, "last"), row("lost", None, False),
        row("fine", d(4, 1), False), row("fine", d(3, 1), True, to=OPEN),
        row("unmodified", None, False), row("unmodified", None, False), row("unflagged", d(4, 1), None, to=None),
        row(None, d(4, 1), False), row("LOST", d(4, 1), True, to=OPEN),
    ]
    dim = spark.createDataFrame(rows, DIM_SCHEMA)
    reopened, repaired = reopen_latest(dim, SPEC)
    assert _sort([(r.k, r.modified, r.attr, r.valid_from, r.valid_to, r.is_current) for r in reopened.collect()]) == _sort([
        ("lost", d(5, 1), "last", d(4, 1), OPEN, True), ("unmodified", None, "a", d(4, 1), OPEN, True), ("unflagged", d(4, 1), "a", d(4, 1), OPEN, True)])
    changed = {("lost", d(5, 1)), ("unflagged", d(4, 1))}
    want = [(*r[:6], OPEN, True) if (r[0], r[3]) in changed else r for r in rows]
    want[5] = (*rows[5][:6], OPEN, True)  # one of two equal rows
    assert _sort([tuple(r) for r in repaired.collect()]) == _sort(want)
    again, same = reopen_latest(repaired, SPEC)
    assert again.count() == 0 and _sort([tuple(r) for r in same.collect()]) == _sort(want)


def test_large_loads_do_not_pass_through_the_driver(spark):
    rows, staged = _random_state(spark, 3)
    dim, stage = spark.createDataFrame(rows, DIM_SCHEMA), spark.createDataFrame(staged, STAGE_SCHEMA)
    plan = explain_text(apply_load(dim, stage, SPEC, profile=LoadProfile(rows=100_000, repeated_keys=0, bytes=30 << 20)).dimension)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
