"""Reports without a SQL statement, checked against brute-force Python over the same rows."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from dimflow.plans import station, vehicle
from test_inbound import python_records
from dimflow.schema import STATION_COLUMNS

FOLDERS = ["sf0.01", "odd"]


def _records(spark, data_dir, blank_null=True):
    files = spark.read.parquet(os.path.join(data_dir, "station_files.parquet")).collect()
    out = []
    for f in files:
        for r in python_records(f.path, f.content, STATION_COLUMNS):
            vals = list(r[2:])
            if blank_null:
                vals = [None if v == "" else v for v in vals]
            out.append((f.path, f.modified_at, *vals))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_mapping_conflicts_and_shared(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    recs = _records(spark, d)
    saps, files = collections.defaultdict(set), collections.defaultdict(set)
    stations = collections.defaultdict(set)
    for path, _, sid, sap, _, _ in recs:
        if sid is not None and sap is not None:
            saps[sid].add(sap)
            files[sid].add(path)
            stations[sap].add(sid)
    want = sorted((s, len(v), sorted(v), len(files[s])) for s, v in saps.items() if len(v) >= 2)
    got = sorted((r[0], r[1], list(r[2]), r[3]) for r in station.station_mapping_conflicts(spark, d).collect())
    assert got == want
    want2 = sorted((s, len(v), sorted(v)) for s, v in stations.items() if len(v) >= 2)
    got2 = sorted((r[0], r[1], list(r[2])) for r in station.station_sap_shared(spark, d).collect())
    assert got2 == want2


@pytest.mark.parametrize("folder", FOLDERS)
def test_mapping_history(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    acc = {}
    for path, mod, sid, sap, _, _ in _records(spark, d):
        a = acc.setdefault((sid, sap), [set(), 0, mod, mod])
        a[0].add(path)
        a[1] += 1
        a[2], a[3] = min(a[2], mod), max(a[3], mod)
    want = sorted(((k[0], k[1], len(v[0]), v[1], v[2], v[3]) for k, v in acc.items()), key=str)
    got = sorted((tuple(r) for r in station.station_mapping_history(spark, d).collect()), key=str)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_records(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    counts = collections.Counter((r[0], *r[2:]) for r in _records(spark, d, blank_null=False))
    want = sorted(((*k, n) for k, n in counts.items() if n >= 2), key=str)
    got = sorted((tuple(r) for r in station.station_duplicate_records(spark, d).collect()), key=str)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_whitespace_variants(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    recs = _records(spark, d)
    groups = collections.defaultdict(lambda: [set(), 0])
    for r in recs:
        for name, v in (("tokheim_id_company_station", r[2]), ("sap_station_number", r[3])):
            if v is not None:
                g = groups[(name, v.strip(" \t\r\n\x0b\x0c"))]
                g[0].add(v)
                g[1] += 1
    want = sorted((k[0], k[1], sorted(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2)
    got = sorted((r[0], r[1], list(r[2]), r[3]) for r in station.station_key_whitespace_variants(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_pairs_approx_within_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = collections.defaultdict(set)
    import re

    for path, _, sid, sap, _, _ in _records(spark, d):
        y = re.search(r"year=(\d{4})", path)
        m = re.search(r"month=(\d{1,2})", path)
        key = (y.group(1) if y else None, (m.group(1) if m else "").rjust(2, "0"))
        if sid is not None and sap is not None:
            exact[key].add((sid, sap))
        else:
            exact.setdefault(key, set())
    got = {(r[0], r[1]): r[2] for r in station.station_distinct_pairs_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_keeps_latest_date_per_pair(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    import re

    best = {}
    for path, _, sid, sap, name, note in _records(spark, d):
        y = re.search(r"year=(\d{4})", path)
        m = re.search(r"month=(\d{1,2})", path)
        dd = re.search(r"day=(\d{1,2})", path)
        date = (y.group(1) if y else None, (m.group(1) if m else "").rjust(2, "0"), (dd.group(1) if dd else "").rjust(2, "0"))
        rank = (date[0] is not None, date[0] or "", date[1], date[2])
        if (sid, sap) not in best or rank > best[(sid, sap)][0]:
            best[(sid, sap)] = (rank, date, set())
        if rank == best[(sid, sap)][0]:
            best[(sid, sap)][2].add((name, note))
    out = station.station_inbound_to_landing(spark, d).collect()
    assert len(out) == len(best)
    for r in out:
        rank, date, rows = best[(r.tokheim_id_company_station, r.sap_station_number)]
        assert (r.ingest_year, r.ingest_month, r.ingest_day) == date
        assert (r.station_name, r.note) in rows
    compacted = station.station_landing_compaction(spark, d).collect()
    assert len(compacted) == len(best)
    assert len({r.ingest_timestamp for r in compacted}) == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_keys_approx_guarantees(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    keys = vehicle._keyed(spark, d).groupBy("vehicle_key").count().collect()
    total = sum(r[1] for r in keys)
    exact = {r[0]: r[1] for r in keys}
    got = {r[0]: r[1] for r in vehicle.vehicle_hot_keys_approx(spark, d).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.1 * exact[k]


@pytest.mark.parametrize("folder", FOLDERS)
def test_small_capacity_summary_keeps_guarantee(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    keys = vehicle._keyed(spark, d).groupBy("vehicle_key").count().collect()
    total = sum(r[1] for r in keys)
    got = {r[0] for r in vehicle.vehicle_hot_keys_approx(spark, d, capacity=2000).collect()}
    assert {r[0] for r in keys if r[1] >= 0.01 * total} <= got


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keys_monthly_within_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    keyed = vehicle._keyed(spark, d)
    exact = {(r[0], r[1]): r[2] for r in keyed.groupBy("ingest_year", "ingest_month").agg(F.count_distinct("vehicle_key")).collect()}
    got = {(r[0], r[1]): r[2] for r in vehicle.vehicle_distinct_keys_monthly_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", FOLDERS)
def test_odometer_quantiles_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    land = vehicle.vehicle_landing(spark, d).where(F.col("lastOdometer").isNotNull())
    values = collections.defaultdict(list)
    for r in land.select("vehicleType", "lastOdometer").collect():
        values[r[0]].append(r[1])
    got = {r.vehicle_type: r for r in vehicle.vehicle_odometer_quantiles_approx(spark, d).collect()}
    assert set(got) == set(values)
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[t].n == n
        for q, est in ((0.5, got[t].p50), (0.9, got[t].p90)):
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_to_staging_picks_a_latest_row_per_key(spark, data_root, folder):
    from dimflow.schema import VEHICLE_STAGING_COLUMNS

    d = os.path.join(data_root, folder)
    staged = vehicle.vehicle_landing_to_staging(spark, d)
    conformed = vehicle.vehicle_conformed_rows(spark, d)
    date = F.struct("ingest_year", "ingest_month", "ingest_day")
    latest = conformed.groupBy("vehicle_key").agg(F.max(date).alias("d"))
    on_latest = conformed.join(latest, conformed["vehicle_key"].eqNullSafe(latest["vehicle_key"]) & (date == latest["d"]), "left_semi")
    assert staged.count() == latest.count()
    assert staged.select("vehicle_key").distinct().count() == staged.count()
    matched = staged.join(
        on_latest, [staged[c].eqNullSafe(on_latest[c]) for c in VEHICLE_STAGING_COLUMNS], "left_semi"
    )
    assert matched.count() == staged.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_loads_are_the_loads_with_repeated_keys(spark, data_root, folder):
    from dimflow.plans import dimension

    d = os.path.join(data_root, folder)
    loads = dimension.staged_loads(spark, d)
    rejected = {r.load_seq for r in dimension.rejected_loads(loads).collect()}
    repeated = {r.load_seq for r in dimension.vehicle_staging_duplicate_keys(spark, d).collect()}
    assert rejected == repeated
