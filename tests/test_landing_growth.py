"""Landing folders that go on growing: new columns, old file times, superseded days, later runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimflow.functions.delimited import parse_fields
from dimflow.plans import station, vehicle
from dimflow.schema import STATION_KEY, station_staging_schema, vehicle_source_schema
from dimflow.sources.staging import ensure_table
from dimflow.streaming import station as station_stream
from dimflow.streaming.sources import inbound_file_stream


def _files(spark, *rows):
    return spark.createDataFrame(list(rows), "path string, modified_at timestamp, content string")


def test_columns_of_later_files_reach_staging(spark, scratch):
    full = spark.createDataFrame([], vehicle_source_schema())
    row = {f.name: F.lit(None).cast(f.dataType) for f in full.schema.fields}
    row |= {"companyId": F.lit("C"), "ingest_timestamp": F.current_timestamp(), "ingest_year": F.lit(2026), "ingest_month": F.lit(2)}
    path = f"{scratch}/grown_vehicles"
    parts = ["ingest_year", "ingest_month", "ingest_day"]
    one = spark.range(1).select(*[c.alias(n) for n, c in row.items()])
    one.withColumns({"code": F.lit("old"), "ingest_day": F.lit(1)}).drop("powerSupply").write.partitionBy(*parts).parquet(path)
    vehicle.register_vehicle_landing(spark, path)
    one.withColumns({"code": F.lit("new"), "ingest_day": F.lit(2), "powerSupply": F.lit("AC")}).write.mode("append").partitionBy(*parts).parquet(path)
    table = vehicle.register_vehicle_landing(spark, path)
    assert {r["code"]: r["powerSupply"] for r in spark.table(table).collect()} == {"old": None, "new": "AC"}


def test_very_long_quoted_field(spark):
    # Made-up text: separators and doubled quotes inside a field of 100,000 characters.
    value = 'a;""' * 25_000
    df = spark.createDataFrame([(f'x;"{value}";y',)], "line string")
    assert df.select(parse_fields(F.col("line"))).first()[0] == ["x", value.replace('""', '"'), "y"]


def test_files_with_old_times_are_landed(spark, scratch):
    inbound, landing, checkpoint = (f"{scratch}/{x}" for x in ("inbound", "landing", "checkpoint"))
    os.makedirs(inbound)
    for name, year in (("new", 2026), ("archived", 1995)):
        with open(f"{inbound}/{name}.csv", "w") as fh:
            fh.write(";".join(STATION_KEY) + f"\n{name};1\n")
        at = dt.datetime(year, 1, 1).timestamp()
        os.utime(f"{inbound}/{name}.csv", (at, at))
        station_stream.land_new_files(spark, inbound, landing, checkpoint)
    assert {r[0] for r in station_stream.read_incremental_landing(spark, landing).select(STATION_KEY[0]).collect()} == {"new", "archived"}

    table = station_stream.register_incremental_landing(spark, landing, "incremental_" + os.path.basename(scratch).replace("-", "_"))
    assert spark.table(table).count() == 2
    staged = "staged_" + os.path.basename(scratch).replace("-", "_")
    ensure_table(spark, staged, station_staging_schema(), location=scratch + "/staged")
    assert station.landing_to_staging(spark, table, staged).loaded
    assert {tuple(r)[:2] for r in spark.table(staged).collect()} == {("new", "1"), ("archived", "1")}


def test_compaction_empties_a_superseded_day(spark, scratch):
    header, target = ";".join(STATION_KEY), scratch + "/mapping"
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    for day in (5, 6):
        rows = "\n".join([header, "T1;1", "T2;2"])
        station.inbound_to_landing(_files(spark, (f"year=2026/month=3/day={day}/a.csv", at, rows)), target, ingest_time=at + dt.timedelta(days=day))
    kept = station.compact_landing(spark, target, scratch + "/compaction").collect()
    assert sorted((r[STATION_KEY[0]], r["ingest_day"]) for r in kept) == [("T1", "06"), ("T2", "06")]


def test_month_with_incomplete_pairs_only_reports_zero(spark, scratch):
    at = dt.datetime(2026, 3, 1)
    _files(spark, ("year=2026/month=3/day=5/a.csv", at, ";".join(STATION_KEY) + "\nT1;")).write.parquet(scratch + "/station_files.parquet")
    assert [r["approx_pairs"] for r in station.station_distinct_pairs_approx(spark, scratch).collect()] == [0.0]


def _drop(day, content):
    return f"in/year=2026/month=3/day={day}/a.csv", dt.datetime(2026, 3, day), content


def test_staging_holds_every_landed_row_after_each_run(spark, scratch):
    inbound_folder, landing, checkpoint = (f"{scratch}/{x}" for x in ("inbound", "landing", "checkpoint"))
    table, staging = (f"{x}_{os.path.basename(scratch).replace('-', '_')}" for x in ("runs", "staged_runs"))
    ensure_table(spark, staging, station_staging_schema(), location=f"{scratch}/staging")
    os.makedirs(inbound_folder)

    def run(name=None, text=""):
        if name:
            with open(f"{inbound_folder}/{name}.csv", "w") as fh:
                fh.write(";".join(STATION_KEY) + "\n" + text)
        station_stream.land_and_restage(spark, inbound_file_stream(spark, inbound_folder), landing, table, staging, checkpoint)
        landed = station_stream.read_incremental_landing(spark, landing).count()
        assert landed == spark.table(table).count() == spark.table(staging).count()
        return landed

    assert run("first", "a;1\na;1\nb;2\n") == 2
    assert run("second", "a;1\n;3\n") == 4
    assert {tuple(r) for r in station.repeated_pairs(spark.table(staging)).collect()} == {("a", "1", 2)}
    # A run that lands but stops before staging is made good by the next one, though it has no new files.
    with open(f"{inbound_folder}/third.csv", "w") as fh:
        fh.write(";".join(STATION_KEY) + "\nc;1\n")
    station_stream.land_new_files(spark, inbound_folder, landing, checkpoint)
    assert spark.table(staging).count() == 4 and run() == 5 and run("empty") == 5


def test_each_file_of_a_stream_can_be_a_run_of_its_own(spark, scratch):
    name = os.path.basename(scratch).replace("-", "_")
    os.makedirs(f"{scratch}/inbound")
    # Made-up drops: the second has no records, the last repeats a pair.
    for i, text in enumerate(("a;1\nb;2\n", "", "c;1\n", "a;1\n;3\n")):
        with open(path := f"{scratch}/inbound/{i}.csv", "w") as fh:
            fh.write(";".join(STATION_KEY) + "\n" + text)
        os.utime(path, (1e9 + i, 1e9 + i))
    for kind, rows in (("all", [(None, "3"), ("a", "1"), ("a", "1"), ("b", "2"), ("c", "1")]), ("new", [(None, "3"), ("a", "1")])):
        staging, landing = f"staged_{kind}_{name}", f"{scratch}/landing_{kind}"
        ensure_table(spark, staging, station_staging_schema(), location=f"{scratch}/{staging}")
        files = inbound_file_stream(spark, f"{scratch}/inbound", max_files_per_trigger=1)
        if kind == "all":
            station_stream.land_and_restage(spark, files, landing, f"runs_{name}", staging, f"{scratch}/checkpoint_{kind}")
        else:
            station_stream.land_and_stage_new(files, landing, staging, f"{scratch}/checkpoint_{kind}")
        assert sorted((tuple(r)[:2] for r in spark.table(staging).collect()), key=str) == sorted(rows, key=str)
        assert station_stream.read_incremental_landing(spark, landing).select("ingest_timestamp").distinct().count() == 3


def test_arrival_days_of_one_batch_stay_runs_of_their_own(spark, scratch):
    name = os.path.basename(scratch).replace("-", "_")
    os.makedirs(f"{scratch}/inbound")
    # Made-up drops of three days, of which the second has two files; all are new to the same run of the stream.
    for i, (day, text) in enumerate(((0, "a;1\nb;2\n"), (1, "a;1\n"), (1, "a;1\n;3\n"), (2, "a;1\nc;1\na;1\n"))):
        with open(path := f"{scratch}/inbound/{i}.csv", "w") as fh:
            fh.write(";".join(STATION_KEY) + "\n" + text)
        os.utime(path, (1e9 + 86400 * day + i, 1e9 + 86400 * day + i))
    every = [(None, "3"), ("a", "1"), ("a", "1"), ("a", "1"), ("b", "2"), ("c", "1")]
    for kind, rows in (("all", every), ("new", [("a", "1"), ("c", "1")])):
        staging, landing, checkpoint = f"days_{kind}_{name}", f"{scratch}/landing_{kind}", f"{scratch}/checkpoint_{kind}"
        ensure_table(spark, staging, station_staging_schema(), location=f"{scratch}/{staging}")
        for _ in range(2):  # the second time, nothing is new
            files = inbound_file_stream(spark, f"{scratch}/inbound")
            if kind == "all":
                station_stream.land_and_restage(spark, files, landing, f"day_runs_{name}", staging, checkpoint, by_day=True)
            else:
                station_stream.land_and_stage_new(files, landing, staging, checkpoint, by_day=True)
            assert sorted((tuple(r)[:2] for r in spark.table(staging).collect()), key=str) == sorted(rows, key=str)
        landed = station_stream.read_incremental_landing(spark, landing)
        assert sorted((tuple(r)[:2] for r in landed.collect()), key=str) == sorted(every, key=str)
        assert landed.select("ingest_timestamp").distinct().count() == 3
        assert os.listdir(f"{checkpoint}/commits").count("0") == 1 and "1" not in os.listdir(f"{checkpoint}/commits")
