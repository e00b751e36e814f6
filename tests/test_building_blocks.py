"""The single-purpose building blocks compose as the jobs use them."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dimflow.operators.conform import cast_and_rename, project, with_ingest_date, with_ingest_timestamp
from dimflow.operators.dedup import latest_per_key
from dimflow.sources.inbound import read_delimited, with_source_path
from dimflow.sources.staging import skip_if_empty
from test_inbound import FIXTURE_FILES, _write_drop


def test_read_delimited_binds_by_header(spark):
    root = tempfile.mkdtemp(prefix="dimflow-bb-")
    _write_drop(root, FIXTURE_FILES)
    rows = read_delimited(spark, root, ["tokheim_id_company_station", "sap_station_number", "note"])
    got = {(r.tokheim_id_company_station, r.sap_station_number, r.note) for r in rows.collect()}
    assert ("T5", "500", "re") in got and ("T3", "300", "semi;colon") in got


def test_with_source_path_on_a_file_scan(spark):
    root = tempfile.mkdtemp(prefix="dimflow-bb-")
    spark.range(3).write.parquet(os.path.join(root, "t"))
    out = with_source_path(spark.read.parquet(os.path.join(root, "t")))
    assert all(r.source_path.endswith(".parquet") for r in out.collect())


def test_project_cast_and_dates(spark):
    df = spark.createDataFrame([("x/year=2026/month=3/day=5/a.csv", "12.7", 1772323200123, "junk")], "path string, n string, ms long, extra string")
    typed = cast_and_rename(df, {"path": ("path", "string"), "n": ("number", "int"), "ms": ("at", "epoch_millis")})
    assert typed.columns == ["path", "number", "at"]
    dated = with_ingest_date(typed)
    row = project(dated, keep=["number", "ingest_year", "ingest_month", "ingest_day"], drop=["at"]).collect()[0]
    assert tuple(row) == (12, "2026", "03", "05")
    stamped = with_ingest_timestamp(df, at=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    assert stamped.collect()[0].ingest_timestamp == dt.datetime(2026, 1, 1)
    with pytest.raises(Exception):
        project(df, keep=["missing"])


def test_latest_per_key_nulls_last_and_null_keys_group(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", 2, 2), ("a", 1, 3), (None, 5, 4), (None, 7, 5)], "k string, d int, id int"
    )
    got = sorted(((r.k, r.id) for r in latest_per_key(df, ["k"], ["d"]).collect()), key=str)
    assert got == sorted([("a", 2), (None, 5)], key=str)


def test_skip_if_empty(spark):
    seen = []
    assert not skip_if_empty(spark.range(0), seen.append)
    assert skip_if_empty(spark.range(2), seen.append) and len(seen) == 1
