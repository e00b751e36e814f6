"""Conformance of vehicle records and the column functions behind it."""

import datetime as dt

from pyspark.sql import functions as F

from dimflow.functions.columns import composite_key, from_epoch_millis, ingest_date_parts, int_from_text, text_of
from dimflow.operators.conform import ensure_columns
from dimflow.plans.vehicle import conform_vehicles
from pyspark.sql import types as T


def test_composite_key_rules(spark):
    df = spark.createDataFrame([("C1", "V1"), (None, "V1"), ("", "V1"), ("", ""), (None, None)], "a string, b string")
    got = [r[0] for r in df.select(F.nullif(composite_key("a", "b"), F.lit(""))).collect()]
    assert got == ["C1-V1", "V1", "-V1", "-", None]


def test_int_from_text(spark):
    vals = ["12.7", " 12 ", "abc", "", "1e3", "3000000000", "-4", "+5.", ".5", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(int_from_text("v", T.StringType())).collect()]
    assert got == [12, 12, None, None, None, None, -4, 5, None, None]


def test_epoch_millis_exact(spark):
    df = spark.createDataFrame([(1772323200123,), (2195000000001,), (None,)], "v long")
    got = [r[0] for r in df.select(from_epoch_millis("v")).collect()]
    assert got[0] == dt.datetime(2026, 3, 1, 0, 0, 0, 123000)
    assert got[1] == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=2195000000001)
    assert got[2] is None


def test_ingest_date_parts(spark):
    paths = [
        "x/year=2026/month=3/day=5/a.csv",
        "x/year=2026/month=10/day=1/b.csv",
        "x/undated/c.csv",
        "x/archive/birthday=12/d.csv",
        "x/year=2026/month=03/day=07/e.csv",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    parts = ingest_date_parts("path")
    got = [tuple(r) for r in df.select(parts["ingest_year"], parts["ingest_month"], parts["ingest_day"]).collect()]
    assert got == [("2026", "03", "05"), ("2026", "10", "01"), (None, "00", "00"), (None, "00", "12"), ("2026", "03", "07")]


def test_text_of_timestamps(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0, 0, 123000),), (dt.datetime(2026, 3, 1, 5, 6, 7),)], "t timestamp")
    got = [r[0] for r in df.select(text_of("t", T.TimestampType())).collect()]
    assert got == ["2026-03-01 00:00:00.123", "2026-03-01 05:06:07"]


def _source(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_conform_vehicle_record(spark):
    schema = (
        "companyid string, code string, tankCapacity string, leasingStartDate long, "
        "creationDate string, model string, ingest_year int, ingest_month int, ingest_day int, ingest_timestamp timestamp"
    )
    rows = [("C1", "", "12.7", 1772323200123, "2026-03-05T10:00:00+01:00", "", 2026, 3, 1, dt.datetime(2026, 3, 1))]
    out = conform_vehicles(_source(spark, rows, schema)).collect()[0]
    assert out.vehicle_key == "C1-"
    assert out.company_id == "C1"
    assert out.code is None
    assert out.tank_capacity == 12
    assert out.leasing_start_date == dt.datetime(2026, 3, 1, 0, 0, 0, 123000)
    assert out.creation_date == dt.datetime(2026, 3, 5, 9, 0, 0)
    assert out.model is None
    assert out.power_supply is None and out.max_power_dc is None


def test_conform_rejects_unparseable_timestamp(spark):
    rows = [("C", "V", "05/03/2026")]
    out = conform_vehicles(_source(spark, rows, "companyId string, code string, creationDate string")).collect()[0]
    assert out.creation_date is None and out.vehicle_key == "C-V"


def test_ensure_columns_is_case_insensitive(spark):
    df = spark.createDataFrame([("kept",)], "companyid string")
    out = ensure_columns(df, {"companyId": "string", "code": "string"})
    assert sorted(out.columns) == ["code", "companyid"]
    assert out.collect()[0].companyid == "kept"
