"""Each report with a SQL statement returns what the statement computes, on the sf0.01
tables and on the small table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import assert_same, duckdb_rows
from dimflow.plans import dimension, station, vehicle
from dimflow.plans.sql import available, read_sql

MODULES = (station, vehicle, dimension)


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_report_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    cols, rows = duckdb_rows(data_dir, read_sql(name))
    assert_same(_query(name)(spark, data_dir), cols, rows, name)


@pytest.mark.parametrize("name", [n for n in available() if n.startswith("station_")])
def test_station_reports_on_larger_drops(spark, data_root, name):
    # The larger drops hold byte-order marks, CRLF line ends and reordered headers.
    data_dir = os.path.join(data_root, "sf0.1")
    cols, rows = duckdb_rows(data_dir, read_sql(name))
    assert_same(_query(name)(spark, data_dir), cols, rows, name)
