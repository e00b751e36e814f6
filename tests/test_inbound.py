"""Inbound delimited files: parsing by header name and landing of the latest rows."""

import csv
import datetime as dt
import io
import os

import pytest

from dimflow.plans.station import (
    inbound_to_landing,
    quarantine_files,
    read_station_landing,
    station_file_layouts,
    station_records,
)
from dimflow.schema import STATION_COLUMNS
from dimflow.sources.inbound import parse_records, read_inbound_files


def python_records(path, content, columns):
    body = content[1:] if content.startswith("﻿") else content
    recs = list(csv.reader(io.StringIO(body, newline=""), delimiter=";", quotechar='"'))
    if not recs:
        return []
    header = recs[0]
    out = []
    n = 0
    for rec in recs[1:]:
        if rec == []:
            continue
        n += 1
        vals = []
        for name in columns:
            i = header.index(name) if name in header else -1
            vals.append(rec[i] if 0 <= i < len(rec) else None)
        out.append((path, n, *vals))
    return out


# Made-up file contents for the parser.
ODD_FILES = [
    ("a.csv", "tokheim_id_company_station;sap_station_number;station_name;note\nT1;100;x;\n"),
    ("bom.csv", "﻿tokheim_id_company_station;sap_station_number\r\nT2;200\r\nT3;\r\n"),
    ("reordered.csv", "sap_station_number;note;tokheim_id_company_station\n300;\"semi;colon\";T4\n"),
    ("quotes.csv", 'tokheim_id_company_station;sap_station_number;note\n"T5";"";"said ""hi"""\n;;\n'),
    ("short.csv", "tokheim_id_company_station;sap_station_number;station_name;note\nT6;600\nT7\n"),
    ("header_only.csv", "tokheim_id_company_station;sap_station_number\n"),
    ("empty.csv", ""),
    ("no_newline.csv", "tokheim_id_company_station;sap_station_number;note\nT8;800; spaced \nT8;800; spaced "),
]


def test_parse_matches_python_csv_on_made_up_files(spark):
    files = spark.createDataFrame([(p, dt.datetime(2026, 1, 1), c) for p, c in ODD_FILES], "path string, modified_at timestamp, content string")
    got = sorted(tuple(r) for r in parse_records(files, STATION_COLUMNS).drop("modified_at").collect())
    want = sorted(r for p, c in ODD_FILES for r in python_records(p, c, STATION_COLUMNS))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_parse_matches_python_csv_on_station_files(spark, data_root, folder):
    path = os.path.join(data_root, folder, "station_files.parquet")
    files = spark.read.parquet(path)
    got = sorted(tuple(r) for r in station_records(files).drop("modified_at").collect())
    want = sorted(r for f in files.collect() for r in python_records(f.path, f.content, STATION_COLUMNS))
    assert got == want


def _tmp():
    import tempfile

    return tempfile.mkdtemp(prefix="dimflow-layouts-")


def test_layout_report(spark):
    root = _tmp()
    files = spark.createDataFrame([(p, dt.datetime(2026, 1, 1), c) for p, c in ODD_FILES], "path string, modified_at timestamp, content string")
    files.write.parquet(os.path.join(root, "station_files.parquet"))
    rows = {r.path: r for r in station_file_layouts(spark, root).collect()}
    assert rows["bom.csv"].header_columns == ["tokheim_id_company_station", "sap_station_number"]
    assert rows["bom.csv"].record_count == 2 and rows["bom.csv"].standard_order
    assert rows["reordered.csv"].has_keys and not rows["reordered.csv"].standard_order
    assert rows["empty.csv"].header_columns == [] and rows["empty.csv"].record_count == 0
    assert not rows["empty.csv"].has_keys
    assert rows["header_only.csv"].record_count == 0
    assert rows["no_newline.csv"].record_count == 2
    ok, bad = quarantine_files(files)
    assert sorted(r.path for r in bad.collect()) == ["empty.csv"]


# The station mapping drops of the fixture (made-up rows).
FIXTURE_FILES = {
    "year=2026/month=3/day=5/a.csv": 'tokheim_id_company_station;sap_station_number;note\nT1;100;old\nT2;;first\nT3;300;"semi;colon"\n',
    "year=2026/month=10/day=1/b.csv": 'tokheim_id_company_station;sap_station_number;note\nT1;100;new\nT1;101;" "\nT2;;second\n',
    "undated/c.csv": "tokheim_id_company_station;sap_station_number;note\nT1;100;undated\nT4;400;\n",
    "year=2026/month=10/day=2/header_only.csv": "tokheim_id_company_station;sap_station_number;note\n",
    "year=2026/month=9/day=9/reordered.csv": "note;sap_station_number;tokheim_id_company_station\nre;500;T5\n",
}


def _write_drop(root, files):
    for rel, content in files.items():
        p = os.path.join(root, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", encoding="utf-8", newline="") as fh:
            fh.write(content)


def test_inbound_folder_to_landing(spark):
    root = _tmp()
    inbound, landing = os.path.join(root, "inbound"), os.path.join(root, "landing")
    _write_drop(inbound, FIXTURE_FILES)
    at = dt.datetime(2026, 11, 1, 8, 0, tzinfo=dt.timezone.utc)
    res = inbound_to_landing(read_inbound_files(spark, inbound), landing, ingest_time=at)
    assert res.loaded
    got = sorted(
        (r.tokheim_id_company_station, r.sap_station_number, r.note, r.ingest_year, r.ingest_month, r.ingest_day)
        for r in read_station_landing(spark, landing).collect()
    )
    assert got == sorted([
        ("T1", "100", "new", "2026", "10", "01"),
        ("T1", "101", " ", "2026", "10", "01"),
        ("T2", None, "second", "2026", "10", "01"),
        ("T3", "300", "semi;colon", "2026", "03", "05"),
        ("T4", "400", None, None, "00", "00"),
        ("T5", "500", "re", "2026", "09", "09"),
    ])
    stamps = {r.ingest_timestamp for r in read_station_landing(spark, landing).collect()}
    assert stamps == {dt.datetime(2026, 11, 1, 8, 0)}
    written = [f for _, _, fs in os.walk(landing) for f in fs if f.endswith(".parquet")]
    assert written and all(".snappy." in f for f in written)


def test_no_data_rows_writes_nothing(spark):
    root = _tmp()
    inbound, landing = os.path.join(root, "inbound"), os.path.join(root, "landing")
    _write_drop(inbound, {"year=2026/month=1/day=1/h.csv": "tokheim_id_company_station;sap_station_number\n"})
    res = inbound_to_landing(read_inbound_files(spark, inbound), landing)
    assert not res.loaded and not os.path.exists(landing)


def test_empty_inbound_folder_is_a_successful_empty_run(spark):
    root = _tmp()
    inbound, landing = os.path.join(root, "inbound"), os.path.join(root, "landing")
    os.makedirs(inbound)
    res = inbound_to_landing(read_inbound_files(spark, inbound), landing)
    assert not res.loaded and not os.path.exists(landing)


def test_files_without_keys_are_quarantined(spark):
    root = _tmp()
    inbound, landing, held = (os.path.join(root, x) for x in ("inbound", "landing", "quarantine"))
    # Made-up drops: one file lacks the SAP number column.
    _write_drop(inbound, {
        "year=2026/month=1/day=1/ok.csv": "tokheim_id_company_station;sap_station_number\nT1;1\n",
        "year=2026/month=1/day=1/nokey.csv": "tokheim_id_company_station;station_name\nT9;x\n",
    })
    inbound_to_landing(read_inbound_files(spark, inbound), landing, quarantine=held)
    assert [r.tokheim_id_company_station for r in read_station_landing(spark, landing).collect()] == ["T1"]
    assert [os.path.basename(r.path) for r in spark.read.parquet(held).collect()] == ["nokey.csv"]
