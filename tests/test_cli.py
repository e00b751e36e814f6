"""The command-line runner lists the jobs and stores a job's result."""

import os
import tempfile

from dimflow.__main__ import jobs, main


def test_lists_the_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "vehicle_dimension_replay" in names and "station_csv_rows" in names
    assert "vehicle_landing" not in names
    assert set(names) == set(jobs())


def test_runs_a_job_into_a_new_folder(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="dimflow-cli-"), "result")
    assert main(["vehicle_fleet_by_company", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
