"""Run one job from the command line and store its result.

    spark-submit --py-files dimflow.zip -m dimflow JOB DATA_DIR [OUTPUT]
    python -m dimflow JOB DATA_DIR [OUTPUT]
    python -m dimflow --list

``DATA_DIR`` holds the source tables as ``<table>.parquet``. The result is written as
Parquet to ``OUTPUT`` (a new folder), or its row count is printed when no output is given.
The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings,
including ``spark.checkpoint.dir``, come from spark-submit or the defaults file.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dimflow.plans import dimension, station, vehicle


# Functions with the job signature that only load a source table.
_LOADERS = {"vehicle_landing", "vehicle_dimension", "staged_loads", "staged_load"}


def jobs() -> dict:
    """Every job of the plans modules: public functions taking (spark, data_dir)."""
    found = {}
    for module in (station, vehicle, dimension):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _LOADERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and name.startswith(("station_", "vehicle_")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dimflow", description="Run a dimflow job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"dimflow-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
