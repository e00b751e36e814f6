"""dimflow: PySpark jobs that turn raw file drops into clean tables with history.

The package is organised by role:

* ``dimflow.sources``   readers and writers: inbound delimited files, landing folders,
  catalog tables, staging reloads and dimension snapshots.
* ``dimflow.functions`` column expressions (keys, casts, path-derived dates, CSV fields).
* ``dimflow.operators`` DataFrame transforms (latest row per key, conformance,
  slowly-changing-dimension merge, history rebuild).
* ``dimflow.plans``     the batch jobs and reports built from those parts.
* ``dimflow.streaming`` incremental and streaming variants of the jobs.
"""

__version__ = "0.1.0"
