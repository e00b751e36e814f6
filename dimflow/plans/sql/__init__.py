"""SQL statements that state, independently of the Spark jobs, what some reports return.

Each file is plain SQL over the source tables registered as views under their table names
(written for DuckDB), named after the report it restates. Tests run them and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def read_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
