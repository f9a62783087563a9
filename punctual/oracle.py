"""Expected SQL of the queries that SQL can state, as DuckDB text.

Each ``plans/sql/<query>.sql`` file computes what the job of that name
returns, over views named after the bronze tables. The test suite runs both
and compares the rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "plans", "sql")


def _load() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[: -len(".sql")]] = fh.read()
    return out


EXPECTED_SQL: dict[str, str] = _load()
