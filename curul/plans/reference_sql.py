"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, over the stored tables registered as views under their
names, the rows its same-named job in :mod:`curul.plans.jobs` returns. The SQL is written for
DuckDB and serves as an independent statement of the job's semantics: tests run both and
compare the results row for row.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
