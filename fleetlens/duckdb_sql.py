"""Independent DuckDB statements of what some queries return.

Each ``<query>.sql`` file lies beside the module that builds the query in Spark.
They read the input tables as views named ``gps_points``, ``driver_daily_scores``
and ``device_behaviour_profile`` and use each query's default parameters; the test
suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def all_query_sql() -> dict[str, str]:
    """Every query statement, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}


def query_sql(name: str) -> str:
    """The statement for one query."""
    found = list(_ROOT.rglob(f"{name}.sql"))
    if not found:
        raise KeyError(name)
    return found[0].read_text()
