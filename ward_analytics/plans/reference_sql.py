"""Independent SQL statements of what the queries return, for checking them.

Each ``sql/<query>.sql`` file is one DuckDB ``SELECT`` over views named after
the extract tables, written from the query's definition rather than from the
Spark code, with the query's default parameters. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name → SQL text, for every query that has a statement."""
    folder = resources.files("ward_analytics.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
