"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes a query's result directly from the intake
tables registered as views under their own names. Tests run the Spark query
and the SQL over the same small tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
