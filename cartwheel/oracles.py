"""Reference SQL for the queries whose result SQL can state.

Each query's SQL lives beside its code as ``<name>.sql``, written for DuckDB
over views named after the raw tables. The test suite runs both sides on the
same Parquet files and compares them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("cartwheel.operators", "cartwheel.plans", "cartwheel.sources")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every ``.sql`` file shipped with the library."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
