"""Reference SQL that states what a job returns, for checking the Spark jobs.

Each ``<JOB>_SQL`` constant in the ``*_sql`` modules beside the plans is a
DuckDB query over the source tables registered as views under their own
names.  They are independent definitions of the results; the tests run them
and compare with the Spark jobs.
"""

from __future__ import annotations

import importlib

SQL_MODULES = ("procurement_sql", "attendance_sql", "wearables_sql", "fleet_sql", "load_changes_sql",
               "purchase_checks_sql", "visits_sql")


def all_oracles() -> dict[str, str]:
    found: dict[str, str] = {}
    for name in SQL_MODULES:
        try:
            module = importlib.import_module(f"sitebook.plans.{name}")
        except ModuleNotFoundError:
            continue
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                found[attr[: -len("_SQL")].lower()] = value
    return found
