"""Collects the DuckDB reference SQL that sits beside each plan module.

Each ``*_sql`` module holds one upper-case constant per job, named after the
job, stating the job's result over the tables registered as views under
their own names. Tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import importlib

MODULES = [
    "cloudtally.plans.labels_sql",
    "cloudtally.plans.reports_sql",
    "cloudtally.plans.dashboard_sql",
    "cloudtally.plans.explore_sql",
    "cloudtally.plans.quality_sql",
    "cloudtally.plans.refresh_sql",
    "cloudtally.plans.statements_sql",
    "cloudtally.plans.commitments_sql",
    "cloudtally.plans.usage_sql",
    "cloudtally.plans.trends_sql",
    "cloudtally.operators.rollups_sql",
    "cloudtally.sources.registry_sql",
]


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for name in MODULES:
        try:
            module = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr, value in vars(module).items():
            if attr.isupper() and not attr.startswith("_") and isinstance(value, str):
                out[attr.lower()] = value
    return out
