"""Build the models in order, each one only when everything it reads has passed its checks.

New tables are written aside.  Those whose checks pass are published together at
the end; a model that fails, and every model behind it, keeps its earlier table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.operators.checks import raise_on_failures
from gridmetrics.plans.models import StarSchema
from gridmetrics.sources.versions import WHOLE, VersionedTables
from gridmetrics.sources.warehouse import Warehouse

#: What each model reads, in an order in which all can be built.
READS = {
    "stg_national_intensity": (), "stg_generation": (), "stg_regional": (), "dim_date": (),
    "dim_fuel": ("stg_generation", "stg_regional"),
    "dim_region": ("stg_regional",),
    "fct_half_hourly_intensity": ("stg_national_intensity", "stg_regional", "dim_date", "dim_region"),
    "fct_half_hourly_generation": ("stg_generation", "stg_regional", "dim_date", "dim_region", "dim_fuel"),
    "mart_daily_intensity": ("fct_half_hourly_intensity",),
    "mart_daily_generation_mix": ("fct_half_hourly_generation", "dim_fuel"),
    "mart_forecast_accuracy": ("fct_half_hourly_intensity",),
}
#: Staging models are views: they are checked but hold no table.
VIEWS = ("stg_national_intensity", "stg_generation", "stg_regional")
STATUS_SCHEMA = "model string, status string, blocked_by array<string>"


class _Aside(Warehouse):
    """Writes each table as a new version that no manifest names yet."""

    def __init__(self, store: VersionedTables):
        super().__init__(store.spark, store.root)
        self.store, self.version = store, uuid.uuid4().hex[:12]

    def path(self, name: str) -> str:
        return self.store.folder(name, self.version)


def blocked_by(model: str, failed: set[str]) -> list[str]:
    """The failed models that `model` reads, directly or through others."""
    found, open_ = set(), list(READS[model])
    while open_:
        m = open_.pop()
        found |= {m} & failed
        open_ += READS[m]
    return sorted(found)


def gated_build(spark: SparkSession, raw: dict[str, DataFrame], store: VersionedTables, strict: bool = False,
                **spine) -> DataFrame:
    """Build, check and publish; returns a row (model, status, blocked_by) for each model.

    A model is passed, failed (built, but a check found violations) or skipped
    (not built, since a model before it failed).  `strict` raises after the passed
    models are published when any model failed.
    """
    seen, aside = store.manifest(), _Aside(store)
    models = StarSchema(spark, raw, aside, run_checks=True, **spine)
    status: dict[str, str] = {}
    rows, failed = [], set()
    for model in READS:
        behind = blocked_by(model, failed)
        if behind:
            status[model] = "skipped"
        else:
            # What it reads is built and checked already, so the checks that run now are its own.
            checked = len(models.check_rows)
            getattr(models, model)
            status[model] = "failed" if any(r["failures"] for r in models.check_rows[checked:]) else "passed"
            failed |= {model} if status[model] == "failed" else set()
        rows.append((model, status[model], behind))
    store.commit({m: {WHOLE: aside.version} for m, s in status.items() if s == "passed" and m not in VIEWS}, seen)
    if strict:
        raise_on_failures(models.check_rows)
    return spark.createDataFrame(rows, STATUS_SCHEMA)
