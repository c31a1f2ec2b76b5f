"""Build the star schema and marts from the raw tables, each model once, with its declared checks.

With a warehouse, each dimension, fact and mart is written as a table that
replaces the previous one and is read back, and its checks run right after
it is built, before anything that depends on it.  Without one, the models
stay lazy DataFrames so that Catalyst can prune what a single query does
not need.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.constants import (FUEL_CATEGORY_VALUES, INTENSITY_MAX, INTENSITY_MIN,
                                   SPINE_END, SPINE_START)
from gridmetrics.operators import joins
from gridmetrics.operators.checks import TableChecks, raise_on_failures, run_table_checks
from gridmetrics.plans import dimensions, facts, marts, staging
from gridmetrics.session import shared_dir
from gridmetrics.sources.warehouse import Warehouse

CHECK_REPORT_SCHEMA = "table_name string, check_name string, column_name string, failures bigint"


def intensity_range_violation(lo: int = INTENSITY_MIN, hi: int = INTENSITY_MAX):
    """A national forecast or actual outside [lo, hi]; bounds and NULLs pass."""
    f, a = F.col("forecast_intensity"), F.col("actual_intensity")
    return (f < lo) | (f > hi) | (a < lo) | (a > hi)


class StarSchema:
    """Staging views, dimensions, facts and marts over one set of raw tables."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame],
                 warehouse: Warehouse | None = None, spine_start: date = SPINE_START,
                 spine_end: date = SPINE_END, run_checks: bool | None = None,
                 strict: bool = False, persist: set[str] | None = None):
        self.spark = spark
        self.raw = raw
        self.warehouse = warehouse
        # Models written (and checked) when there is a warehouse; None means all of them.
        self.persist = persist
        self.spine_start, self.spine_end = spine_start, spine_end
        self.run_checks = (warehouse is not None) if run_checks is None else run_checks
        self.strict = strict
        self.check_reports: list[DataFrame] = []
        self._small_rows: dict[str, int] = {}
        self.check_rows: list = []

    # -- checks -------------------------------------------------------------
    def _kept(self, name: str) -> bool:
        return self.warehouse is not None and (self.persist is None or name in self.persist)

    def _check(self, table: str, df: DataFrame, spec: TableChecks) -> None:
        if not self.run_checks or not (self.persist is None or table in self.persist):
            return
        # A report is a few rows: collect it once and keep it as a small local table.
        rows = run_table_checks(table, df, spec).collect()
        self.check_reports.append(self.spark.createDataFrame(rows, CHECK_REPORT_SCHEMA))
        self.check_rows.extend(rows)
        if self.strict:
            raise_on_failures(rows)

    def _store(self, name: str, df: DataFrame, partition_by: str | None = None,
               sort_by: list[str] | None = None, together: bool = False) -> DataFrame:
        if not self._kept(name):
            return df
        return self.warehouse.write(name, df, partition_by, sort_by, together)

    def check_raw_tables(self) -> None:
        """Not-null checks of the loaded raw tables."""
        self._check("raw_national_intensity", self.raw["raw_national_intensity"],
                    TableChecks(not_null=["from_date", "to_date"]))
        self._check("raw_generation", self.raw["raw_generation"],
                    TableChecks(not_null=["from_date", "to_date", "fuel"]))
        self._check("raw_regional", self.raw["raw_regional"],
                    TableChecks(not_null=["from_date", "to_date", "regionid", "fuel"]))

    # -- staging (views) ------------------------------------------------------
    @cached_property
    def stg_national_intensity(self) -> DataFrame:
        df = staging.stg_national_intensity(self.raw["raw_national_intensity"])
        self._check("stg_national_intensity", df, TableChecks(row_conditions=[
            ("assert_intensity_in_range", ["forecast_intensity", "actual_intensity"],
             intensity_range_violation())]))
        return df

    @cached_property
    def stg_generation(self) -> DataFrame:
        return staging.stg_generation(self.raw["raw_generation"])

    @cached_property
    def stg_regional(self) -> DataFrame:
        return staging.stg_regional(self.raw["raw_regional"])

    # -- dimensions -----------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        df = self._store("dim_date", dimensions.dim_date(self.spark, self.spine_start, self.spine_end))
        self._check("dim_date", df, TableChecks(not_null=["date_key", "full_date"],
                                                unique=["date_key", "full_date"]))
        return df

    @property
    def date_rows(self) -> int:
        return dimensions.spine_days(self.spine_start, self.spine_end)

    def _rows(self, name: str) -> int | None:
        """Row count of a small model: observed when written, or counted once checkpointed."""
        if self._kept(name):
            return self.warehouse.row_counts.get(name)
        return self._small_rows.get(name)

    def _small(self, name: str, df: DataFrame) -> DataFrame:
        """A dimension used by a lazy fact: checkpointed to the shared folder so that its size is
        known (and proven) before the fact is planned, and the join can broadcast it."""
        if self._kept(name):
            return df
        shared_dir(self.spark)
        df = df.checkpoint(eager=True)
        self._small_rows[name] = df.count()
        return df

    @cached_property
    def dim_fuel(self) -> DataFrame:
        df = self._store("dim_fuel", dimensions.dim_fuel(self.stg_generation, self.stg_regional),
                         sort_by=["fuel_category", "fuel_type"])
        df = self._small("dim_fuel", df)
        self._check("dim_fuel", df, TableChecks(
            not_null=["fuel_key", "fuel_type"], unique=["fuel_key", "fuel_type"],
            accepted_values=[("fuel_category", FUEL_CATEGORY_VALUES)]))
        return df

    @cached_property
    def dim_region(self) -> DataFrame:
        df = self._store("dim_region", dimensions.dim_region(self.stg_regional, self.spark),
                         sort_by=["region_id"])
        df = self._small("dim_region", df)
        self._check("dim_region", df, TableChecks(not_null=["region_key", "region_id"],
                                                  unique=["region_key", "region_id"]))
        return df

    # -- facts ----------------------------------------------------------------
    @cached_property
    def fct_half_hourly_intensity(self) -> DataFrame:
        regions, name = self.dim_region, "fct_half_hourly_intensity"
        by_day = self._kept(name) and joins.broadcasts(self.date_rows, self._rows("dim_region"))
        df = facts.fct_half_hourly_intensity(self.stg_national_intensity, self.stg_regional,
                                             self.dim_date, regions, self.date_rows,
                                             self._rows("dim_region"), by_day)
        df = self._store(name, df, "period_date", ["period_from", "region_id"], by_day)
        self._check("fct_half_hourly_intensity", df, TableChecks(
            unique_combination=[["period_from", "region_id"]],
            unique=["intensity_key"],
            not_null=["intensity_key", "date_key", "region_key", "period_from", "region_id"],
            relationships=[("date_key", self.dim_date, "date_key"),
                           ("region_key", self.dim_region, "region_key")]))
        return df

    @cached_property
    def fct_half_hourly_generation(self) -> DataFrame:
        regions, fuels, name = self.dim_region, self.dim_fuel, "fct_half_hourly_generation"
        by_day = self._kept(name) and joins.broadcasts(self.date_rows, self._rows("dim_region"), self._rows("dim_fuel"))
        df = facts.fct_half_hourly_generation(self.stg_generation, self.stg_regional, self.dim_date,
                                              regions, fuels, self.date_rows,
                                              self._rows("dim_region"), self._rows("dim_fuel"), by_day)
        df = self._store(name, df, "period_date", ["period_from", "region_id", "fuel_type"], by_day)
        self._check("fct_half_hourly_generation", df, TableChecks(
            unique_combination=[["period_from", "region_id", "fuel_type"]],
            unique=["generation_key"],
            not_null=["generation_key", "date_key", "region_key", "fuel_key", "period_from",
                      "fuel_type"],
            relationships=[("date_key", self.dim_date, "date_key"),
                           ("region_key", self.dim_region, "region_key"),
                           ("fuel_key", self.dim_fuel, "fuel_key")]))
        return df

    # -- marts ----------------------------------------------------------------
    @cached_property
    def mart_daily_intensity(self) -> DataFrame:
        df = self._store("mart_daily_intensity", marts.mart_daily_intensity(self.fct_half_hourly_intensity),
                         sort_by=["period_date", "region_id"])
        self._check("mart_daily_intensity", df, TableChecks(
            not_null=["daily_intensity_key", "period_date", "region_id"],
            unique=["daily_intensity_key"]))
        return df

    @cached_property
    def mart_daily_generation_mix(self) -> DataFrame:
        df = self._store("mart_daily_generation_mix",
                         marts.mart_daily_generation_mix(self.fct_half_hourly_generation),
                         sort_by=["period_date", "region_id", "fuel_type"])
        self._check("mart_daily_generation_mix", df, TableChecks(
            not_null=["daily_generation_key", "period_date", "fuel_type"],
            unique=["daily_generation_key"]))
        return df

    @cached_property
    def mart_forecast_accuracy(self) -> DataFrame:
        df = self._store("mart_forecast_accuracy",
                         marts.mart_forecast_accuracy(self.fct_half_hourly_intensity),
                         sort_by=["period_date", "region_id"])
        self._check("mart_forecast_accuracy", df, TableChecks(
            not_null=["forecast_accuracy_key", "period_date"], unique=["forecast_accuracy_key"]))
        return df

    def register_views(self) -> None:
        """Expose the staging models as temporary views, for SQL over them."""
        for name in ("stg_national_intensity", "stg_generation", "stg_regional"):
            getattr(self, name).createOrReplaceTempView(name)

    def build_all(self) -> None:
        """Build every model in dependency order, checks after each."""
        self.check_raw_tables()
        for name in ("stg_national_intensity", "dim_date", "dim_fuel", "dim_region",
                     "fct_half_hourly_intensity", "fct_half_hourly_generation",
                     "mart_daily_intensity", "mart_daily_generation_mix", "mart_forecast_accuracy"):
            getattr(self, name)
        if self.warehouse is not None and self.run_checks:
            self.check_report()

    def check_report(self) -> DataFrame:
        """All check results gathered so far as one DataFrame (written when there is a warehouse)."""
        out = self.spark.createDataFrame([tuple(r) for r in self.check_rows], CHECK_REPORT_SCHEMA)
        if self.warehouse is not None:
            out = self.warehouse.write("check_report", out)
        return out
