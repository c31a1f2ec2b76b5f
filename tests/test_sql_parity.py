"""Every query that has SQL of its result is compared with DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from gridmetrics import jobs
from gridmetrics.plans import analytics, approx, dimensions, facts, marts, reports, series, staging

CASES = {
    "stg_national_intensity": (jobs.stg_national_intensity, staging.STG_NATIONAL_INTENSITY_SQL),
    "stg_generation": (jobs.stg_generation, staging.STG_GENERATION_SQL),
    "stg_regional": (jobs.stg_regional, staging.STG_REGIONAL_SQL),
    "dim_fuel": (jobs.dim_fuel, dimensions.DIM_FUEL_SQL),
    "dim_region": (jobs.dim_region, dimensions.DIM_REGION_SQL),
    "dim_region_history": (jobs.dim_region_history, dimensions.DIM_REGION_HISTORY_SQL),
    "fct_half_hourly_intensity": (jobs.fct_half_hourly_intensity, facts.FCT_HALF_HOURLY_INTENSITY_SQL),
    "fct_half_hourly_generation": (jobs.fct_half_hourly_generation, facts.FCT_HALF_HOURLY_GENERATION_SQL),
    "mart_daily_intensity": (jobs.mart_daily_intensity, marts.MART_DAILY_INTENSITY_SQL),
    "mart_daily_generation_mix": (jobs.mart_daily_generation_mix, marts.MART_DAILY_GENERATION_MIX_SQL),
    "mart_forecast_accuracy": (jobs.mart_forecast_accuracy, marts.MART_FORECAST_ACCURACY_SQL),
    "hourly_intensity_profile": (jobs.hourly_intensity_profile, analytics.HOURLY_INTENSITY_PROFILE_SQL),
    "monthly_intensity_summary": (jobs.monthly_intensity_summary, analytics.MONTHLY_INTENSITY_SUMMARY_SQL),
    "intensity_grouping_sets": (jobs.intensity_grouping_sets, analytics.INTENSITY_GROUPING_SETS_SQL),
    "intensity_percentiles": (jobs.intensity_percentiles, analytics.INTENSITY_PERCENTILES_SQL),
    "forecast_bias_by_hour": (jobs.forecast_bias_by_hour, analytics.FORECAST_BIAS_BY_HOUR_SQL),
    "greenest_window_per_day": (jobs.greenest_window_per_day, analytics.GREENEST_WINDOW_PER_DAY_SQL),
    "index_transition_counts": (jobs.index_transition_counts, analytics.INDEX_TRANSITION_COUNTS_SQL),
    "low_carbon_streaks": (jobs.low_carbon_streaks, analytics.LOW_CARBON_STREAKS_SQL),
    "daily_renewable_share": (jobs.daily_renewable_share, analytics.DAILY_RENEWABLE_SHARE_SQL),
    "mix_sum_deviation": (jobs.mix_sum_deviation, analytics.MIX_SUM_DEVIATION_SQL),
    "fuel_share_pivot": (jobs.fuel_share_pivot, analytics.FUEL_SHARE_PIVOT_SQL),
    "monthly_forecast_accuracy": (jobs.monthly_forecast_accuracy, analytics.MONTHLY_FORECAST_ACCURACY_SQL),
    "daily_top_fuel": (jobs.daily_top_fuel, analytics.DAILY_TOP_FUEL_SQL),
    "rolling_7day_intensity": (jobs.rolling_7day_intensity, analytics.ROLLING_7DAY_INTENSITY_SQL),
    "region_daily_rank": (jobs.region_daily_rank, analytics.REGION_DAILY_RANK_SQL),
    "regional_spread_daily": (jobs.regional_spread_daily, analytics.REGIONAL_SPREAD_DAILY_SQL),
    "approx_median_share": (jobs.approx_median_share, approx.LOWER_MEDIAN_SHARE_SQL),
    "actual_gap_interpolation": (jobs.actual_gap_interpolation, series.ACTUAL_GAP_INTERPOLATION_SQL),
    "coverage_calendar": (jobs.coverage_calendar, reports.COVERAGE_CALENDAR_SQL),
    "out_of_day_records": (jobs.out_of_day_records, reports.OUT_OF_DAY_RECORDS_SQL),
    "duplicate_periods_report": (jobs.duplicate_periods_report, reports.DUPLICATE_PERIODS_REPORT_SQL),
    "missing_periods_report": (jobs.missing_periods_report, reports.MISSING_PERIODS_REPORT_SQL),
}

TABLES = ["raw_national_intensity", "raw_generation", "raw_regional", "feed_responses"]


def _norm(v):
    import decimal
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    fn, sql = CASES[name]
    df = fn(spark, folder)
    got = _rows(tuple(r) for r in df.collect())
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    assert got == _rows(rel.fetchall())
