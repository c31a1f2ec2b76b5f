"""Dimensions, facts and marts on a small loaded sample with hand-computed results."""

import hashlib
from datetime import date

from pyspark.sql import functions as F

from gridmetrics.plans.models import StarSchema
from gridmetrics.sources.warehouse import Warehouse

from tests import sample


def by_region(df):
    return {r["region_id"]: r for r in df.collect()}


def test_daily_intensity_mart(spark):
    s = StarSchema(spark, sample.raw_tables(spark))
    m = by_region(s.mart_daily_intensity)
    n = m[0]
    assert (n.periods_count, n.avg_forecast_intensity, n.avg_actual_intensity) == (3, 137.0, 130.5)
    assert (n.min_actual_intensity, n.max_actual_intensity) == (126, 135)
    assert n.actual_completeness_pct == 4.2 and n.dominant_index == "moderate"
    assert n.daily_intensity_key == hashlib.md5(f"{sample.DAY}-0".encode()).hexdigest()
    r = m[7]
    assert (r.periods_count, r.avg_forecast_intensity, r.avg_actual_intensity) == (1, 64.0, None)
    assert r.actual_completeness_pct == 0.0 and r.dominant_index == "low"


def test_forecast_accuracy_mart(spark):
    s = StarSchema(spark, sample.raw_tables(spark))
    rows = s.mart_forecast_accuracy.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.region_id, r.periods_with_actual, r.avg_error, r.avg_pct_error) == (0, 2, 0.5, 4.23)
    assert (r.pct_accurate, r.pct_off) == (100.0, 0.0)


def test_generation_mix_mart(spark):
    s = StarSchema(spark, sample.raw_tables(spark))
    got = {(r.region_id, r.fuel_type): (r.avg_percentage, r.fuel_category, r.periods_count)
           for r in s.mart_daily_generation_mix.collect()}
    assert got == {(0, "solar"): (15.0, "renewable", 2), (0, "nuclear"): (30.25, "other", 1),
                   (0, "coal"): (4.75, "fossil", 1), (7, "hydro"): (61.5, "renewable", 1)}


def test_dominant_index_ties_go_to_smallest_text(spark):
    nat = [(f"2022-01-01T0{i}:00Z", f"2022-01-01T0{i}:30Z", 100, 100, idx, sample.LOADED, sample.DAY)
           for i, idx in enumerate(["moderate", "high", "low"])]
    s = StarSchema(spark, sample.raw_tables(spark, national=nat))
    assert by_region(s.mart_daily_intensity)[0].dominant_index == "high"
    assert by_region(s.mart_daily_intensity)[0].actual_completeness_pct == 6.3


def test_regional_row_is_the_first_fuel(spark):
    reg = [("2022-01-01T00:00Z", "2022-01-01T00:30Z", 1, "A", "a", f, i, fuel, 10.0, sample.LOADED, sample.DAY)
           for f, i, fuel in [(50, "moderate", "wind"), (20, "low", "biomass"), (90, "high", "gas")]]
    s = StarSchema(spark, sample.raw_tables(spark, regional=reg))
    fact = s.fct_half_hourly_intensity.where("region_id = 1").collect()
    assert len(fact) == 1 and fact[0].forecast_intensity == 20 and fact[0].actual_intensity is None


def test_renamed_region_doubles_fact_rows_and_fails_unique(spark, tmp_root):
    reg = sample.regional_rows() + [sample.loaded("06:30", "07:00", 7, "Renamed Operator", "East Coast", 60, "low",
                                                    "hydro", 58.0)]
    s = StarSchema(spark, sample.raw_tables(spark, regional=reg), Warehouse(spark, tmp_root))
    assert s.dim_region.where("region_id = 7").count() == 2
    assert s.fct_half_hourly_intensity.where("region_id = 7").count() == 4
    failed = {(r.table_name, r.check_name, r.column_name): r.failures for r in s.check_rows}
    assert failed[("dim_region", "unique", "region_key")] == 1
    assert failed[("dim_region", "not_null", "region_key")] == 0


def test_fact_outside_spine_has_no_date_key(spark, tmp_root):
    nat = [("2027-01-01T00:00Z", "2027-01-01T00:30Z", 100, 90, "high", sample.LOADED, date(2027, 1, 1))]
    s = StarSchema(spark, sample.raw_tables(spark, national=nat), Warehouse(spark, tmp_root))
    s.fct_half_hourly_intensity
    failed = {(r.table_name, r.check_name, r.column_name): r.failures for r in s.check_rows}
    assert failed[("fct_half_hourly_intensity", "not_null", "date_key")] == 1
    assert failed[("fct_half_hourly_intensity", "relationships", "date_key")] == 0


def test_range_check_and_check_count(spark, tmp_root):
    nat = sample.national_rows() + [("2022-01-01T01:00Z", "2022-01-01T01:30Z", -5, 1001, "low",
                                     sample.LOADED, sample.DAY)]
    s = StarSchema(spark, sample.raw_tables(spark, national=nat), Warehouse(spark, tmp_root))
    s.build_all()
    assert len(s.check_rows) == 54
    rng = [r for r in s.check_rows if r.check_name == "assert_intensity_in_range"]
    assert rng[0].failures == 1


def test_date_dimension(spark):
    from gridmetrics.plans.dimensions import dim_date
    d = dim_date(spark)
    assert d.count() == 1826
    first = d.where(F.col("full_date") == date(2022, 1, 1)).first()
    assert first.day_of_week == 6 and first.is_weekend and first.day_name == "Saturday "
    assert dim_date(spark, date(2022, 1, 2), date(2022, 1, 1)).count() == 0
