"""Staging views over the loaded raw tables: parsed period bounds, renamed measures, normalised fuel.

One output row per input row; nothing is filtered or deduplicated here.  A
period bound that is not in the feed's text form fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.fuel import normalize_fuel_name
from gridmetrics.functions.time import parse_period, period_day


def _bounds():
    return [parse_period("from_date", "from_date").alias("period_from"),
            parse_period("to_date", "to_date").alias("period_to")]


def stg_national_intensity(raw: DataFrame) -> DataFrame:
    """Loaded national intensity with timestamps, renamed measures and the period's day."""
    return (raw.select(*_bounds(),
                       F.col("forecast").alias("forecast_intensity"),
                       F.col("actual").alias("actual_intensity"),
                       "intensity_index", "loaded_at")
               .withColumn("period_date", period_day("period_from"))
               .select("period_from", "period_to", "forecast_intensity", "actual_intensity",
                       "intensity_index", "period_date", "loaded_at"))


def stg_generation(raw: DataFrame) -> DataFrame:
    """Loaded national fuel shares with timestamps and normalised fuel names."""
    return (raw.select(*_bounds(),
                       normalize_fuel_name("fuel").alias("fuel_type"),
                       F.col("perc").alias("fuel_percentage"), "loaded_at")
               .withColumn("period_date", period_day("period_from"))
               .select("period_from", "period_to", "fuel_type", "fuel_percentage",
                       "period_date", "loaded_at"))


def stg_regional(raw: DataFrame) -> DataFrame:
    """Loaded regional rows with timestamps, region columns, forecast and normalised fuel."""
    return (raw.select(*_bounds(),
                       F.col("regionid").alias("region_id"),
                       F.col("dnoregion").alias("dno_region"),
                       F.col("shortname").alias("region_shortname"),
                       F.col("forecast").alias("forecast_intensity"),
                       "intensity_index",
                       normalize_fuel_name("fuel").alias("fuel_type"),
                       F.col("perc").alias("fuel_percentage"), "loaded_at")
               .withColumn("period_date", period_day("period_from"))
               .select("period_from", "period_to", "region_id", "dno_region", "region_shortname",
                       "forecast_intensity", "intensity_index", "fuel_type", "fuel_percentage",
                       "period_date", "loaded_at"))


# The same views in SQL, over the raw tables registered under their names.
STG_NATIONAL_INTENSITY_SQL = """
select strptime(from_date, '%Y-%m-%dT%H:%MZ') as period_from,
       strptime(to_date, '%Y-%m-%dT%H:%MZ') as period_to,
       forecast as forecast_intensity, actual as actual_intensity, intensity_index,
       cast(strptime(from_date, '%Y-%m-%dT%H:%MZ') as date) as period_date, loaded_at
from raw_national_intensity
"""

STG_GENERATION_SQL = """
select strptime(from_date, '%Y-%m-%dT%H:%MZ') as period_from,
       strptime(to_date, '%Y-%m-%dT%H:%MZ') as period_to,
       lower(trim(fuel)) as fuel_type, perc as fuel_percentage,
       cast(strptime(from_date, '%Y-%m-%dT%H:%MZ') as date) as period_date, loaded_at
from raw_generation
"""

STG_REGIONAL_SQL = """
select strptime(from_date, '%Y-%m-%dT%H:%MZ') as period_from,
       strptime(to_date, '%Y-%m-%dT%H:%MZ') as period_to,
       regionid as region_id, dnoregion as dno_region, shortname as region_shortname,
       forecast as forecast_intensity, intensity_index,
       lower(trim(fuel)) as fuel_type, perc as fuel_percentage,
       cast(strptime(from_date, '%Y-%m-%dT%H:%MZ') as date) as period_date, loaded_at
from raw_regional
"""
