"""Date, fuel and region dimensions, and the region-name history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.constants import NATIONAL_REGION_ID, NATIONAL_REGION_NAME, SPINE_END, SPINE_START
from gridmetrics.functions.calendar import day_name, day_of_week, is_weekend, month_name
from gridmetrics.functions.fuel import fuel_category
from gridmetrics.functions.keys import surrogate_key_md5
from gridmetrics.functions.time import parse_period


def date_spine(spark: SparkSession, start: date = SPINE_START, end: date = SPINE_END) -> DataFrame:
    """One row per day from start to end, end excluded; empty when end <= start."""
    return (spark.range(1)
            .select(F.explode(F.when(F.lit(start) < F.lit(end),
                                     F.sequence(F.lit(start), F.date_sub(F.lit(end), 1))))
                    .alias("date_day")))


def dim_date(spark: SparkSession, start: date = SPINE_START, end: date = SPINE_END) -> DataFrame:
    """Calendar dimension.  date_key hashes the day as a midnight timestamp."""
    d = F.col("date_day")
    return (date_spine(spark, start, end)
            .select(surrogate_key_md5(d.cast("timestamp_ntz")).alias("date_key"),
                    d.alias("full_date"),
                    day_of_week(d).alias("day_of_week"),
                    day_name(d).alias("day_name"),
                    F.dayofmonth(d).alias("day_of_month"),
                    F.month(d).alias("month_number"),
                    month_name(d).alias("month_name"),
                    F.quarter(d).alias("quarter"),
                    F.year(d).alias("year"),
                    is_weekend(d).alias("is_weekend")))


def spine_days(start: date = SPINE_START, end: date = SPINE_END) -> int:
    """Row count of the date dimension: a bound known before any data is read."""
    return max((end - start).days, 0)


def dim_fuel(stg_generation: DataFrame, stg_regional: DataFrame) -> DataFrame:
    """Every normalised fuel seen nationally or regionally, with a hashed key and a category."""
    fuels = (stg_generation.select("fuel_type")
             .unionByName(stg_regional.select("fuel_type"))
             .distinct())
    return fuels.select(surrogate_key_md5("fuel_type").alias("fuel_key"), "fuel_type",
                        fuel_category("fuel_type").alias("fuel_category"))


def dim_region(stg_regional: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Each observed (id, operator name, short name) plus the national member, keyed on id alone.

    A region whose names changed gives two rows with the same key; the unique
    check on region_key reports it.
    """
    spark = spark or stg_regional.sparkSession
    regions = stg_regional.select("region_id", "dno_region", "region_shortname").distinct()
    national = spark.range(1).select(F.lit(NATIONAL_REGION_ID).cast("int").alias("region_id"),
                                     F.lit(NATIONAL_REGION_NAME).alias("dno_region"),
                                     F.lit(NATIONAL_REGION_NAME).alias("region_shortname"))
    return (regions.unionByName(national)
            .select(surrogate_key_md5("region_id").alias("region_key"),
                    "region_id", "dno_region", "region_shortname"))


def dim_region_history(raw_regional: DataFrame) -> DataFrame:
    """One validity interval per region and name pair, and which pair is current.

    The per-triple interval is a grouped aggregate; the current flag compares
    each triple with the latest one of its region, found by a second small
    aggregate over the triples (never over raw rows).
    """
    start = parse_period("from_date", "from_date")
    triples = (raw_regional.groupBy("regionid", "dnoregion", "shortname")
               .agg(F.min(start).alias("valid_from"), F.max(start).alias("valid_to")))
    latest = (triples.groupBy("regionid")
              .agg(F.max(F.struct(F.col("valid_to").isNotNull(), "valid_to",
                                  F.col("dnoregion").isNotNull(), "dnoregion",
                                  F.col("shortname").isNotNull(), "shortname")).alias("cur")))
    cur = F.col("cur")
    return (triples.join(latest, "regionid", "left")
            .select("regionid", "dnoregion", "shortname", "valid_from", "valid_to",
                    (F.col("valid_to").eqNullSafe(cur["valid_to"])
                     & F.col("dnoregion").eqNullSafe(cur["dnoregion"])
                     & F.col("shortname").eqNullSafe(cur["shortname"])).alias("is_current")))


DIM_FUEL_SQL = """
with f as (
  select lower(trim(fuel)) as fuel_type from raw_generation
  union
  select lower(trim(fuel)) from raw_regional
)
select md5(fuel_type) as fuel_key, fuel_type,
       case when fuel_type in ('wind','solar','hydro','biomass') then 'renewable'
            when fuel_type in ('gas','coal') then 'fossil' else 'other' end as fuel_category
from f
"""

DIM_REGION_SQL = """
with r as (
  select distinct regionid as region_id, dnoregion as dno_region, shortname as region_shortname
  from raw_regional
  union all
  select 0, 'National Grid', 'National Grid'
)
select md5(cast(region_id as varchar)) as region_key, region_id, dno_region, region_shortname from r
"""

DIM_REGION_HISTORY_SQL = """
with t as (
  select regionid, dnoregion, shortname,
         min(strptime(from_date, '%Y-%m-%dT%H:%MZ')) as valid_from,
         max(strptime(from_date, '%Y-%m-%dT%H:%MZ')) as valid_to
  from raw_regional group by all
), r as (
  select *, row_number() over (partition by regionid
            order by valid_to desc nulls last, dnoregion desc nulls last, shortname desc nulls last) as rn
  from t
)
select regionid, dnoregion, shortname, valid_from, valid_to, rn = 1 as is_current from r
"""
