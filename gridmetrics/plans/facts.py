"""Half-hourly facts: national rows as region 0 stacked with regional rows, with dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.constants import NATIONAL_REGION_ID
from gridmetrics.functions.keys import surrogate_key_md5
from gridmetrics.operators.dedup import first_row_per_key
from gridmetrics.operators.joins import join_dimension

INTENSITY_COLUMNS = ["intensity_key", "date_key", "region_key", "period_from", "period_to",
                     "period_date", "region_id", "forecast_intensity", "actual_intensity",
                     "intensity_index"]

GENERATION_COLUMNS = ["generation_key", "date_key", "region_key", "fuel_key", "period_from",
                      "period_to", "period_date", "region_id", "fuel_type", "fuel_percentage"]


def regional_intensity_rows(stg_regional: DataFrame) -> DataFrame:
    """One regional row per (period_from, region_id): the one whose fuel sorts first.

    Intensity repeats on every fuel row of a period and region, so one row
    carries it; the other columns break ties so the choice is deterministic.
    Columns after the index cannot change the output once those tie, so
    they are left out of the ordering.
    """
    one = first_row_per_key(
        stg_regional.select("period_from", "region_id", "fuel_type", "period_to", "dno_region",
                            "region_shortname", "forecast_intensity", "intensity_index",
                            "period_date"),
        keys=["period_from", "region_id"],
        order=["fuel_type", "period_to", "dno_region", "region_shortname", "forecast_intensity",
               "intensity_index"])
    return one.select("period_from", "period_to", "period_date", "region_id",
                      "forecast_intensity", F.lit(None).cast("int").alias("actual_intensity"),
                      "intensity_index")


def combined_intensity_rows(stg_national: DataFrame, stg_regional: DataFrame) -> DataFrame:
    """National periods as region 0 (repeats kept) stacked with one row per regional period."""
    national = stg_national.select("period_from", "period_to", "period_date",
                                   F.lit(NATIONAL_REGION_ID).cast("int").alias("region_id"),
                                   "forecast_intensity", "actual_intensity", "intensity_index")
    return national.unionByName(regional_intensity_rows(stg_regional))


def combined_generation_rows(stg_generation: DataFrame, stg_regional: DataFrame) -> DataFrame:
    """National shares as region 0 stacked with every regional share; nothing deduplicated."""
    cols = ["period_from", "period_to", "period_date", "region_id", "fuel_type", "fuel_percentage"]
    national = stg_generation.withColumn("region_id", F.lit(NATIONAL_REGION_ID).cast("int"))
    return national.select(*cols).unionByName(stg_regional.select(*cols))


def _with_date_and_region(rows: DataFrame, dim_date: DataFrame, dim_region: DataFrame,
                          date_rows: int | None, region_rows: int | None = None) -> DataFrame:
    dates = dim_date.select(F.col("full_date").alias("period_date"), "date_key")
    regions = dim_region.select("region_id", "region_key")
    out = join_dimension(rows, dates, "period_date", known_rows=date_rows)
    return join_dimension(out, regions, "region_id", known_rows=region_rows)


def _in_day_order(rows: DataFrame, *order: str) -> DataFrame:
    """Rows of a fact to be written by period day, moved and sorted before the keys make them several times larger."""
    rows = rows.hint("rebalance", "period_date").sortWithinPartitions("period_date", *order)
    # Without a step between them the optimizer drops a sort before a join, and the writer sorts the larger rows.
    return rows.observe("fact rows", F.count(F.lit(1)).alias("rows"))


def fct_half_hourly_intensity(stg_national: DataFrame, stg_regional: DataFrame,
                              dim_date: DataFrame, dim_region: DataFrame,
                              date_rows: int | None = None, region_rows: int | None = None,
                              by_day: bool = False) -> DataFrame:
    """Half-hourly intensity fact: region 0 plus one row per regional period, with keys.

    date_key is NULL outside the spine; a region id with two name rows in
    dim_region gives each of its fact rows twice.  `by_day` brings the rows of
    each period day together in order, for a table partitioned by it.
    """
    rows = combined_intensity_rows(stg_national, stg_regional)
    if by_day:
        rows = _in_day_order(rows, "period_from", "region_id")
    out = _with_date_and_region(rows, dim_date, dim_region, date_rows, region_rows)
    return (out.withColumn("intensity_key", surrogate_key_md5("period_from", "region_id"))
               .select(*INTENSITY_COLUMNS))


def fct_half_hourly_generation(stg_generation: DataFrame, stg_regional: DataFrame,
                               dim_date: DataFrame, dim_region: DataFrame, dim_fuel: DataFrame,
                               date_rows: int | None = None, region_rows: int | None = None,
                               fuel_rows: int | None = None, by_day: bool = False) -> DataFrame:
    """Half-hourly fuel-share fact: region 0 plus every regional share, with date, region and fuel keys.

    `by_day` brings the rows of each period day together in order, for a table partitioned by it.
    """
    rows = combined_generation_rows(stg_generation, stg_regional)
    if by_day:
        rows = _in_day_order(rows, "period_from", "region_id", "fuel_type")
    out = _with_date_and_region(rows, dim_date, dim_region, date_rows, region_rows)
    out = join_dimension(out, dim_fuel.select("fuel_type", "fuel_key"), "fuel_type", known_rows=fuel_rows)
    return (out.withColumn("generation_key",
                           surrogate_key_md5("period_from", "region_id", "fuel_type"))
               .select(*GENERATION_COLUMNS))


# Spine bounds as the date dimension uses them, for the SQL below.
_SPINE_SQL = """
dim_date as (
  select md5(strftime(d, '%Y-%m-%d %H:%M:%S')) as date_key, cast(d as date) as full_date
  from range(timestamp '2022-01-01', timestamp '2027-01-01', interval 1 day) t(d)
)"""

_STG_NAT = """
stg_nat as (
  select strptime(from_date, '%Y-%m-%dT%H:%MZ') as period_from,
         strptime(to_date, '%Y-%m-%dT%H:%MZ') as period_to,
         forecast as forecast_intensity, actual as actual_intensity, intensity_index,
         cast(strptime(from_date, '%Y-%m-%dT%H:%MZ') as date) as period_date, loaded_at
  from raw_national_intensity
)"""

_STG_GEN = """
stg_gen as (
  select strptime(from_date, '%Y-%m-%dT%H:%MZ') as period_from,
         strptime(to_date, '%Y-%m-%dT%H:%MZ') as period_to,
         lower(trim(fuel)) as fuel_type, perc as fuel_percentage,
         cast(strptime(from_date, '%Y-%m-%dT%H:%MZ') as date) as period_date, loaded_at
  from raw_generation
)"""

_STG_REG = """
stg_reg as (
  select strptime(from_date, '%Y-%m-%dT%H:%MZ') as period_from,
         strptime(to_date, '%Y-%m-%dT%H:%MZ') as period_to,
         regionid as region_id, dnoregion as dno_region, shortname as region_shortname,
         forecast as forecast_intensity, intensity_index,
         lower(trim(fuel)) as fuel_type, perc as fuel_percentage,
         cast(strptime(from_date, '%Y-%m-%dT%H:%MZ') as date) as period_date, loaded_at
  from raw_regional
)"""

_DIM_REGION = """
dim_region as (
  select md5(cast(region_id as varchar)) as region_key, region_id from (
    select distinct region_id, dno_region, region_shortname from stg_reg
    union all select 0, 'National Grid', 'National Grid')
)"""

_DIM_FUEL = """
dim_fuel as (
  select md5(fuel_type) as fuel_key, fuel_type,
         case when fuel_type in ('wind','solar','hydro','biomass') then 'renewable'
              when fuel_type in ('gas','coal') then 'fossil' else 'other' end as fuel_category
  from (select fuel_type from stg_gen union select fuel_type from stg_reg)
)"""

# The intensity fact in SQL: a CTE list ending in `fct_int`, reused by the marts' SQL.
FCT_INTENSITY_CTES = "with " + ",".join([_SPINE_SQL, _STG_NAT, _STG_REG, _DIM_REGION]) + """,
reg_one as (
  select period_from, period_to, period_date, region_id, forecast_intensity,
         cast(null as integer) as actual_intensity, intensity_index
  from (select *, row_number() over (partition by period_from, region_id
          order by fuel_type, period_to, dno_region, region_shortname, forecast_intensity,
                   intensity_index, fuel_percentage, period_date, loaded_at) as rn from stg_reg)
  where rn = 1
),
combined as (
  select period_from, period_to, period_date, 0 as region_id, forecast_intensity,
         actual_intensity, intensity_index from stg_nat
  union all select * from reg_one
),
fct_int as (
  select md5(strftime(c.period_from, '%Y-%m-%d %H:%M:%S') || '-' || c.region_id) as intensity_key,
         d.date_key, r.region_key, c.period_from, c.period_to, c.period_date, c.region_id,
         c.forecast_intensity, c.actual_intensity, c.intensity_index
  from combined c
  left join dim_date d on c.period_date = d.full_date
  left join dim_region r on c.region_id = r.region_id
)"""

FCT_HALF_HOURLY_INTENSITY_SQL = FCT_INTENSITY_CTES + "\nselect * from fct_int"

# The generation fact in SQL: a CTE list ending in `fct_gen`.
FCT_GENERATION_CTES = "with " + ",".join([_SPINE_SQL, _STG_GEN, _STG_REG, _DIM_REGION, _DIM_FUEL]) + """,
combined as (
  select period_from, period_to, period_date, 0 as region_id, fuel_type, fuel_percentage from stg_gen
  union all
  select period_from, period_to, period_date, region_id, fuel_type, fuel_percentage from stg_reg
),
fct_gen as (
  select md5(strftime(c.period_from, '%Y-%m-%d %H:%M:%S') || '-' || c.region_id || '-' || c.fuel_type)
           as generation_key,
         d.date_key, r.region_key, f.fuel_key, c.period_from, c.period_to, c.period_date,
         c.region_id, c.fuel_type, c.fuel_percentage
  from combined c
  left join dim_date d on c.period_date = d.full_date
  left join dim_region r on c.region_id = r.region_id
  left join dim_fuel f on c.fuel_type = f.fuel_type
)"""

FCT_HALF_HOURLY_GENERATION_SQL = FCT_GENERATION_CTES + "\nselect * from fct_gen"
