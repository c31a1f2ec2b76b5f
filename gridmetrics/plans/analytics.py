"""Analyses of the half-hourly facts and daily marts: daily shapes, rankings, windows and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.constants import NATIONAL_REGION_ID, RENEWABLE_FUELS, STANDARD_FUELS
from gridmetrics.functions.accuracy import accuracy_band
from gridmetrics.functions.calendar import is_weekend
from gridmetrics.functions.time import add_minutes, epoch_minutes, month_start, slot_of_day
from gridmetrics.plans.facts import combined_generation_rows
from gridmetrics.plans.facts import regional_intensity_rows
from gridmetrics.plans import facts as _facts
from gridmetrics.plans import marts as _marts


# -- inputs ---------------------------------------------------------------------------------
def distinct_intensity_rows(stg_national: DataFrame, stg_regional: DataFrame) -> DataFrame:
    """Intensity fact rows with exact repeats collapsed.

    The dimension keys are functions of the other columns, so collapsing the
    keyed fact equals collapsing the stacked rows.  Regional rows are already
    one per period and region, so only the national part needs a distinct.
    """
    national = (stg_national.select("period_from", "period_to", "period_date",
                                    F.lit(NATIONAL_REGION_ID).cast("int").alias("region_id"),
                                    "forecast_intensity", "actual_intensity", "intensity_index")
                .distinct())
    return national.unionByName(regional_intensity_rows(stg_regional))


def distinct_generation_rows(stg_generation: DataFrame, stg_regional: DataFrame,
                             cluster_by: list[str] | None = None) -> DataFrame:
    """Generation fact rows (period, region, fuel, share) with exact repeats collapsed.

    With `cluster_by`, rows are hash-partitioned on those columns first; that
    partitioning serves both the distinct and a later grouping on the same
    columns, so the largest table is shuffled once instead of twice.
    """
    rows = combined_generation_rows(stg_generation, stg_regional)
    if cluster_by:
        rows = rows.repartition(*cluster_by)
    return rows.distinct()


# -- daily shapes and summaries ----------------------------------------------------------------
def hourly_intensity_profile(rows: DataFrame) -> DataFrame:
    """Mean forecast per region, half-hour slot and weekday-or-weekend."""
    return (rows.groupBy("region_id", slot_of_day("period_from").alias("slot"),
                         is_weekend("period_date").alias("is_weekend"))
            .agg(F.count(F.lit(1)).alias("periods"),
                 F.avg("forecast_intensity").alias("avg_forecast")))


def monthly_intensity_summary(rows: DataFrame) -> DataFrame:
    """Monthly periods, actual coverage and mean forecast and actual per region."""
    return (rows.groupBy("region_id", month_start("period_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("periods"),
                 F.count("actual_intensity").alias("actual_periods"),
                 F.avg("forecast_intensity").alias("avg_forecast"),
                 F.avg("actual_intensity").alias("avg_actual")))


def intensity_grouping_sets(rows: DataFrame) -> DataFrame:
    """Counts and mean forecast by region and index, by region, by index and overall, in one pass."""
    gid = F.grouping_id("region_id", "intensity_index")
    g = F.col("gid")
    level = (F.when(g == 0, "region_index").when(g == 1, "region")
             .when(g == 2, "index").otherwise("all"))
    return (rows.cube("region_id", "intensity_index")
            .agg(gid.alias("gid"), F.count(F.lit(1)).alias("periods"),
                 F.avg("forecast_intensity").alias("avg_forecast"))
            .select(level.alias("level"), "region_id", "intensity_index", "periods", "avg_forecast"))


def intensity_percentiles(rows: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th forecast percentiles per region and month (linear interpolation)."""
    p = F.percentile(F.col("forecast_intensity").cast("double"), [0.1, 0.5, 0.9])
    return (rows.groupBy("region_id", month_start("period_date").alias("month"))
            .agg(p.alias("p"))
            .select("region_id", "month", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"),
                    F.col("p")[2].alias("p90")))


def forecast_bias_by_hour(rows: DataFrame) -> DataFrame:
    """National mean signed and unsigned forecast error by half-hour slot."""
    err = F.col("actual_intensity") - F.col("forecast_intensity")
    return (rows.where((F.col("region_id") == NATIONAL_REGION_ID)
                       & F.col("actual_intensity").isNotNull()
                       & F.col("forecast_intensity").isNotNull())
            .groupBy(slot_of_day("period_from").alias("slot"))
            .agg(F.count(F.lit(1)).alias("periods"), F.avg(err).alias("mean_error"),
                 F.avg(F.abs(err)).alias("mean_abs_error")))


def monthly_forecast_accuracy(fct_intensity: DataFrame) -> DataFrame:
    """Monthly band shares and bias over fact rows with an actual (repeats count), unrounded."""
    a, f = F.col("actual_intensity"), F.col("forecast_intensity")
    band = accuracy_band(a, f)
    n = F.count(F.lit(1))
    return (fct_intensity.where(a.isNotNull())
            .groupBy("region_id", month_start("period_date").alias("month"))
            .agg(n.alias("periods"), F.avg(a - f).alias("avg_error"),
                 (F.count_if(band == "accurate") * 100.0 / n).alias("pct_accurate"),
                 (F.count_if(band == "close") * 100.0 / n).alias("pct_close"),
                 (F.count_if(band == "off") * 100.0 / n).alias("pct_off")))


# -- fuel shares --------------------------------------------------------------------------------
def daily_renewable_share(gen_rows: DataFrame, renewable=RENEWABLE_FUELS) -> DataFrame:
    """Mean over periods of the summed renewable share, and of the total share, per region and day."""
    share = F.col("fuel_percentage").cast("double")
    per_period = (gen_rows.groupBy("region_id", "period_date", "period_from")
                  .agg(F.coalesce(F.sum(F.when(F.col("fuel_type").isin(*renewable), share)),
                                  F.lit(0.0)).alias("renewable"),
                       F.sum(share).alias("total")))
    return (per_period.groupBy("region_id", "period_date")
            .agg(F.count(F.lit(1)).alias("periods"),
                 F.avg("renewable").alias("avg_renewable_pct"),
                 F.avg("total").alias("avg_total_pct")))


def fuel_share_pivot(stg_generation: DataFrame, stg_regional: DataFrame,
                     fuels=STANDARD_FUELS) -> DataFrame:
    """One row per period and region with one share column per standard fuel.

    Several rows of one fuel resolve to the latest load, then the largest
    share.  A conditional max per fuel does the pivot in a single aggregate;
    a pair with no standard fuel still gets its row, all NULL.
    """
    cols = ["period_from", "region_id", "fuel_type", "fuel_percentage", "loaded_at"]
    national = stg_generation.withColumn("region_id", F.lit(NATIONAL_REGION_ID).cast("int"))
    rows = national.select(*cols).unionByName(stg_regional.select(*cols))
    pick = F.struct(F.col("loaded_at").isNotNull().alias("has_load"), "loaded_at",
                    F.col("fuel_percentage").isNotNull().alias("has_share"),
                    F.col("fuel_percentage").cast("double").alias("share"))
    aggs = [F.max(F.when(F.col("fuel_type") == f, pick))["share"].alias(f) for f in fuels]
    return rows.groupBy("period_from", "region_id").agg(*aggs)


def mix_sum_deviation(gen_rows: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Periods whose shares do not sum to 100 within the tolerance."""
    return (gen_rows.groupBy("period_from", "region_id")
            .agg(F.sum(F.col("fuel_percentage").cast("double")).alias("share_sum"),
                 F.count(F.lit(1)).alias("fuel_rows"))
            .where(F.abs(F.col("share_sum") - 100) > tolerance))


def daily_top_fuel(mart_generation: DataFrame) -> DataFrame:
    """The fuel with the largest mean daily share per region and day, ties to the smallest name."""
    avg = F.col("avg_percentage")
    best = F.min(F.when(avg.isNotNull(), F.struct((-avg).alias("neg"), F.col("fuel_type"))))
    return (mart_generation.groupBy("period_date", "region_id").agg(best.alias("b"))
            .where(F.col("b").isNotNull())
            .select("period_date", "region_id", F.col("b.fuel_type").alias("top_fuel"),
                    (-F.col("b.neg")).alias("top_avg_percentage")))


# -- daily marts --------------------------------------------------------------------------------
def rolling_7day_intensity(mart_intensity: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of the daily mean forecast over [date - 6, date] per region; missing days skipped.

    Each daily row is copied forward to the next six days and grouped by
    (region, target day), so no task holds a region's whole history.
    """
    m = mart_intensity.select("region_id", "period_date", "avg_forecast_intensity")
    spread = m.select("region_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"),
                      "period_date", "avg_forecast_intensity")
    spread = spread.withColumn("target", F.date_add("period_date", F.col("k")))
    rolled = (spread.groupBy("region_id", "target")
              .agg(F.count(F.lit(1)).cast("int").alias("days_in_window"),
                   F.avg("avg_forecast_intensity").alias("rolling_avg_forecast")))
    present = m.select("region_id", F.col("period_date").alias("target")).distinct()
    return (rolled.join(present, ["region_id", "target"], "left_semi")
            .select("region_id", F.col("target").alias("period_date"), "days_in_window",
                    "rolling_avg_forecast"))


def region_daily_rank(mart_intensity: DataFrame) -> DataFrame:
    """Rank regions each day by mean forecast, cleanest first; ties share a rank.

    The window is one day's regions, so its size is the number of regions.
    """
    rows = mart_intensity.where((F.col("region_id") > 0)
                                & F.col("avg_forecast_intensity").isNotNull())
    w = Window.partitionBy("period_date").orderBy("avg_forecast_intensity")
    return rows.select("period_date", "region_id", "avg_forecast_intensity",
                       F.rank().over(w).cast("int").alias("rank_in_day"))


def regional_spread_daily(mart_intensity: DataFrame) -> DataFrame:
    """National mean against the cleanest and dirtiest region each day."""
    avg, rid = F.col("avg_forecast_intensity"), F.col("region_id")
    regional = (rid > 0) & avg.isNotNull()
    lo = F.min(F.when(regional, F.struct(avg.alias("v"), rid.alias("id"))))
    hi = F.min(F.when(regional, F.struct((-avg).alias("v"), rid.alias("id"))))
    out = (mart_intensity.groupBy("period_date")
           .agg(F.count_if(rid == 0).alias("n_nat"), F.count_if(rid > 0).alias("n_reg"),
                F.max(F.when(rid == 0, avg)).alias("national_avg"), lo.alias("lo"), hi.alias("hi")))
    return (out.where((F.col("n_nat") > 0) & (F.col("n_reg") > 0))
            .select("period_date", "national_avg", F.col("lo.v").alias("min_regional"),
                    (-F.col("hi.v")).alias("max_regional"), F.col("lo.id").alias("cleanest_region"),
                    F.col("hi.id").alias("dirtiest_region")))


# -- consecutive periods ----------------------------------------------------------------------
def greenest_window_per_day(rows: DataFrame, periods: int = 6, minutes: int = 30) -> DataFrame:
    """Per region and day, the run of `periods` consecutive half-hours with the lowest mean forecast.

    A window starts at a period of the day and may run into the next day; all
    its periods must have a forecast.  A period loaded twice with different
    forecasts contributes their mean.  Each day's partition holds its own
    periods plus the first periods of the next day, so a range window over
    one (region, day) finds every full window; the day's best is then taken
    in the same partitioning.
    """
    span = (periods - 1) * minutes
    per_period = (rows.where(F.col("forecast_intensity").isNotNull())
                  .groupBy("region_id", "period_from")
                  .agg(F.avg("forecast_intensity").alias("f")))
    day = F.to_date("period_from")
    early = F.hour("period_from") * 60 + F.minute("period_from") < span
    # Every period goes to its own day; the first ones of a day also go to the day before.
    copies = F.array(F.struct(day.alias("day"), F.lit(True).alias("own")),
                     F.when(early, F.struct(F.date_sub(day, 1).alias("day"), F.lit(False).alias("own"))))
    placed = (per_period.select("region_id", "period_from", "f", F.explode(copies).alias("c"))
              .where(F.col("c").isNotNull())
              .select("region_id", "period_from", "f", "c.day", "c.own"))
    w = (Window.partitionBy("region_id", "day").orderBy(epoch_minutes("period_from"))
         .rangeBetween(0, span))
    windows = (placed
               .withColumn("n", F.count("f").over(w)).withColumn("s", F.sum("f").over(w))
               .where(F.col("own") & (F.col("n") == periods))
               .select("region_id", "day", F.col("period_from").alias("start"),
                       (F.col("s") / periods).alias("window_avg")))
    best = F.min(F.struct("window_avg", "start"))
    return (windows.groupBy("region_id", F.col("day").alias("period_date")).agg(best.alias("b"))
            .select("region_id", "period_date", F.col("b.start").alias("window_start"),
                    F.col("b.window_avg").alias("window_avg")))


def index_transition_counts(rows: DataFrame, minutes: int = 30) -> DataFrame:
    """How often a region's index moves from one band to another between consecutive periods.

    A transition pairs a period with the period exactly 30 minutes later.  When
    a period holds several rows they count as one step: from the last row of
    the period to the first row of the next, rows of a period ordered by index
    with NULL first.  An equi-join on (region, period start + 30 minutes)
    replaces an ordered window over each region's series.
    """
    idx = F.col("intensity_index")
    key = F.struct(idx.isNotNull().alias("has"), idx.alias("v"))
    per = (rows.groupBy("region_id", "period_from")
           .agg(F.min(key)["v"].alias("first_index"), F.max(key)["v"].alias("last_index")))
    nxt = per.select("region_id", F.col("period_from").alias("next_from"),
                     F.col("first_index").alias("to_index"))
    cur = per.select("region_id", add_minutes("period_from", minutes).alias("next_from"),
                     F.col("last_index").alias("from_index"))
    return (cur.join(nxt, ["region_id", "next_from"])
            .groupBy("region_id", "from_index", "to_index")
            .agg(F.count(F.lit(1)).alias("transitions")))


# -- the same analyses in SQL, over the raw tables registered under their names -----------------
# Intensity rows with exact repeats collapsed, as a CTE list ending in `rows`.
INTENSITY_ROWS_CTES = "with " + ",".join([_facts._STG_NAT, _facts._STG_REG]) + """,
reg_one as (
  select period_from, period_to, period_date, region_id, forecast_intensity,
         cast(null as integer) as actual_intensity, intensity_index
  from (select *, row_number() over (partition by period_from, region_id
          order by fuel_type, period_to, dno_region, region_shortname, forecast_intensity,
                   intensity_index, fuel_percentage, period_date, loaded_at) as rn from stg_reg)
  where rn = 1
),
rows as (
  select distinct period_from, period_to, period_date, 0 as region_id, forecast_intensity,
         actual_intensity, intensity_index from stg_nat
  union all select * from reg_one
)"""

# Generation rows with exact repeats collapsed, as a CTE list ending in `gen`.
GENERATION_ROWS_CTES = "with " + ",".join([_facts._STG_GEN, _facts._STG_REG]) + """,
gen as (
  select distinct period_from, period_to, period_date, 0 as region_id, fuel_type, fuel_percentage from stg_gen
  union
  select period_from, period_to, period_date, region_id, fuel_type, fuel_percentage from stg_reg
)"""

HOURLY_INTENSITY_PROFILE_SQL = INTENSITY_ROWS_CTES + """
select region_id, (hour(period_from) * 2 + case when minute(period_from) >= 30 then 1 else 0 end)::int as slot,
       dayofweek(period_date) in (0, 6) as is_weekend, count(*) as periods,
       avg(forecast_intensity)::double as avg_forecast
from rows group by all
"""

MONTHLY_INTENSITY_SUMMARY_SQL = INTENSITY_ROWS_CTES + """
select region_id, date_trunc('month', period_date)::date as month, count(*) as periods,
       count(actual_intensity) as actual_periods, avg(forecast_intensity)::double as avg_forecast,
       avg(actual_intensity)::double as avg_actual
from rows group by all
"""

INTENSITY_GROUPING_SETS_SQL = INTENSITY_ROWS_CTES + """
select case grouping(region_id, intensity_index) when 0 then 'region_index' when 1 then 'region'
            when 2 then 'index' else 'all' end as level,
       region_id, intensity_index, count(*) as periods, avg(forecast_intensity)::double as avg_forecast
from rows group by grouping sets ((region_id, intensity_index), (region_id), (intensity_index), ())
"""

INTENSITY_PERCENTILES_SQL = INTENSITY_ROWS_CTES + """
select region_id, date_trunc('month', period_date)::date as month,
       quantile_cont(forecast_intensity::double, 0.1) as p10,
       quantile_cont(forecast_intensity::double, 0.5) as p50,
       quantile_cont(forecast_intensity::double, 0.9) as p90
from rows group by all
"""

FORECAST_BIAS_BY_HOUR_SQL = INTENSITY_ROWS_CTES + """
select (hour(period_from) * 2 + case when minute(period_from) >= 30 then 1 else 0 end)::int as slot,
       count(*) as periods, avg(actual_intensity - forecast_intensity)::double as mean_error,
       avg(abs(actual_intensity - forecast_intensity))::double as mean_abs_error
from rows where region_id = 0 and actual_intensity is not null and forecast_intensity is not null
group by all
"""

GREENEST_WINDOW_PER_DAY_SQL = INTENSITY_ROWS_CTES + """,
per as (
  select region_id, period_from, avg(forecast_intensity) as f from rows
  where forecast_intensity is not null group by all
), win as (
  select a.region_id, a.period_from as start, sum(b.f) / 6.0 as window_avg, count(*) as n
  from per a join per b on a.region_id = b.region_id
   and b.period_from >= a.period_from and b.period_from <= a.period_from + interval 150 minute
  group by all having count(*) = 6
)
select region_id, cast(start as date) as period_date, arg_min(start, (window_avg, start)) as window_start,
       min(window_avg) as window_avg
from win group by all
"""

INDEX_TRANSITION_COUNTS_SQL = INTENSITY_ROWS_CTES + """,
per as (
  select region_id, period_from,
         case when count(*) > count(intensity_index) then null else min(intensity_index) end as first_index,
         max(intensity_index) as last_index
  from rows group by all
)
select a.region_id, a.last_index as from_index, b.first_index as to_index, count(*) as transitions
from per a join per b on a.region_id = b.region_id and b.period_from = a.period_from + interval 30 minute
group by all
"""

LOW_CARBON_STREAKS_SQL = INTENSITY_ROWS_CTES + """,
low as (
  select distinct region_id, period_from from rows where intensity_index in ('very low', 'low')
), isl as (
  select region_id, period_from,
         period_from - to_minutes(30 * row_number() over (partition by region_id order by period_from)::bigint) as g
  from low
), streak as (
  select region_id, min(period_from) as streak_start, count(*) as len from isl group by region_id, g
)
select region_id, cast(streak_start as date) as period_date, max(len)::int as longest_periods,
       arg_min(streak_start, (-len, streak_start)) as streak_start
from streak group by all
"""

DAILY_RENEWABLE_SHARE_SQL = GENERATION_ROWS_CTES + """,
per as (
  select region_id, period_date, period_from,
         coalesce(sum(fuel_percentage::double) filter (where fuel_type in ('wind','solar','hydro','biomass')), 0) as ren,
         sum(fuel_percentage::double) as tot
  from gen group by all
)
select region_id, period_date, count(*) as periods, avg(ren) as avg_renewable_pct, avg(tot) as avg_total_pct
from per group by all
"""

MIX_SUM_DEVIATION_SQL = GENERATION_ROWS_CTES + """
select period_from, region_id, sum(fuel_percentage::double) as share_sum, count(*) as fuel_rows
from gen group by all having abs(sum(fuel_percentage::double) - 100) > 0.5
"""

FUEL_SHARE_PIVOT_SQL = "with " + ",".join([_facts._STG_GEN, _facts._STG_REG]) + """,
r as (
  select period_from, 0 as region_id, fuel_type, fuel_percentage, loaded_at from stg_gen
  union all select period_from, region_id, fuel_type, fuel_percentage, loaded_at from stg_reg
), best as (
  select period_from, region_id, fuel_type, fuel_percentage::double as share from (
    select *, row_number() over (partition by period_from, region_id, fuel_type
                                 order by loaded_at desc nulls last, fuel_percentage desc nulls last) as rn
    from r)
  where rn = 1
)
select period_from, region_id,
  max(share) filter (where fuel_type = 'biomass') as biomass, max(share) filter (where fuel_type = 'coal') as coal,
  max(share) filter (where fuel_type = 'imports') as imports, max(share) filter (where fuel_type = 'gas') as gas,
  max(share) filter (where fuel_type = 'nuclear') as nuclear, max(share) filter (where fuel_type = 'other') as other,
  max(share) filter (where fuel_type = 'hydro') as hydro, max(share) filter (where fuel_type = 'solar') as solar,
  max(share) filter (where fuel_type = 'wind') as wind
from best group by all
"""

_DAILY = f"with daily as ({_marts.MART_DAILY_INTENSITY_SQL})"

MONTHLY_FORECAST_ACCURACY_SQL = _facts.FCT_INTENSITY_CTES + """
select region_id, date_trunc('month', period_date)::date as month, count(*) as periods,
       avg(actual_intensity - forecast_intensity)::double as avg_error,
       sum((coalesce(abs(actual_intensity - forecast_intensity), 31) <= 10)::int) * 100.0::double / count(*) as pct_accurate,
       sum((coalesce(abs(actual_intensity - forecast_intensity), 31) between 11 and 30)::int) * 100.0::double / count(*)
         as pct_close,
       sum((coalesce(abs(actual_intensity - forecast_intensity), 31) > 30)::int) * 100.0::double / count(*) as pct_off
from fct_int where actual_intensity is not null group by all
"""

DAILY_TOP_FUEL_SQL = f"""with mix as ({_marts.MART_DAILY_GENERATION_MIX_SQL})
select period_date, region_id, fuel_type as top_fuel, avg_percentage as top_avg_percentage
from mix where avg_percentage is not null
qualify row_number() over (partition by period_date, region_id order by avg_percentage desc, fuel_type) = 1
"""

ROLLING_7DAY_INTENSITY_SQL = _DAILY + """
select region_id, period_date, (count(*) over week)::int as days_in_window,
       avg(avg_forecast_intensity) over week as rolling_avg_forecast
from daily
window week as (partition by region_id order by period_date range between interval 6 days preceding and current row)
"""

REGION_DAILY_RANK_SQL = _DAILY + """
select period_date, region_id, avg_forecast_intensity,
       (select 1 + count(*) from daily o where o.region_id > 0 and o.period_date = d.period_date
          and o.avg_forecast_intensity < d.avg_forecast_intensity)::int as rank_in_day
from daily d where region_id > 0 and avg_forecast_intensity is not null
"""

REGIONAL_SPREAD_DAILY_SQL = _DAILY + """,
regions as (
  select period_date, min(avg_forecast_intensity) as lowest, max(avg_forecast_intensity) as highest
  from daily where region_id > 0 group by period_date
)
select n.period_date, n.avg_forecast_intensity as national_avg, lowest as min_regional, highest as max_regional,
       (select min(region_id) from daily d where d.region_id > 0 and d.period_date = n.period_date
          and d.avg_forecast_intensity = lowest) as cleanest_region,
       (select min(region_id) from daily d where d.region_id > 0 and d.period_date = n.period_date
          and d.avg_forecast_intensity = highest) as dirtiest_region
from daily n join regions using (period_date) where n.region_id = 0
"""
