"""Daily marts over the half-hourly facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.constants import PERIODS_PER_DAY
from gridmetrics.functions.accuracy import accuracy_band, forecast_error, pct_error
from gridmetrics.functions.fuel import fuel_category
from gridmetrics.functions.keys import surrogate_key_md5
from gridmetrics.functions.numeric import rounded_mean, rounded_ratio
from gridmetrics.plans.facts import FCT_GENERATION_CTES, FCT_INTENSITY_CTES


def mart_daily_intensity(fct_intensity: DataFrame, periods_per_day: int = PERIODS_PER_DAY) -> DataFrame:
    """Daily intensity per region: counts, means, actual range, completeness and dominant index.

    Completeness is non-null actuals against a fixed number of periods, so
    repeated rows can push it past 100.  The dominant index is the most
    frequent one, ties to the smallest text.  One hash aggregate with a
    map-side partial step; the dimension keys are functions of the group.
    """
    return (fct_intensity.groupBy("period_date", "region_id")
            .agg(F.first("date_key", ignorenulls=True).alias("date_key"),
                 F.first("region_key", ignorenulls=True).alias("region_key"),
                 F.count(F.lit(1)).alias("periods_count"),
                 F.avg("forecast_intensity").alias("avg_forecast_intensity"),
                 F.avg("actual_intensity").alias("avg_actual_intensity"),
                 F.min("actual_intensity").alias("min_actual_intensity"),
                 F.max("actual_intensity").alias("max_actual_intensity"),
                 rounded_ratio(F.count("actual_intensity"), F.lit(periods_per_day), 100, 1)
                 .cast("double").alias("actual_completeness_pct"),
                 F.mode("intensity_index", deterministic=True).alias("dominant_index"))
            .select(surrogate_key_md5("period_date", "region_id").alias("daily_intensity_key"),
                    "date_key", "region_key", "period_date", "region_id", "periods_count",
                    "avg_forecast_intensity", "avg_actual_intensity", "min_actual_intensity",
                    "max_actual_intensity", "actual_completeness_pct", "dominant_index"))


def mart_daily_generation_mix(fct_generation: DataFrame) -> DataFrame:
    """Daily mean, exact median, minimum and maximum fuel share per region and fuel.

    Shares are widened from 32 bits before aggregating.  The category is a
    function of the fuel name, the same one the fuel dimension applies, so no
    join back to the dimension is needed after the aggregate.
    """
    share = F.col("fuel_percentage").cast("double")
    return (fct_generation.groupBy("period_date", "region_id", "fuel_type")
            .agg(F.first("date_key", ignorenulls=True).alias("date_key"),
                 F.first("region_key", ignorenulls=True).alias("region_key"),
                 F.first("fuel_key", ignorenulls=True).alias("fuel_key"),
                 F.avg(share).alias("avg_percentage"),
                 F.median(share).alias("median_percentage"),
                 F.min(share).alias("min_percentage"),
                 F.max(share).alias("max_percentage"),
                 F.count(F.lit(1)).alias("periods_count"))
            .select(surrogate_key_md5("period_date", "region_id", "fuel_type")
                    .alias("daily_generation_key"),
                    "date_key", "region_key", "fuel_key", "period_date", "region_id", "fuel_type",
                    "avg_percentage", "median_percentage", "min_percentage", "max_percentage",
                    "periods_count", fuel_category("fuel_type").alias("fuel_category")))


def accuracy_rows(fct_intensity: DataFrame) -> DataFrame:
    """Fact rows with an actual, with signed error, rounded percentage error and accuracy band."""
    a, f = F.col("actual_intensity"), F.col("forecast_intensity")
    return (fct_intensity.where(a.isNotNull())
            .withColumn("absolute_error", forecast_error(a, f))
            .withColumn("pct_error", pct_error(a, f, 2))
            .withColumn("accuracy_band", accuracy_band(a, f)))


def mart_forecast_accuracy(fct_intensity: DataFrame) -> DataFrame:
    """Daily forecast bias, mean percentage error and band shares over periods with an actual.

    avg_error is the signed mean (a bias); both means and both shares are
    rounded half away from zero in exact decimal arithmetic.
    """
    rows = accuracy_rows(fct_intensity)
    band = F.col("accuracy_band")
    n = F.count(F.lit(1))
    return (rows.groupBy("period_date", "region_id")
            .agg(F.first("date_key", ignorenulls=True).alias("date_key"),
                 F.first("region_key", ignorenulls=True).alias("region_key"),
                 n.alias("periods_with_actual"),
                 rounded_mean(F.col("absolute_error").cast("decimal(20,0)"), 2)
                 .cast("double").alias("avg_error"),
                 rounded_mean(F.col("pct_error"), 2).cast("double").alias("avg_pct_error"),
                 rounded_ratio(F.count_if(band == "accurate"), n, 100, 1)
                 .cast("double").alias("pct_accurate"),
                 rounded_ratio(F.count_if(band == "off"), n, 100, 1)
                 .cast("double").alias("pct_off"))
            .select(surrogate_key_md5("period_date", "region_id").alias("forecast_accuracy_key"),
                    "date_key", "region_key", "period_date", "region_id", "periods_with_actual",
                    "avg_error", "avg_pct_error", "pct_accurate", "pct_off"))


# Half-away-from-zero rounding of n / d to p places in integer arithmetic, so the SQL
# below does not depend on how an engine rounds doubles:  sign(n) * ((2|n| 10^p + d) // 2d) / 10^p
def _ratio_sql(n: str, d: str, p: int) -> str:
    s = 10 ** p
    return (f"(sign({n}) * ((2 * abs({n}) * {s} + ({d})) // (2 * ({d}))) / {s}.0)")


MART_DAILY_INTENSITY_SQL = FCT_INTENSITY_CTES + f"""
select md5(strftime(period_date, '%Y-%m-%d') || '-' || region_id) as daily_intensity_key,
       any_value(date_key) as date_key, any_value(region_key) as region_key, period_date, region_id,
       count(*) as periods_count,
       avg(forecast_intensity)::double as avg_forecast_intensity,
       avg(actual_intensity)::double as avg_actual_intensity,
       min(actual_intensity) as min_actual_intensity, max(actual_intensity) as max_actual_intensity,
       {_ratio_sql('count(actual_intensity) * 100', '48', 1)} as actual_completeness_pct,
       mode() within group (order by intensity_index) as dominant_index
from fct_int group by period_date, region_id
"""

MART_DAILY_GENERATION_MIX_SQL = FCT_GENERATION_CTES + """
select md5(strftime(period_date, '%Y-%m-%d') || '-' || region_id || '-' || fuel_type) as daily_generation_key,
       any_value(date_key) as date_key, any_value(region_key) as region_key,
       any_value(fuel_key) as fuel_key, period_date, region_id, fuel_type,
       avg(fuel_percentage::double) as avg_percentage,
       quantile_cont(fuel_percentage::double, 0.5) as median_percentage,
       min(fuel_percentage::double) as min_percentage, max(fuel_percentage::double) as max_percentage,
       count(*) as periods_count,
       case when fuel_type in ('wind','solar','hydro','biomass') then 'renewable'
            when fuel_type in ('gas','coal') then 'fossil' else 'other' end as fuel_category
from fct_gen group by period_date, region_id, fuel_type
"""

_ROWS = """,
acc as (
  select *, actual_intensity - forecast_intensity as err,
         case when actual_intensity = 0 then null else
           sign(actual_intensity) * ((2 * abs(actual_intensity - forecast_intensity)::hugeint * 10000
             + abs(actual_intensity)) // (2 * abs(actual_intensity))) end as pct100,
         case when abs(actual_intensity - forecast_intensity) <= 10 then 'accurate'
              when abs(actual_intensity - forecast_intensity) <= 30 then 'close' else 'off' end as band
  from fct_int where actual_intensity is not null
)"""

MART_FORECAST_ACCURACY_SQL = FCT_INTENSITY_CTES + _ROWS + f"""
select md5(strftime(period_date, '%Y-%m-%d') || '-' || region_id) as forecast_accuracy_key,
       any_value(date_key) as date_key, any_value(region_key) as region_key, period_date, region_id,
       count(*) as periods_with_actual,
       {_ratio_sql('sum(err)', 'count(err)', 2)} as avg_error,
       {_ratio_sql('sum(pct100)', '(100 * count(pct100))', 2)} as avg_pct_error,
       {_ratio_sql("count(*) filter (where band = 'accurate') * 100", 'count(*)', 1)} as pct_accurate,
       {_ratio_sql("count(*) filter (where band = 'off') * 100", 'count(*)', 1)} as pct_off
from acc group by period_date, region_id
"""
