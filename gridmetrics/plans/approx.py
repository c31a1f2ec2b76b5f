"""Approximate answers with stated error: quantile sketches, distinct-count sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.time import month_start
from gridmetrics.plans.facts import FCT_GENERATION_CTES

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_intensity_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """10th, 50th and 90th forecast percentiles per region and month, within 1/accuracy in rank."""
    p = F.percentile_approx(F.col("forecast_intensity").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy("region_id", month_start("period_date").alias("month")).agg(p.alias("p"))
            .select("region_id", "month", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"),
                    F.col("p")[2].alias("p90")))


def approx_distinct_periods(raw_regional: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct periods loaded per region and month of batch, from a HyperLogLog++ sketch."""
    return (raw_regional.groupBy("regionid", month_start("batch_date").alias("month"))
            .agg(F.approx_count_distinct("from_date", rsd).alias("distinct_periods")))


def approx_median_share(fct_generation: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Daily median share per region and fuel from a quantile sketch (an actual share of the group)."""
    share = F.col("fuel_percentage").cast("double")
    return (fct_generation.groupBy("period_date", "region_id", "fuel_type")
            .agg(F.percentile_approx(share, 0.5, accuracy).alias("median_share")))


def sampled_monthly_forecast(raw_regional: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Monthly mean regional forecast estimated from a Bernoulli sample of rows.

    Every row is kept independently with probability `fraction`; the sample
    is drawn inside each task, so nothing is gathered first.
    """
    sample = raw_regional.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (sample.groupBy("regionid", month_start("batch_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("sampled_rows"), F.avg("forecast").alias("est_avg_forecast")))


# The exact lower median, which the sketch returns for groups of fewer values than its accuracy.
LOWER_MEDIAN_SHARE_SQL = FCT_GENERATION_CTES + """
select period_date, region_id, fuel_type, quantile_disc(fuel_percentage::double, 0.5) as median_share
from fct_gen group by all
"""
