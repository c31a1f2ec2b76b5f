"""Lake job: publish staged national intensity to the lake and build a national daily mart there.

The curated mart is written partitioned by day and replaced as a whole on
every run.  The row count is gathered with an observation during the write,
so the output is not computed twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridmetrics.constants import NATIONAL_INTENSITY, NATIONAL_REGION_ID, PERIODS_PER_DAY
from gridmetrics.functions.keys import surrogate_key_sha256
from gridmetrics.functions.numeric import rounded_ratio
from gridmetrics.functions.time import day_text
from gridmetrics.schemas import STAGED_NATIONAL_INTENSITY

LAKE_DAILY_COLUMNS = ["period_date", "region_id", "periods_count", "avg_forecast_intensity",
                      "avg_actual_intensity", "min_actual_intensity", "max_actual_intensity",
                      "actual_completeness_pct", "sk_daily_intensity"]


class NothingToPublish(RuntimeError):
    """Raised when there are no staged files to copy to the lake."""


def rename_staged_columns(staged: DataFrame) -> DataFrame:
    """Give the staged dotted and reserved column names plain names."""
    names = {"from": "period_from", "to": "period_to", "intensity.forecast": "forecast_intensity",
             "intensity.actual": "actual_intensity", "intensity.index": "intensity_index"}
    return staged.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in staged.columns])


def national_daily(staged: DataFrame, periods_per_day: int = PERIODS_PER_DAY) -> DataFrame:
    """National daily intensity from staged rows: every row counts, repeats included."""
    rows = rename_staged_columns(staged)
    return (rows.groupBy(F.to_date(day_text("period_from")).alias("period_date"))
            .agg(F.count(F.lit(1)).alias("periods_count"),
                 F.avg("forecast_intensity").alias("avg_forecast_intensity"),
                 F.avg("actual_intensity").alias("avg_actual_intensity"),
                 F.min("actual_intensity").alias("min_actual_intensity"),
                 F.max("actual_intensity").alias("max_actual_intensity"),
                 rounded_ratio(F.count("actual_intensity"), F.lit(periods_per_day), 100, 1)
                 .cast("double").alias("actual_completeness_pct"))
            .withColumn("region_id", F.lit(NATIONAL_REGION_ID).cast("int"))
            .withColumn("sk_daily_intensity", surrogate_key_sha256("period_date", "region_id"))
            .select(*LAKE_DAILY_COLUMNS))


def publish_staged(spark: SparkSession, staged: DataFrame, lake_root: str,
                   dataset: str = NATIONAL_INTENSITY) -> str:
    """Replace the dataset's copy in the lake's raw area with the staged rows.

    Without staged rows it fails and leaves the earlier copy as it is.
    """
    target = f"{lake_root.rstrip('/')}/raw/{dataset}"
    if staged.isEmpty():
        raise NothingToPublish(f"no staged {dataset} rows to publish")
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
           .partitionBy("batch_date").parquet(target))
    return target


def lake_daily_intensity(spark: SparkSession, staged: DataFrame, lake_root: str) -> tuple[DataFrame, int]:
    """Publish, then write the curated national daily mart partitioned by day; returns (mart, rows)."""
    raw_path = publish_staged(spark, staged, lake_root)
    lake_rows = spark.read.schema(staged.schema).parquet(raw_path)
    daily = national_daily(lake_rows.select(*[f"`{c}`" for c in STAGED_NATIONAL_INTENSITY.fieldNames()]))
    out = f"{lake_root.rstrip('/')}/curated/mart_daily_intensity"
    obs = Observation("curated")
    (daily.observe(obs, F.count(F.lit(1)).alias("rows"))
          .write.mode("overwrite").option("partitionOverwriteMode", "static")
          .partitionBy("period_date").parquet(out))
    written = int(obs.get.get("rows", 0))
    back = spark.read.schema(daily.schema).parquet(out).select(*LAKE_DAILY_COLUMNS)
    return back, written


def reconcile_marts(lake: DataFrame, mart: DataFrame, start: date, end: date,
                    tolerance: float = 0.01) -> DataFrame:
    """Compare the lake daily mart with the warehouse mart for region 0 over [start, end].

    A full outer join on the day; a metric agrees when both are NULL or they
    differ by at most the tolerance.
    """
    cols = ["periods_count", "avg_forecast_intensity", "avg_actual_intensity",
            "actual_completeness_pct"]
    window = F.col("period_date").between(F.lit(start), F.lit(end))
    l = lake.where(window & (F.col("region_id") == 0)).select(
        "period_date", F.lit(True).alias("in_lake"), *[F.col(c).alias(f"l_{c}") for c in cols])
    m = mart.where(window & (F.col("region_id") == 0)).select(
        "period_date", F.lit(True).alias("in_mart"), *[F.col(c).alias(f"m_{c}") for c in cols])
    j = l.join(m, "period_date", "full")

    def ok(c):
        a, b = F.col(f"l_{c}").cast("double"), F.col(f"m_{c}").cast("double")
        return F.coalesce((a.isNull() & b.isNull()) | (F.abs(a - b) <= tolerance), F.lit(False))

    flags = {"count_ok": ok("periods_count"), "forecast_ok": ok("avg_forecast_intensity"),
             "actual_ok": ok("avg_actual_intensity"), "completeness_ok": ok("actual_completeness_pct")}
    in_lake = F.coalesce(F.col("in_lake"), F.lit(False))
    in_mart = F.coalesce(F.col("in_mart"), F.lit(False))
    out = j.select("period_date", in_lake.alias("in_lake"), in_mart.alias("in_mart"),
                   *[v.alias(k) for k, v in flags.items()])
    all_ok = F.col("in_lake") & F.col("in_mart")
    for k in flags:
        all_ok = all_ok & F.col(k)
    return out.withColumn("all_ok", all_ok)


LAKE_DAILY_INTENSITY_SQL = """
select cast(substr(from_date, 1, 10) as date) as period_date, 0 as region_id, count(*) as periods_count,
       avg(forecast)::double as avg_forecast_intensity, avg(actual)::double as avg_actual_intensity,
       min(actual) as min_actual_intensity, max(actual) as max_actual_intensity,
       (2 * count(actual) * 1000 + 48) // (2 * 48) / 10.0 as actual_completeness_pct,
       sha256(strftime(cast(substr(from_date, 1, 10) as date), '%Y-%m-%d') || '||0') as sk_daily_intensity
from raw_national_intensity group by 1
"""
