"""Reports on the loaded history: coverage, gaps, repeats, rows outside their batch day, freshness."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.constants import (NATIONAL_GENERATION, NATIONAL_INTENSITY, NATIONAL_REGION_ID,
                                   PERIODS_PER_DAY, REGIONAL)
from gridmetrics.functions.time import day_text, try_parse_period


def _tagged(raw: dict[str, DataFrame], cols: list[str]) -> DataFrame:
    """The three raw tables stacked with a table_name column; regionid is NULL nationally."""
    out = None
    for name in ("raw_national_intensity", "raw_generation", "raw_regional"):
        df = raw[name]
        rid = F.col("regionid") if "regionid" in df.columns else F.lit(None).cast("int")
        part = df.select(F.lit(name).alias("table_name"), rid.alias("regionid"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def coverage_calendar(raw: dict[str, DataFrame], per_day: int = PERIODS_PER_DAY) -> DataFrame:
    """Per table and batch day: rows, distinct periods, distinct regions, and whether it is complete."""
    rows = _tagged(raw, ["batch_date", "from_date"])
    regions = F.when(F.col("table_name") == "raw_regional", F.col("n_regions")).otherwise(F.lit(1))
    return (rows.groupBy("table_name", "batch_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("from_date").alias("distinct_periods"),
                 F.countDistinct("regionid").alias("n_regions"))
            .select("table_name", "batch_date", "rows", "distinct_periods",
                    regions.cast("long").alias("regions"),
                    (F.col("distinct_periods") >= per_day).alias("complete")))


def out_of_day_records(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows whose period starts on a different day than the batch they were loaded with."""
    rows = _tagged(raw, ["batch_date", "from_date"])
    return (rows.where(day_text("from_date") != F.date_format("batch_date", "yyyy-MM-dd"))
            .groupBy("table_name", "batch_date", "from_date")
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_periods_report(raw_national: DataFrame) -> DataFrame:
    """National periods loaded more than once, with batch count and whether the copies disagree."""
    values = F.to_json(F.struct("forecast", "actual", "intensity_index"))
    return (raw_national.groupBy("from_date")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("batch_date").alias("batches"),
                 (F.min(values) != F.max(values)).alias("conflicting"))
            .where(F.col("copies") > 1))


def missing_periods_report(raw: dict[str, DataFrame], per_day: int = PERIODS_PER_DAY) -> DataFrame:
    """Every expected half-hour a dataset lacks, per region, over the days its table covers.

    The expected grid (regions x days x periods) is generated per region by
    exploding day and slot sequences, then anti-joined with the periods present.
    """
    specs = [(NATIONAL_INTENSITY, raw["raw_national_intensity"], None),
             (NATIONAL_GENERATION, raw["raw_generation"], None),
             (REGIONAL, raw["raw_regional"], "regionid")]
    out = None
    for dataset, df, rcol in specs:
        span = df.agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi")).first()
        if span is None or span["lo"] is None:
            continue
        rid = F.col(rcol) if rcol else F.lit(NATIONAL_REGION_ID)
        present = df.select(rid.cast("int").alias("region_id"), "from_date").distinct()
        regions = present.select("region_id").distinct()
        grid = (regions
                .select("region_id", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("d"))
                .select("region_id", "d", F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("k")))
        grid = grid.select(
            "region_id",
            F.timestamp_add("MINUTE", F.col("k") * (24 * 60 // per_day),
                            F.col("d").cast("timestamp_ntz")).alias("period_from"))
        grid = grid.withColumn("from_date", F.date_format("period_from", "yyyy-MM-dd'T'HH:mm'Z'"))
        missing = (grid.join(present, ["region_id", "from_date"], "left_anti")
                   .select(F.lit(dataset).alias("dataset"), "region_id", "period_from"))
        out = missing if out is None else out.unionByName(missing)
    return out


def freshness_gate(raw_national: DataFrame, run_date: date) -> DataFrame:
    """One row: whether some national row starts on or after the day before the run date."""
    target = run_date - timedelta(days=1)
    start = try_parse_period("from_date")
    bound = F.lit(target).cast("timestamp_ntz")
    return (raw_national.agg(F.count_if(start >= bound).alias("fresh_rows"))
            .select(F.lit(target).alias("target_date"), "fresh_rows",
                    (F.col("fresh_rows") > 0).alias("passed")))


COVERAGE_CALENDAR_SQL = """
with t as (
  select 'raw_national_intensity' as table_name, batch_date, from_date, null::int as regionid from raw_national_intensity
  union all select 'raw_generation', batch_date, from_date, null::int from raw_generation
  union all select 'raw_regional', batch_date, from_date, regionid from raw_regional
)
select table_name, batch_date, count(*) as rows, count(distinct from_date) as distinct_periods,
       case when table_name = 'raw_regional' then count(distinct regionid) else 1 end::bigint as regions,
       count(distinct from_date) >= 48 as complete
from t group by table_name, batch_date
"""

OUT_OF_DAY_RECORDS_SQL = """
with t as (
  select 'raw_national_intensity' as table_name, batch_date, from_date from raw_national_intensity
  union all select 'raw_generation', batch_date, from_date from raw_generation
  union all select 'raw_regional', batch_date, from_date from raw_regional
)
select table_name, batch_date, from_date, count(*) as rows from t
where substr(from_date, 1, 10) <> strftime(batch_date, '%Y-%m-%d')
group by all
"""

DUPLICATE_PERIODS_REPORT_SQL = """
select from_date, count(*) as copies, count(distinct batch_date) as batches,
       count(distinct (forecast, actual, intensity_index)) > 1 as conflicting
from raw_national_intensity group by from_date having count(*) > 1
"""

MISSING_PERIODS_REPORT_SQL = """
with spans as (
  select 'national_intensity' as dataset, 0 as region_id, min(batch_date) lo, max(batch_date) hi from raw_national_intensity
  union all select 'national_generation_mix', 0, min(batch_date), max(batch_date) from raw_generation
  union all select 'regional_intensity_generation_mix', r.regionid, s.lo, s.hi
    from (select distinct regionid from raw_regional) r,
         (select min(batch_date) lo, max(batch_date) hi from raw_regional) s
), grid as (
  select dataset, region_id, unnest(generate_series(lo::timestamp, hi::timestamp + interval 1430 minute, interval 30 minute)) as period_from
  from spans
), present as (
  select 'national_intensity' as dataset, 0 as region_id, from_date from raw_national_intensity
  union select 'national_generation_mix', 0, from_date from raw_generation
  union select 'regional_intensity_generation_mix', regionid, from_date from raw_regional
)
select g.dataset, g.region_id, g.period_from from grid g
where not exists (select 1 from present p where p.dataset = g.dataset and p.region_id = g.region_id
                  and p.from_date = strftime(g.period_from, '%Y-%m-%dT%H:%MZ'))
"""
