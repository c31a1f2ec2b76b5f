"""Sequential measures over half-hour series: low-carbon runs, gap filling and smoothing.

Two levels: windows partitioned by day do the work inside a day (at most a
day of rows each), and state that crosses midnight is carried by ordered
windows over one summary row per day of a series (or, for runs, over the
run boundaries only), far fewer rows than the half-hours themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.constants import LOW_CARBON_INDEX_VALUES, PERIODS_PER_DAY
from gridmetrics.functions.time import period_number


def _pn(c="period_from"):
    return period_number(c)


def low_carbon_streaks(rows: DataFrame, low_values=LOW_CARBON_INDEX_VALUES,
                       per_day: int = PERIODS_PER_DAY) -> DataFrame:
    """Longest run per region and day of consecutive periods indexed low or very low.

    A period counts when any of its rows has a low index.  A run belongs to
    the day of its first period.  Each low period marks itself and its two
    neighbours, so one grouped shuffle tells starts (no low predecessor) and
    ends (no low successor) apart.  Each start then takes the first end at or
    after it from a running minimum over the region's boundary rows only, two
    per run, never over the region's whole series.
    """
    n = _pn()
    low = rows.where(F.col("intensity_index").isin(*low_values)).select("region_id", n.alias("n"))
    marks = low.select("region_id", F.explode(F.array(
        F.struct(F.col("n").alias("n"), F.lit(1).alias("self"), F.lit(0).alias("p"), F.lit(0).alias("q")),
        F.struct((F.col("n") + 1).alias("n"), F.lit(0).alias("self"), F.lit(1).alias("p"), F.lit(0).alias("q")),
        F.struct((F.col("n") - 1).alias("n"), F.lit(0).alias("self"), F.lit(0).alias("p"), F.lit(1).alias("q")),
    )).alias("m")).select("region_id", "m.*")
    flags = (marks.groupBy("region_id", "n")
             .agg(F.max("self").alias("self"), F.max("p").alias("has_prev"), F.max("q").alias("has_next"))
             .where(F.col("self") == 1))
    bounds = (flags.where((F.col("has_prev") == 0) | (F.col("has_next") == 0))
              .select("region_id", "n", F.explode(F.array(
                  F.when(F.col("has_prev") == 0, F.lit(0)),
                  F.when(F.col("has_next") == 0, F.lit(1)))).alias("kind"))
              .where(F.col("kind").isNotNull()))
    # Latest-first running minimum of end positions: the first end at or after each start.
    w = (Window.partitionBy("region_id").orderBy(F.desc("n"), F.desc("kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (bounds.withColumn("end_n", F.min(F.when(F.col("kind") == 1, F.col("n"))).over(w))
            .where(F.col("kind") == 0)
            .select("region_id", "n", (F.col("end_n") - F.col("n") + 1).alias("len")))
    best = F.min(F.struct((-F.col("len")).alias("neg"), F.col("n")))
    out = (runs.groupBy("region_id", F.floor(F.col("n") / per_day).alias("day"))
           .agg(best.alias("b")))
    start_ts = F.timestamp_add("MINUTE", F.col("b.n") * 30,
                               F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return out.select("region_id", F.to_date(start_ts).alias("period_date"),
                      (-F.col("b.neg")).cast("int").alias("longest_periods"),
                      start_ts.alias("streak_start"))


def national_periods(stg_national: DataFrame) -> DataFrame:
    """One national row per period: the latest load, then the larger actual."""
    pick = F.max(F.struct(F.col("loaded_at").isNotNull(), "loaded_at",
                          F.col("actual_intensity").isNotNull(), "actual_intensity",
                          F.col("forecast_intensity").isNotNull(), "forecast_intensity",
                          "period_date"))
    return (stg_national.groupBy("period_from").agg(pick.alias("p"))
            .select("period_from", F.col("p.period_date").alias("period_date"),
                    F.col("p.forecast_intensity").alias("forecast"),
                    F.col("p.actual_intensity").alias("actual")))


def _day_of(c="period_from"):
    return F.floor(_pn(c) / PERIODS_PER_DAY).cast("long")


def actual_gap_interpolation(periods: DataFrame) -> DataFrame:
    """Fill missing national actuals linearly in time between the nearest known actuals.

    Rounded half away from zero; NULL before the first and after the last
    known actual.  The nearest known readings come from windows within the
    day, or from prefix and suffix scans of per-day first and last readings.
    """
    p = periods.select("period_from", "actual", _pn().alias("n"), _day_of().alias("day"))
    known = F.when(F.col("actual").isNotNull(), F.struct(F.col("n").alias("n"), F.col("actual").alias("v")))
    w_before = Window.partitionBy("day").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.partitionBy("day").orderBy("n").rowsBetween(1, Window.unboundedFollowing)
    p = (p.withColumn("prev_in_day", F.max(known).over(w_before))
          .withColumn("next_in_day", F.min(known).over(w_after)))
    days = p.groupBy("day").agg(F.max(known).alias("last"), F.min(known).alias("first"))
    w_prior = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("day", F.max("last").over(w_prior).alias("prev_day"),
                       F.min("first").over(w_after).alias("next_day"))
    p = p.join(days, "day", "left")
    prev = F.coalesce("prev_in_day", "prev_day")
    nxt = F.coalesce("next_in_day", "next_day")
    span = (nxt["n"] - prev["n"]).cast("decimal(20,0)")
    num = (prev["v"].cast("decimal(20,0)") * (nxt["n"] - F.col("n")).cast("decimal(20,0)")
           + nxt["v"].cast("decimal(20,0)") * (F.col("n") - prev["n"]).cast("decimal(20,0)"))
    interp = F.round(F.try_divide(num, span), 0).cast("int")
    filled = F.col("actual").isNull() & prev.isNotNull() & nxt.isNotNull()
    return p.select("period_from", "actual",
                    F.when(F.col("actual").isNotNull(), F.col("actual"))
                    .when(filled, interp).alias("actual_filled"),
                    filled.alias("filled"))


#: Days whose summaries are chained in one task.
BLOCK_DAYS = 64


def ewma_intensity(periods: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially smoothed national forecast, row by row in time; a NULL forecast carries the state.

    Within a day, smoothing is affine in the state entering the day:
    s = a x s_in + b, with a = (1 - alpha)^k after k forecasts and b the
    smoothed value from a zero start; windows partitioned by day compute
    both.  Days are chained within blocks of BLOCK_DAYS days, and blocks through one
    row each, so every earlier forecast counts however small `alpha` is.  The very
    first forecast starts the series at its own value.
    """
    beta = 1.0 - alpha
    p = periods.select("period_from", "forecast", _pn().alias("n"), _day_of().alias("day"))
    w = Window.partitionBy("day").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has = F.col("forecast").isNotNull()
    p = p.withColumn("k", F.count_if(has).over(w))
    # b_t = beta^k_t x sum_{j<=t} alpha x beta^(-k_j) x f_j; k is at most a day of periods.
    p = p.withColumn("b", F.pow(F.lit(beta), F.col("k"))
                     * F.sum(F.when(has, alpha * F.pow(F.lit(beta), -F.col("k")) * F.col("forecast"))
                             .otherwise(0.0)).over(w))
    p = p.withColumn("a", F.pow(F.lit(beta), F.col("k")))
    days = p.groupBy("day").agg(F.max("k").alias("m"), F.max_by("b", "n").alias("B"),
                                F.min_by(F.when(has, F.col("forecast")), F.when(has, F.col("n")))
                                .alias("first_f"))
    # `into` is the state that enters a day or block from a zero start, `before` the forecasts counted until then.
    fold = lambda states: F.aggregate(states, F.lit(0.0), lambda acc, x: acc * F.pow(F.lit(beta), x["m"]) + x["B"])
    days = days.withColumn("block", F.floor(F.col("day") / BLOCK_DAYS))
    blocks = days.groupBy("block").agg(F.sum("m").alias("m"), fold(F.transform(
        F.array_sort(F.collect_list(F.struct("day", "m", "B"))), lambda x: F.struct(x["m"].alias("m"), x["B"].alias("B")))).alias("B"))

    def entering(w: Window) -> tuple[Column, Column]:
        w = w.rowsBetween(Window.unboundedPreceding, -1)
        return fold(F.collect_list(F.struct("m", "B")).over(w)), F.coalesce(F.sum("m").over(w), F.lit(0))

    into, before = entering(Window.orderBy("block"))
    blocks = blocks.select("block", into.alias("block_into"), before.alias("block_before"))
    into, before = entering(Window.partitionBy("block").orderBy("day"))
    days = days.withColumn("into", into).withColumn("before", before).join(blocks, "block").withColumn(
        "carry", F.col("into") + F.col("block_into") * F.pow(F.lit(beta), F.col("before"))).withColumn(
        "k_before", F.col("before") + F.col("block_before"))
    first = (days.where(F.col("first_f").isNotNull())
             .agg(F.min_by("first_f", "day").alias("f0"), F.min("day").alias("d0")).first())
    if first is None:
        return p.select("period_from", "forecast", F.lit(None).cast("double").alias("smoothed"))
    f0, d0 = float(first["f0"]), int(first["d0"])
    # The series starts at f0 on day d0; that start decays like any earlier state.
    p = p.join(days.select("day", "k_before", "carry"), "day", "left")
    k0 = days.where(F.col("day") == d0).select("k_before").first()["k_before"]
    s_in = (F.when(F.col("day") <= d0, F.lit(f0))
            .otherwise(F.col("carry") + F.lit(f0) * F.pow(F.lit(beta), F.col("k_before") - F.lit(int(k0)))))
    smoothed = F.col("a") * s_in + F.col("b")
    started = (F.col("day") > d0) | ((F.col("day") == d0) & (F.col("k") > 0))
    return p.select("period_from", "forecast", F.when(started, smoothed).alias("smoothed"))


# Gap filling in SQL over the raw national table, as a test of the distributed version.
ACTUAL_GAP_INTERPOLATION_SQL = """
with r as (
  select strptime(from_date, '%Y-%m-%dT%H:%MZ') as period_from, actual,
         row_number() over (partition by from_date order by loaded_at desc nulls last,
                            actual desc nulls last) as rn
  from raw_national_intensity
), p as (select period_from, actual from r where rn = 1
), k as (
  select *, (epoch(period_from) // 60)::bigint as m,
         max(case when actual is not null then (epoch(period_from) // 60)::bigint end)
           over (order by period_from rows between unbounded preceding and 1 preceding) as pm,
         min(case when actual is not null then (epoch(period_from) // 60)::bigint end)
           over (order by period_from rows between 1 following and unbounded following) as nm
  from p
), v as (
  select k.*, a.actual as pv, b.actual as nv from k
  left join p a on (epoch(a.period_from) // 60)::bigint = k.pm
  left join p b on (epoch(b.period_from) // 60)::bigint = k.nm
)
select period_from, actual,
       case when actual is not null then actual
            when pm is not null and nm is not null then
              (sign(pv * (nm - m) + nv * (m - pm)) *
               ((2 * abs(pv * (nm - m) + nv * (m - pm)) + (nm - pm)) // (2 * (nm - pm))))::int
       end as actual_filled,
       actual is null and pm is not null and nm is not null as filled
from v
"""
