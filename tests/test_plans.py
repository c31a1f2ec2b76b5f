"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs per row."""

import os

from gridmetrics import jobs
from gridmetrics.plans import ingest
from gridmetrics.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_core_jobs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for fn in (jobs.hourly_intensity_profile, jobs.low_carbon_streaks, jobs.validate_regional,
               jobs.fuel_share_pivot, jobs.ewma_intensity):
        p = plan(fn(spark, folder))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_filters_and_columns_are_pushed_to_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    p = plan(jobs.low_carbon_streaks(spark, folder))
    assert "PushedFilters: [In(intensity_index" in p or "In(intensity_index" in p
    assert "dnoregion" in p  # the tie-break of the regional row needs it
    p = plan(jobs.forecast_bias_by_hour(spark, folder))
    assert "loaded_at" not in p.split("ReadSchema")[-1].split("\n")[0]


def test_dimensions_are_broadcast(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    p = plan(jobs.star_schema(spark, folder, persist=False).fct_half_hourly_intensity)
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_first_regional_row_is_limited_before_the_shuffle(spark, data_dir):
    from gridmetrics.plans import facts
    s = jobs.star_schema(spark, os.path.join(data_dir, "sf0.01"), persist=False)
    p = plan(facts.regional_intensity_rows(s.stg_regional))
    lines = [ln for ln in p.split("\n") if "WindowGroupLimit" in ln or "Exchange hashpartitioning" in ln]
    # Printed top-down: the map-side limit is the last of them, under the exchange.
    assert "WindowGroupLimit" in lines[-2] and any("Exchange" in ln for ln in lines)


def test_feed_bodies_are_read_and_shuffled_once(spark, data_dir):
    p = plan(ingest.ingest_feed_days(read_table(spark, os.path.join(data_dir, "sf0.01"), "feed_responses")))
    assert p.count("Exchange hashpartitioning") == p.count("FileScan parquet") == 1


def test_first_rows_are_sorted_in_partitions_of_bounded_size(spark):
    from gridmetrics.operators.dedup import first_row_per_key
    out = first_row_per_key(spark.range(4).selectExpr("id % 2 AS k", "id AS v"), ["k"], ["v"])
    assert sorted(map(tuple, out.collect())) == [(0, 0), (1, 1)]
    plan = out._jdf.queryExecution().sparkPlan().toString()
    # Below the limit that each task applies to its own rows, these have been rebalanced.
    assert "REBALANCE_PARTITIONS_BY_COL" in plan[plan.rindex("WindowGroupLimit"):]


def test_facts_are_moved_and_sorted_before_their_keys_are_added(spark, data_dir):
    from gridmetrics.plans import facts
    s = jobs.star_schema(spark, os.path.join(data_dir, "sf0.01"), persist=False)
    df = facts.fct_half_hourly_generation(s.stg_generation, s.stg_regional, s.dim_date, s.dim_region, s.dim_fuel,
                                          s.date_rows, s._rows("dim_region"), s._rows("dim_fuel"), by_day=True)
    p = plan(df)
    # Printed top-down: the fact's shuffle and sort stand below the joins with its dimensions.
    assert p.index("BroadcastHashJoin") < p.index("Sort [period_date") < p.index("Exchange hashpartitioning(period_date")
    assert p.index("AS generation_key") < p.index("Exchange hashpartitioning(period_date")


def test_first_rows_are_rebalanced_without_collecting_them_in_memory(spark):
    """More partitions than these, and each task that reads a file would hold its rows."""
    from gridmetrics.operators.dedup import first_row_per_key
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "400")
    try:
        out = first_row_per_key(spark.range(4).selectExpr("id % 2 AS k", "id AS v"), ["k"], ["v"])
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, usual)
    exchange = next(line for line in plan.splitlines() if "REBALANCE_PARTITIONS_BY_COL" in line)
    assert ", 200)" in exchange
