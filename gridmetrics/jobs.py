"""Runnable jobs: each takes a session and a folder of tables and returns the result DataFrame.

The folder holds one Parquet table per name (raw_national_intensity,
raw_generation, raw_regional, feed_responses).  Jobs that write tables put
them in a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.operators.checks import raise_on_failures
from gridmetrics.plans import (analytics, approx, dimensions, field_profile, flatten, ingest, learning, pipeline,
                               profiles, reports, revisions, series, validation)
from gridmetrics.plans.gated_build import gated_build
from gridmetrics.plans.joint_load import JointRawTables
from gridmetrics.plans.models import StarSchema
from gridmetrics.plans.refresh import DailyModels, with_refreshed
from gridmetrics.session import run_dir
from gridmetrics.sources.tables import read_raw_tables, read_table
from gridmetrics.sources.versions import VersionedTables
from gridmetrics.sources.warehouse import Warehouse


def star_schema(spark: SparkSession, source_dir: str, persist: bool | set[str] = True, **kw) -> StarSchema:
    """Models over the raw tables in `source_dir`.

    persist=True writes every model to a new warehouse folder, a set writes
    only the named models, and False keeps all of them lazy.
    """
    wh = Warehouse(spark, run_dir(spark, "warehouse")) if persist else None
    keep = persist if isinstance(persist, set) else None
    return StarSchema(spark, read_raw_tables(spark, source_dir), wh, persist=keep, **kw)


# -- staging views ----------------------------------------------------------------------------
def stg_national_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of loaded national intensity."""
    return star_schema(spark, source_dir, persist=False).stg_national_intensity


def stg_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of loaded national fuel shares."""
    return star_schema(spark, source_dir, persist=False).stg_generation


def stg_regional(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of loaded regional rows."""
    return star_schema(spark, source_dir, persist=False).stg_regional


# -- dimensions, facts and marts ----------------------------------------------------------------
# Each job writes its own model as a table replacing the previous one and runs that model's
# declared checks after the build; the models it reads from stay lazy, so Catalyst prunes them.
def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension over the default spine, widened to every loaded period."""
    start, end = pipeline.widened_spine(read_raw_tables(spark, source_dir))
    return star_schema(spark, source_dir, persist={"dim_date"}, spine_start=start, spine_end=end).dim_date


def dim_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fuel dimension, written and checked."""
    return star_schema(spark, source_dir, persist={"dim_fuel"}).dim_fuel


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region dimension, written and checked."""
    return star_schema(spark, source_dir, persist={"dim_region"}).dim_region


def fct_half_hourly_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Half-hourly intensity fact, written and checked with its dimensions."""
    return star_schema(spark, source_dir, persist={"fct_half_hourly_intensity"}).fct_half_hourly_intensity


def fct_half_hourly_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Half-hourly fuel-share fact, written and checked with its dimensions."""
    return star_schema(spark, source_dir, persist={"fct_half_hourly_generation"}).fct_half_hourly_generation


def mart_daily_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily intensity mart, built with its upstream models and checked."""
    return star_schema(spark, source_dir, persist={"mart_daily_intensity"}).mart_daily_intensity


def mart_daily_generation_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily generation-mix mart, built with its upstream models and checked."""
    return star_schema(spark, source_dir, persist={"mart_daily_generation_mix"}).mart_daily_generation_mix


def mart_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily forecast-accuracy mart, built with its upstream models and checked."""
    return star_schema(spark, source_dir, persist={"mart_forecast_accuracy"}).mart_forecast_accuracy


# -- analyses over the facts -------------------------------------------------------------------
def _intensity_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_schema(spark, source_dir, persist=False)
    return analytics.distinct_intensity_rows(s.stg_national_intensity, s.stg_regional)


def _generation_rows(spark: SparkSession, source_dir: str, cluster_by: list[str]) -> DataFrame:
    s = star_schema(spark, source_dir, persist=False)
    return analytics.distinct_generation_rows(s.stg_generation, s.stg_regional, cluster_by)


def hourly_intensity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean forecast per region, half-hour slot and weekday-or-weekend."""
    return analytics.hourly_intensity_profile(_intensity_rows(spark, source_dir))


def monthly_intensity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly intensity per region."""
    return analytics.monthly_intensity_summary(_intensity_rows(spark, source_dir))


def intensity_grouping_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and mean forecast by region, index, both and overall."""
    return analytics.intensity_grouping_sets(_intensity_rows(spark, source_dir))


def intensity_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact forecast percentiles per region and month."""
    return analytics.intensity_percentiles(_intensity_rows(spark, source_dir))


def forecast_bias_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """National forecast error by half-hour slot."""
    return analytics.forecast_bias_by_hour(_intensity_rows(spark, source_dir))


def greenest_window_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest-mean three-hour window per region and day."""
    return analytics.greenest_window_per_day(_intensity_rows(spark, source_dir))


def index_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index band changes between consecutive periods per region."""
    return analytics.index_transition_counts(_intensity_rows(spark, source_dir))


def low_carbon_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest low-carbon run per region and day."""
    return series.low_carbon_streaks(_intensity_rows(spark, source_dir))


def monthly_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly forecast-accuracy roll-up over fact rows with an actual."""
    s = star_schema(spark, source_dir, persist=False)
    return analytics.monthly_forecast_accuracy(s.fct_half_hourly_intensity)


def daily_renewable_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily renewable share per region."""
    return analytics.daily_renewable_share(_generation_rows(spark, source_dir, ["region_id", "period_date"]))


def mix_sum_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods whose fuel shares do not sum to about 100."""
    return analytics.mix_sum_deviation(_generation_rows(spark, source_dir, ["region_id", "period_from"]))


def fuel_share_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per period and region, one share column per standard fuel."""
    s = star_schema(spark, source_dir, persist=False)
    return analytics.fuel_share_pivot(s.stg_generation, s.stg_regional)


def daily_top_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fuel with the largest mean daily share per region and day."""
    return analytics.daily_top_fuel(star_schema(spark, source_dir, persist=False).mart_daily_generation_mix)


def rolling_7day_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day mean of the daily mean forecast per region."""
    return analytics.rolling_7day_intensity(star_schema(spark, source_dir, persist=False).mart_daily_intensity)


def region_daily_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions ranked each day by mean forecast, cleanest first."""
    return analytics.region_daily_rank(star_schema(spark, source_dir, persist=False).mart_daily_intensity)


def regional_spread_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanest and dirtiest region each day against the national mean."""
    return analytics.regional_spread_daily(star_schema(spark, source_dir, persist=False).mart_daily_intensity)


def _national_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.national_periods(star_schema(spark, source_dir, persist=False).stg_national_intensity)


def actual_gap_interpolation(spark: SparkSession, source_dir: str) -> DataFrame:
    """National actuals with gaps filled by straight-line interpolation in time."""
    return series.actual_gap_interpolation(_national_periods(spark, source_dir))


def ewma_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exponentially smoothed national forecast."""
    return series.ewma_intensity(_national_periods(spark, source_dir))


def dim_region_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity interval of every region name pair."""
    return dimensions.dim_region_history(read_raw_tables(spark, source_dir)["raw_regional"])


# -- reports on the loaded history ---------------------------------------------------------------
def coverage_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, periods and regions loaded per table and batch day."""
    return reports.coverage_calendar(read_raw_tables(spark, source_dir))


def out_of_day_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded rows whose period starts on another day than their batch."""
    return reports.out_of_day_records(read_raw_tables(spark, source_dir))


def duplicate_periods_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """National periods loaded more than once."""
    return reports.duplicate_periods_report(read_raw_tables(spark, source_dir)["raw_national_intensity"])


def missing_periods_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected half-hours missing per dataset, region and day."""
    return reports.missing_periods_report(read_raw_tables(spark, source_dir))


def latest_national_batch(raw_national: DataFrame):
    """The last batch day loaded nationally (a scalar, for scheduling a run after it)."""
    return raw_national.agg(F.max("batch_date")).first()[0]


def freshness_gate(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Freshness gate for a run date; by default the day after the last national batch."""
    raw = read_raw_tables(spark, source_dir)["raw_national_intensity"]
    if run_date is None:
        run_date = latest_national_batch(raw) + timedelta(days=1)
    return reports.freshness_gate(raw, run_date)


# -- the fetched feed ---------------------------------------------------------------------------
def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feed_responses")


def latest_fetch_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch counts and the chosen fetch per dataset, day and region group."""
    return ingest.latest_fetch_per_day(_feed(spark, source_dir))


def fetch_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily fetch outcomes per dataset."""
    return ingest.fetch_outcome_summary(_feed(spark, source_dir))


def ingest_feed_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-zone records of each day's chosen fetch, written per day and read back."""
    p = pipeline.FeedPipeline(spark, run_dir(spark, "zones"))
    raw = p.ingest(_feed(spark, source_dir))
    return raw.select("dataset", "batch_date", "region_group", "position", "from_text", "record")


def ingest_errors_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fetch that failed or was unusable, from the errors stored by ingesting the feed."""
    p = pipeline.FeedPipeline(spark, run_dir(spark, "zones"))
    p.store_errors(ingest.classify_fetches(_feed(spark, source_dir)))
    return p.fetch_errors()


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.day_records(ingest.chosen_fetches(_feed(spark, source_dir))).select(
        "dataset", "batch_date", "region_group", "position", "element")


def validate_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid national intensity records with coerced values."""
    return validation.validate(_records(spark, source_dir), "national_intensity")


def validate_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid national mix records with coerced values."""
    return validation.validate(_records(spark, source_dir), "national_generation_mix")


def validate_regional(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid regional records with coerced values."""
    return validation.validate(_records(spark, source_dir), "regional_intensity_generation_mix")


def rejected_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw record that fails validation, with position and reason."""
    return validation.rejected(_records(spark, source_dir))


def flatten_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid national mix records as one row per period and fuel item."""
    return flatten.flatten_generation(validation.validate(_records(spark, source_dir),
                                                         "national_generation_mix"))


def validate_raw_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, then validate every stored raw day into the validated zone; kept of total per day."""
    feed = _feed(spark, source_dir)
    p = pipeline.FeedPipeline(spark, run_dir(spark, "zones"))
    p.ingest(feed)
    a, b = pipeline.feed_range(feed)
    return p.validate(a, b)


def stage_validated_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, validate and stage every day; staged rows per dataset, day and group."""
    feed = _feed(spark, source_dir)
    p = pipeline.FeedPipeline(spark, run_dir(spark, "zones"))
    p.ingest(feed)
    a, b = pipeline.feed_range(feed)
    p.validate(a, b)
    return p.stage(a, b)


def feed_load_time(feed: DataFrame):
    """A load time after the last fetch, so reloaded rows sort after everything fetched."""
    last = feed.agg(F.max("fetched_at")).first()[0]
    return last + timedelta(hours=1)


def load_raw_tables(spark: SparkSession, source_dir: str, loaded_at=None, root: str | None = None) -> DataFrame:
    """Reload the raw tables from the whole feed; returns raw_regional after the reload."""
    feed = _feed(spark, source_dir)
    loaded_at = loaded_at or feed_load_time(feed)
    p = pipeline.FeedPipeline(spark, root or run_dir(spark, "zones"))
    p.ingest(feed)
    a, b = pipeline.feed_range(feed)
    p.validate(a, b)
    p.stage(a, b)
    p.init_raw_tables(read_raw_tables(spark, source_dir))
    p.load(a, b, loaded_at)
    return p.raw_table("raw_regional")


def feed_rows(spark: SparkSession, source_dir: str, root: str | None = None) -> tuple[dict[str, DataFrame], datetime]:
    """Rows that the whole feed brings to each raw table, and the load time they carry."""
    feed = _feed(spark, source_dir)
    loaded_at = feed_load_time(feed)
    p = pipeline.FeedPipeline(spark, root or run_dir(spark, "zones"))
    p.ingest(feed)
    a, b = pipeline.feed_range(feed)
    p.validate(a, b)
    p.stage(a, b)
    return p.new_rows(a, b, loaded_at), loaded_at


def incremental_mart_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build all models, load the whole feed, refresh the changed days; the daily intensity mart and what changed in it."""
    root = root or run_dir(spark, "refresh")
    raw = JointRawTables(spark, VersionedTables(spark, root), f"{root}/region_groups")
    raw.start(read_raw_tables(spark, source_dir))
    models = DailyModels(spark, raw)
    models.refresh()
    before = raw.store.manifest()
    for day, error in raw.load(feed_rows(spark, source_dir)[0]).items():
        raise RuntimeError(f"{day} could not be loaded") from error
    models.refresh()
    columns = ["period_date", "region_id", "periods_count", "avg_forecast_intensity", "avg_actual_intensity",
               "min_actual_intensity", "max_actual_intensity", "actual_completeness_pct", "dominant_index"]
    after, was = (models.mart("mart_daily_intensity", m).select(*columns) for m in (None, before))
    return with_refreshed(after, was, ["period_date", "region_id"])


def gated_model_build(spark: SparkSession, source_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Build and check all models in order; the status of each, and the failed ones it waits for."""
    store = VersionedTables(spark, root or run_dir(spark, "models"))
    return gated_build(spark, read_raw_tables(spark, source_dir), store, strict)


# The runs below keep their zones, raw tables and models under `root`.  A later run with the same
# root continues from them and rewrites only its own days; without a root each run starts anew.
def range_run(spark: SparkSession, source_dir: str, start=None, end=None, skip_ingest=False,
              skip_load=False, skip_transform=False, root: str | None = None, strict: bool = False) -> DataFrame:
    """The whole chain over a date range (by default every day in the feed); strict: a failed check fails the run."""
    feed = _feed(spark, source_dir)
    a, b = pipeline.feed_range(feed)
    out, _ = pipeline.range_run(spark, feed, read_raw_tables(spark, source_dir), root or run_dir(spark, "range"),
                                start or a, end or b, feed_load_time(feed), skip_ingest, skip_load,
                                skip_transform, strict)
    return out


def daily_run(spark: SparkSession, source_dir: str, run_date=None, root: str | None = None,
              strict: bool = False) -> DataFrame:
    """The scheduled run for a run date (by default the day after the last fetched day).

    Returns the daily intensity rows of the loaded day after the rebuild.
    """
    feed = _feed(spark, source_dir)
    if run_date is None:
        run_date = pipeline.feed_range(feed)[1] + timedelta(days=1)
    models = pipeline.daily_run(spark, feed, read_raw_tables(spark, source_dir), root or run_dir(spark, "daily"),
                                run_date, feed_load_time(feed), strict)
    day = run_date - timedelta(days=1)
    return (models.mart_daily_intensity.where(F.col("period_date") == F.lit(day))
            .select("period_date", "region_id", "periods_count", "avg_forecast_intensity",
                    "avg_actual_intensity", "actual_completeness_pct", "dominant_index"))


def backfill_windows(spark: SparkSession, source_dir: str, start=None, end=None, root: str | None = None) -> DataFrame:
    """Reload history in 14-day windows without rebuilding models; rows loaded per window."""
    feed = _feed(spark, source_dir)
    a, b = pipeline.feed_range(feed)
    return pipeline.backfill(spark, feed, read_raw_tables(spark, source_dir), root or run_dir(spark, "backfill"),
                             start or a, end or b, feed_load_time(feed))


def forecast_revision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """National forecasts and actuals of the first and last good fetch of each day."""
    return revisions.forecast_revision_report(_feed(spark, source_dir))


def regional_forecast_revision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional forecasts of the first and last good fetch of each day and region group."""
    return revisions.regional_forecast_revision_report(_feed(spark, source_dir))


def intensity_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each period's intensity that the feed gave, and when it was the known one."""
    return revisions.intensity_version_history(_feed(spark, source_dir))


def feed_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields and JSON types that the feed sends, how often and since when."""
    return field_profile.feed_field_profile(_feed(spark, source_dir))


def reprocess_stored_days(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run a range with what was fetched on each day itself, then run it again from the records stored then.

    The second run reads no feed.  Returns its counts, with the national actuals it loaded.
    """
    feed, history, root = _feed(spark, source_dir), read_raw_tables(spark, source_dir), root or run_dir(spark, "reprocess")
    (a, b), loaded_at = pipeline.feed_range(feed), feed_load_time(feed)
    same_day = feed.where(F.col("fetched_at") < F.date_add("batch_date", 1).cast("timestamp_ntz"))
    pipeline.range_run(spark, same_day, history, root, a, b, loaded_at)
    again = loaded_at + timedelta(hours=1)
    out, _ = pipeline.range_run(spark, None, history, root, a, b, again, skip_ingest=True)
    national = pipeline.FeedPipeline(spark, root).raw_table("raw_national_intensity")
    actuals = (national.where(F.col("loaded_at") == F.lit(again).cast("timestamp_ntz")).groupBy("batch_date")
               .agg(F.count("actual").alias("actuals")).withColumn("dataset", F.lit("national_intensity")))
    return out.join(actuals, ["dataset", "batch_date"], "left").select(
        "dataset", "batch_date", "region_group", "records", "valid", "staged", "loaded", F.coalesce("actuals", F.lit(0)).alias("actuals"))


def check_suite(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """All declared checks over the raw tables and every model, as failure counts; strict: any failure fails the job."""
    s = star_schema(spark, source_dir, run_checks=True)
    s.build_all()
    if strict:
        raise_on_failures(s.check_rows)
    return s.check_report()


# -- approximate, learned and exploratory ----------------------------------------------------------
def approx_intensity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based forecast quantiles per region and month."""
    return approx.approx_intensity_quantiles(_intensity_rows(spark, source_dir))


def approx_distinct_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct periods loaded per region and month."""
    return approx.approx_distinct_periods(read_raw_tables(spark, source_dir)["raw_regional"])


def approx_median_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based daily median share per region and fuel."""
    return approx.approx_median_share(star_schema(spark, source_dir, persist=False).fct_half_hourly_generation)


def sampled_daily_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean regional forecast from a 1% Bernoulli sample of regional rows."""
    return approx.sampled_monthly_forecast(read_raw_tables(spark, source_dir)["raw_regional"])


def actual_from_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted national actual intensity on held-out periods."""
    return learning.actual_from_forecast_model(read_raw_tables(spark, source_dir)["raw_national_intensity"])


def index_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted regional index band on held-out periods."""
    return learning.index_classifier(read_raw_tables(spark, source_dir)["raw_regional"])


def region_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions grouped by intensity level and fuel-mix shape."""
    s = star_schema(spark, source_dir, persist=False)
    return profiles.region_profile_clusters(s.mart_daily_intensity, s.mart_daily_generation_mix)


def intensity_changepoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days where a region's intensity level shifts lastingly."""
    return profiles.intensity_changepoints(star_schema(spark, source_dir, persist=False).mart_daily_intensity)


def next_day_intensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's predicted half-hourly intensity for the day after its last day."""
    return profiles.next_day_intensity_model(_intensity_rows(spark, source_dir))


def forecast_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast and error z-scores per period against region, slot and season."""
    return profiles.forecast_anomaly_scores(_intensity_rows(spark, source_dir))
