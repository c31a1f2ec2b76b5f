"""How the feed revises what it said before: between two fetches of a day, and over all fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.constants import NATIONAL_INTENSITY, NATIONAL_REGION_ID, REGIONAL
from gridmetrics.plans import ingest, validation


def forecast_revision_report(feed: DataFrame) -> DataFrame:
    """National forecast and actual per period in the first and the last good fetch of each day.

    Only days with two or more good fetches; records are matched on their
    'from' text, taking the first valid occurrence in each fetch.
    """
    f = ingest.classify_fetches(feed).where((F.col("dataset") == NATIONAL_INTENSITY)
                                            & (F.col("outcome") == "ok"))
    key = F.struct("fetched_at", "fetch_id")
    ends = (f.groupBy("batch_date")
            .agg(F.count(F.lit(1)).alias("n"), F.min(key)["fetch_id"].alias("first_id"),
                 F.max(key)["fetch_id"].alias("last_id"))
            .where(F.col("n") >= 2))
    ids = (ends.select("batch_date", F.col("first_id").alias("fetch_id"), F.lit("first").alias("which"))
           .unionByName(ends.select("batch_date", F.col("last_id").alias("fetch_id"), F.lit("last").alias("which"))))
    fetches = feed.join(ids.select("fetch_id"), "fetch_id", "left_semi")
    recs = ingest.day_records(ingest.spread(fetches), day_filter=False).select(
        "dataset", "batch_date", "region_group", "position", "fetch_id", "element")
    valid = (validation.assess(recs, NATIONAL_INTENSITY).where(F.col("reason").isNull())
             .select("fetch_id", "batch_date", "position", "from",
                     F.col("intensity.forecast").alias("forecast"),
                     F.col("intensity.actual").alias("actual")))
    first_occ = (valid.groupBy("fetch_id", "batch_date", "from")
                 .agg(F.min(F.struct("position", "forecast", "actual")).alias("r")))
    tagged = first_occ.join(ids, ["fetch_id", "batch_date"])
    a = tagged.where(F.col("which") == "first").select(
        "batch_date", "from", F.col("r.forecast").alias("first_forecast"), F.col("r.actual").alias("first_actual"))
    b = tagged.where(F.col("which") == "last").select(
        "batch_date", "from", F.col("r.forecast").alias("last_forecast"), F.col("r.actual").alias("last_actual"))
    j = a.join(b, ["batch_date", "from"])
    return j.select("batch_date", "from", "first_forecast", "last_forecast", "first_actual", "last_actual",
                    (~F.col("first_forecast").eqNullSafe(F.col("last_forecast"))).alias("forecast_changed"),
                    (F.col("first_actual").isNull() & F.col("last_actual").isNotNull()).alias("actual_filled"))


def _intensity_rows(fetches: DataFrame, dataset: str) -> DataFrame:
    """Every intensity that valid records of good fetches hold, with its place in the fetch.

    `place` orders repeats of a period and region within one fetch.
    """
    recs = ingest.day_records(fetches.where((F.col("dataset") == dataset) & (F.col("http_status") == 200)))
    valid = validation.assess(recs.drop("from_text"), dataset).where(F.col("reason").isNull())
    keys = ["batch_date", "region_group", "fetched_at", "fetch_id", "from"]
    if dataset == REGIONAL:
        rows = valid.select(*keys, "position", F.posexplode("regions").alias("item", "r"))
        region, intensity, place = F.col("r.regionid"), F.col("r.intensity"), F.struct("position", "item")
    else:
        rows, intensity = valid, F.col("intensity")
        region, place = F.lit(NATIONAL_REGION_ID), F.struct("position", F.lit(0).alias("item"))
    return rows.select(*keys, region.cast("int").alias("region_id"), place.alias("place"), intensity["forecast"].alias("forecast"),
                       intensity["actual"].alias("actual"), intensity["index"].alias("intensity_index"))


def intensity_version_history(feed: DataFrame) -> DataFrame:
    """Every version of each period's intensity, and the time in which it was the known one.

    Fetches are taken in the order they arrived; those that say the same as the one
    before make no new version, a value that comes back later does, and fetches
    without the period are passed over.  Region 0 is the nation.  All fetches of a
    period and region meet in one shuffle, after which every step works in place.
    """
    fetches = ingest.spread(feed)
    rows = _intensity_rows(fetches, NATIONAL_INTENSITY).unionByName(_intensity_rows(fetches, REGIONAL))
    period = Window.partitionBy("region_id", "from")
    arrived = period.orderBy("fetched_at", "fetch_id", "place")
    first = rows.withColumn("before", F.lag("fetch_id").over(arrived)).where("NOT (before <=> fetch_id)")
    state = F.struct("forecast", "actual", "intensity_index")
    changes = first.withColumn("state", state).withColumn("before", F.lag("state").over(arrived)).where("NOT (before <=> state)")
    return changes.select("region_id", "from", F.row_number().over(arrived).alias("version"), F.col("fetched_at").alias("known_from"),
                          F.lead("fetched_at").over(arrived).alias("known_to"), "forecast", "actual", "intensity_index")


def regional_forecast_revision_report(feed: DataFrame) -> DataFrame:
    """Regional forecast and index per period in the first and the last good fetch of each day and region group.

    Only periods and regions that both fetches hold; of repeats within a fetch the first counts.
    """
    regional = feed.where(F.col("dataset") == REGIONAL)
    good, key = ingest.classify_fetches(regional).where("outcome = 'ok'"), F.struct("fetched_at", "fetch_id")
    ends = (good.groupBy("batch_date", "region_group").agg(F.min(key)["fetch_id"].alias("a"), F.max(key)["fetch_id"].alias("b"))
            .where("a <> b").select(F.explode(F.array("a", "b")).alias("fetch_id")))
    rows = _intensity_rows(ingest.spread(regional.join(ends, "fetch_id", "left_semi")), REGIONAL)
    periods = ["batch_date", "region_group", "from", "region_id"]
    # One shuffle on the period: copies within a fetch are dropped by keeping each fetch's first place.
    said = F.struct("fetched_at", "fetch_id", "place", "forecast", "intensity_index")
    held = rows.groupBy(*periods).agg(F.min(said).alias("first"), F.max(F.struct("fetched_at", "fetch_id")).alias("newest"),
                                      F.collect_list(said).alias("all"))  # two fetches of one period
    last = F.array_min(F.filter("all", lambda x: x["fetch_id"] == F.col("newest.fetch_id")))
    return (held.where("first.fetch_id <> newest.fetch_id").withColumn("last", last)
            .select("batch_date", "region_group", "from", F.col("region_id").alias("regionid"),
                    F.col("first.forecast").alias("first_forecast"), F.col("last.forecast").alias("last_forecast"),
                    F.col("first.intensity_index").alias("first_index"), F.col("last.intensity_index").alias("last_index"),
                    (F.col("first.forecast") != F.col("last.forecast")).alias("forecast_changed")))
