"""From fetched feed responses to the raw zone.

Every fetch is classified (ok, server error, timeout, unusable body).  For
each dataset, day and region group the latest good fetch becomes the day's
raw file; a day with no good fetch keeps whatever was stored before.  Mix
and regional responses also carry periods of the neighbouring days, which
the day filter removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.constants import NATIONAL_GENERATION, REGIONAL
from gridmetrics.functions.jsonvalues import as_string, get, strict_array

GROUP_KEYS = ["dataset", "batch_date", "region_group"]
CLASSIFIED_SCHEMA = ("fetch_id bigint, dataset string, batch_date date, region_group int, "
                     "fetched_at timestamp_ntz, http_status int, outcome string")


def spread(feed: DataFrame) -> DataFrame:
    """Spread fetches over the shuffle partitions before parsing their bodies.

    A response body is large (a whole day of every region in a group) and a
    file holds few of them, so parsing straight from the scan would leave
    most cores idle.  All fetches of one day's file land in one partition.
    """
    n = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return feed.repartition(n, *GROUP_KEYS)


def fetch_outcome() -> Column:
    """ok, server_error, timeout or unusable.

    A fetch is good (ok) when its status is 200 and its body is valid JSON
    whose top level holds a 'data' array; an empty array is good.
    """
    status = F.col("http_status")
    return (F.when(status.isNull(), "timeout")
            .when(status != 200, "server_error")
            .when(strict_array(F.col("body"), ".data").isNotNull(), "ok")
            .otherwise("unusable"))


def parsed_fetches(feed: DataFrame) -> DataFrame:
    """Every fetch with its outcome and its records, each body parsed once.

    One row per element of a good fetch's 'data' array, in array order; a fetch
    without any gives one row with a NULL position.  Elements of other days are
    still among them; `of_requested_day` tells them apart.
    """
    good = F.when(F.col("http_status") == 200, strict_array(F.col("body"), ".data"))
    # Behind a one-row explode, the filters and columns that follow cannot repeat the parsing.
    fetches = spread(feed).select("fetch_id", *GROUP_KEYS, "fetched_at", "http_status",
                                  F.explode_outer(F.array(F.struct(good.alias("data")))).alias("body"))
    outcome = (F.when(F.col("http_status").isNull(), "timeout").when(F.col("http_status") != 200, "server_error")
               .when(F.col("body.data").isNotNull(), "ok").otherwise("unusable"))
    return (fetches.select("fetch_id", *GROUP_KEYS, "fetched_at", "http_status", outcome.alias("outcome"),
                           F.posexplode_outer("body.data").alias("position", "element"))
            .withColumn("position", F.col("position").cast("int")))


def classify_fetches(feed: DataFrame) -> DataFrame:
    """Feed rows without their bodies, with an outcome."""
    return spread(feed).select("fetch_id", *GROUP_KEYS, "fetched_at", "http_status",
                               fetch_outcome().alias("outcome"))


def latest_fetch_per_day(feed: DataFrame) -> DataFrame:
    """Per dataset, day and region group: fetch counts and the chosen (latest good) fetch."""
    return choose_fetches(classify_fetches(feed))


def choose_fetches(classified: DataFrame) -> DataFrame:
    """latest_fetch_per_day of fetches that are already classified."""
    good = F.col("outcome") == "ok"
    pick = F.max(F.when(good, F.struct("fetched_at", "fetch_id")))
    return (classified.groupBy(*GROUP_KEYS)
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_if(F.col("http_status").isNull() | (F.col("http_status") != 200)).alias("failed"),
                 pick["fetch_id"].alias("chosen_fetch_id")))


def fetch_outcome_summary(feed: DataFrame) -> DataFrame:
    """Daily counts of fetch outcomes per dataset."""
    o = F.col("outcome")
    return (classify_fetches(feed).groupBy("dataset", "batch_date")
            .agg(F.count_if(o == "ok").alias("ok"),
                 F.count_if(o == "server_error").alias("server_error"),
                 F.count_if(o == "timeout").alias("timeout"),
                 F.count_if(o == "unusable").alias("unusable")))


def fetch_errors(classified: DataFrame) -> DataFrame:
    """One row per classified fetch without a usable body: what went wrong, and the next good fetch.

    recovered_by is NULL when no good fetch of the same dataset, day and region
    group followed.
    """
    later = (Window.partitionBy(*GROUP_KEYS).orderBy("fetched_at", "fetch_id")
             .rowsBetween(1, Window.unboundedFollowing))  # the fetches of one day's file
    next_good = F.first(F.when(F.col("outcome") == "ok", F.col("fetch_id")), ignorenulls=True).over(later)
    error = (F.when(F.col("outcome") == "timeout", "no response")
             .when(F.col("outcome") == "server_error", F.concat(F.lit("status "), F.col("http_status").cast("string")))
             .otherwise("body is missing, not valid JSON or without a data array"))
    return (classified.withColumn("recovered_by", next_good).where(F.col("outcome") != "ok")
            .select("fetch_id", "dataset", "region_group", "batch_date", "fetched_at", "http_status",
                    F.col("outcome").alias("kind"), error.alias("error"), "recovered_by"))


def chosen_fetches(feed: DataFrame) -> DataFrame:
    """The feed rows (with bodies) of each day's chosen fetch, spread over the cluster.

    Bodies are shuffled once: classified and compared where they land, and
    parsed there by what follows.
    """
    latest = (Window.partitionBy(*GROUP_KEYS)
              .orderBy(F.desc("good"), F.desc("fetched_at"), F.desc("fetch_id")))  # the fetches of one day's file
    return (spread(feed).withColumn("good", fetch_outcome() == "ok").withColumn("place", F.rank().over(latest))
            .where((F.col("place") == 1) & F.col("good")).drop("good", "place"))


def fetches_chosen_from(feed: DataFrame, classified: DataFrame) -> DataFrame:
    """chosen_fetches of a feed whose fetches are already classified: only the chosen bodies are shuffled."""
    chosen = choose_fetches(classified).select(F.col("chosen_fetch_id").alias("fetch_id"))
    return spread(feed.join(chosen, "fetch_id", "left_semi"))


def day_records(fetches: DataFrame, day_filter: bool = True) -> DataFrame:
    """One row per element of each fetch's 'data' array, in array order, as a variant.

    For the mix and regional datasets an element whose 'from' is a string not
    starting with the requested day is dropped; elements with no string
    'from' stay so that validation can reject them.  Bodies are parsed where they
    are; `spread` fetches that come straight from a scan.
    """
    data = strict_array(F.col("body"), ".data")
    rows = fetches.select("fetch_id", *GROUP_KEYS, "fetched_at",
                          F.posexplode(data).alias("position", "element"))
    rows = rows.withColumn("from_text", from_text())
    if day_filter:
        rows = rows.where(of_requested_day(F.col("from_text")))
    return rows.withColumn("position", F.col("position").cast("int"))


def from_text() -> Column:
    """The text of a record's 'from'; NULL when it is none."""
    return as_string(get(F.col("element"), "$.from"))


def of_requested_day(text: Column) -> Column:
    """Whether a record with this 'from' text is kept for the day that was asked for."""
    filtered = F.col("dataset").isin(NATIONAL_GENERATION, REGIONAL)
    return ~filtered | text.isNull() | text.startswith(F.date_format("batch_date", "yyyy-MM-dd"))


def ingest_feed_days(feed: DataFrame) -> DataFrame:
    """Records of each day's chosen fetch, day-filtered, with position, 'from' text and JSON text."""
    recs = day_records(chosen_fetches(feed))
    return recs.select(*GROUP_KEYS, "position", "from_text",
                       F.to_json("element").alias("record"))
