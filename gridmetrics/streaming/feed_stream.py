"""Streaming versions of ingest, daily intensity, quarantine, day replacement and freshness.

Fetched responses arrive as Parquet files in a folder.  Each stream applies
its micro-batches with foreachBatch writes that replace whole days (dynamic
partition overwrite), so replaying a batch after a restart rewrites the same
content: with the checkpoint, output is neither lost nor doubled.  A small
state table keeps the chosen fetch per dataset, day and region group; a
later good fetch replaces a day, an earlier one does not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmetrics import schemas
from gridmetrics.constants import NATIONAL_INTENSITY, PERIODS_PER_DAY, REGIONAL
from gridmetrics.functions.numeric import rounded_ratio
from gridmetrics.functions.time import try_parse_period
from gridmetrics.plans import flatten, ingest, load, validation
from gridmetrics.sources import zones

KEYS = ["dataset", "batch_date", "region_group"]
CHOSEN_SCHEMA = "dataset string, batch_date date, region_group int, fetched_at timestamp_ntz, fetch_id bigint"


#: Bytes of response files that one micro-batch takes.
BATCH_BYTES = 128 << 20


def read_feed_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES,
                     dataset: str | None = None) -> DataFrame:
    """Fetched responses as a stream, oldest files first.

    A micro-batch is bounded by its bytes, not by a number of files: each one costs
    some seconds however little it holds, and a backlog may be thousands of small files.
    """
    df = (spark.readStream.schema(schemas.FEED_RESPONSES)
          .option("maxBytesPerTrigger", batch_bytes).parquet(folder))
    return df.where(F.col("dataset") == dataset) if dataset else df


class StoppedEarly(RuntimeError):
    """Raised inside a stream that has done the micro-batches it was asked for."""


def _run(query: StreamingQuery) -> bool:
    """Process what has arrived; False if the stream stopped itself before that."""
    try:
        query.processAllAvailable()
        return True
    except StreamingQueryException as error:
        if StoppedEarly.__name__ in str(error):
            return False
        raise
    finally:
        query.stop()


class ChosenFetches:
    """The chosen (latest good) fetch per dataset, day and group, kept in a small table.

    Every micro-batch appends its choices; the latest one of a key counts, so
    repeating a batch after a restart changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        if not zones.exists(self.spark, self.path):
            return self.spark.createDataFrame([], CHOSEN_SCHEMA)
        return self._latest(self.spark.read.schema(CHOSEN_SCHEMA).parquet(self.path))

    @staticmethod
    def _latest(fetches: DataFrame) -> DataFrame:
        return (fetches.groupBy(*KEYS).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("b"))
                .select(*KEYS, F.col("b.fetched_at").alias("fetched_at"), F.col("b.fetch_id").alias("fetch_id")))

    def newer(self, fetched: DataFrame) -> DataFrame:
        """Good fetches among the parsed ones that are at least as late as what was chosen before."""
        best = self._latest(_fetches(fetched).where(F.col("outcome") == "ok"))
        old = self.read().select(*KEYS, F.struct("fetched_at", "fetch_id").alias("old"))
        cond = [best[k].eqNullSafe(old[k]) for k in KEYS]
        j = best.join(old, cond, "left")
        return (j.where(F.col("old").isNull() | (F.struct(best["fetched_at"], best["fetch_id"]) >= F.col("old")))
                .select(*[best[k] for k in KEYS], best["fetched_at"], best["fetch_id"]))

    def save(self, chosen: DataFrame) -> None:
        # Rebalanced into few files: they hold some numbers for each day.
        chosen.select(*KEYS, "fetched_at", "fetch_id").hint("rebalance").write.mode("append").parquet(self.path)


def _parsed(batch: DataFrame) -> DataFrame:
    """The batch's fetches and records, parsed once and checkpointed: choices and checks read them again and again."""
    return ingest.parsed_fetches(batch).checkpoint(eager=True)


def _fetches(parsed: DataFrame) -> DataFrame:
    """One row per parsed fetch."""
    return parsed.where(F.coalesce("position", F.lit(0)) == 0)


def _records(parsed: DataFrame) -> DataFrame:
    """The parsed records of the days that were asked for."""
    return (parsed.where(F.col("position").isNotNull() & ingest.of_requested_day(ingest.from_text()))
            .select(*KEYS, "position", "fetch_id", "element"))


def _records_of(parsed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Records of the chosen fetches."""
    return _records(parsed).join(F.broadcast(chosen.select("fetch_id")), "fetch_id", "left_semi")


def _validated_rows(records: DataFrame) -> DataFrame:
    out = None
    for ds in (NATIONAL_INTENSITY, "national_generation_mix", REGIONAL):
        part = (validation.assess(records, ds).where(F.col("reason").isNull())
                .select(*KEYS, "position", "from", F.to_json(F.struct(*validation._sanitized(ds))).alias("value")))
        out = part if out is None else out.unionByName(part)
    return out


def _apply_validated(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Validate the batch's newly chosen fetches into the validated zone; returns them."""
    state = ChosenFetches(spark, f"{root}/chosen")
    parsed = _parsed(batch)
    chosen = state.newer(parsed).checkpoint(eager=True)
    if chosen.isEmpty():
        return chosen
    rows = _validated_rows(_records_of(parsed, chosen))
    zones.write_days(rows, f"{root}/validated", KEYS, chosen.select(*KEYS))
    state.save(chosen)
    return chosen


def stream_feed_ingest(spark: SparkSession, feed_folder: str, root: str, checkpoint: str,
                       batch_bytes: int = BATCH_BYTES, stop_after: int | None = None) -> DataFrame:
    """Keep the validated zone current from a stream of fetches; returns the zone's kept records.

    `stop_after` breaks the stream off after so many micro-batches; another call with
    the same checkpoint goes on from there.
    """
    done = 0

    def apply(batch: DataFrame, batch_id: int) -> None:
        nonlocal done
        if done == stop_after:
            raise StoppedEarly(f"{done} micro-batches are done")
        _apply_validated(spark, batch, root)
        done += 1

    q = (read_feed_stream(spark, feed_folder, batch_bytes).writeStream
         .foreachBatch(apply).option("checkpointLocation", checkpoint).start())
    _run(q)
    return validated_zone(spark, root).select(*KEYS, "position", "from")


def validated_zone(spark: SparkSession, root: str) -> DataFrame:
    schema = "dataset string, batch_date date, region_group int, position int, from string, value string"
    if not zones.exists(spark, f"{root}/validated"):
        return spark.createDataFrame([], schema)
    return zones.read_days(spark, f"{root}/validated").select(*KEYS, "position", "from", "value")


def national_daily(records: DataFrame, per_day: int = PERIODS_PER_DAY) -> DataFrame:
    """Daily national intensity from validated records: first occurrence of each 'from' per batch."""
    v = F.from_json("value", "struct<forecast:int, actual:int>")
    rows = (records.select("batch_date", "position", "from", v.alias("v"))
            .groupBy("batch_date", "from").agg(F.min(F.struct("position", "v")).alias("r")))
    day = F.to_date(try_parse_period("from"))
    return (rows.groupBy(day.alias("period_date"))
            .agg(F.count(F.lit(1)).alias("periods"),
                 F.avg("r.v.forecast").alias("avg_forecast"),
                 F.avg("r.v.actual").alias("avg_actual"),
                 rounded_ratio(F.count("r.v.actual"), F.lit(per_day), 100, 1).cast("double")
                 .alias("actual_completeness_pct")))


def stream_daily_intensity(spark: SparkSession, feed_folder: str, root: str, checkpoint: str,
                           batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Daily national intensity that is recomputed for the days a late fetch changes."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        fetched = batch.select("batch_date").distinct()
        records = lambda: validated_zone(spark, root).where(F.col("dataset") == NATIONAL_INTENSITY).withColumn(
            "period_date", F.to_date(try_parse_period("from"))).where("period_date IS NOT NULL")
        held = lambda: records().join(fetched, "batch_date", "left_semi").select("period_date").distinct()
        # Days of the replaced records and of the new ones, whatever batch day carries them.  The former are stored
        # first: if the stream fails after replacing records, the batch runs again and still knows their days.
        open_days = f"{root}/open_days/batch={batch_id}"
        held().write.mode("append").parquet(open_days)
        _apply_validated(spark, batch.where(F.col("dataset") == NATIONAL_INTENSITY), root)
        touched = spark.read.schema("period_date date").parquet(open_days).union(held()).distinct()
        daily = touched.join(national_daily(records().join(touched, "period_date", "left_semi")), "period_date", "left")
        daily = daily.fillna(0, ["periods"]).checkpoint(eager=True)  # no periods: the day has become empty
        zones.write_days(daily, f"{root}/daily", ["period_date"])

    q = (read_feed_stream(spark, feed_folder, batch_bytes, NATIONAL_INTENSITY).writeStream
         .foreachBatch(apply).option("checkpointLocation", checkpoint).start())
    _run(q)
    return zones.read_days(spark, f"{root}/daily", marker_col=None).where("periods > 0").select(
        "period_date", "periods", "avg_forecast", "avg_actual", "actual_completeness_pct")


def quarantine_rows(batch: DataFrame) -> DataFrame:
    """Failed fetches, and rejected records of every good fetch, from one batch of fetches."""
    parsed = _parsed(batch)
    bad = (_fetches(parsed).where(F.col("outcome") != "ok")
           .select("fetch_id", F.lit("fetch").alias("kind"), F.lit(None).cast("int").alias("position")))
    recs = _records(parsed)
    out = bad
    for ds in (NATIONAL_INTENSITY, "national_generation_mix", REGIONAL):
        rej = (validation.assess(recs, ds).where(F.col("reason").isNotNull())
               .select("fetch_id", F.lit("record").alias("kind"), "position"))
        out = out.unionByName(rej)
    return out


def stream_quarantine(spark: SparkSession, feed_folder: str, root: str, checkpoint: str,
                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Append failed fetches and rejected records to a quarantine table as batches arrive.

    Each micro-batch writes its own partition (batch_id), so a replay after a
    restart replaces that partition rather than adding it twice.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = quarantine_rows(batch).withColumn("batch_id", F.lit(batch_id))
        zones.write_days(rows, f"{root}/quarantine", ["batch_id"])

    q = (read_feed_stream(spark, feed_folder, batch_bytes).writeStream
         .foreachBatch(apply).option("checkpointLocation", checkpoint).start())
    _run(q)
    if not zones.exists(spark, f"{root}/quarantine"):
        return spark.createDataFrame([], "fetch_id bigint, kind string, position int")
    return zones.read_days(spark, f"{root}/quarantine", marker_col=None).select("fetch_id", "kind", "position")


def stream_replace_days(spark: SparkSession, feed_folder: str, raw_regional: DataFrame, root: str,
                        checkpoint: str, loaded_at: datetime, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Apply each batch of regional fetches to the raw regional table by replacing batch days."""
    table = f"{root}/raw_regional"
    if not zones.exists(spark, table):
        zones.write_days(raw_regional.select(*schemas.RAW_REGIONAL.fieldNames()), table, ["batch_date"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        state = ChosenFetches(spark, f"{root}/chosen")
        parsed = _parsed(batch)
        chosen = state.newer(parsed).checkpoint(eager=True)
        if chosen.isEmpty():
            return
        recs = _records_of(parsed, chosen)
        valid = validation.validate(recs, REGIONAL)
        new_rows = load.regional_rows(flatten.flatten_regional(valid), loaded_at).checkpoint(eager=True)
        touched = new_rows.select("batch_date").distinct()
        existing = (spark.read.schema(schemas.RAW_REGIONAL).parquet(table)
                    .join(touched, "batch_date", "left_semi"))
        groups = load.remember_groups(spark, f"{root}/region_groups", new_rows)
        replaced = load.replace_regional(existing, new_rows, groups).checkpoint(eager=True)
        zones.write_days(replaced, table, ["batch_date"])
        state.save(chosen)

    q = (read_feed_stream(spark, feed_folder, batch_bytes, REGIONAL).writeStream
         .foreachBatch(apply).option("checkpointLocation", checkpoint).start())
    _run(q)
    return (spark.read.schema(schemas.RAW_REGIONAL).parquet(table)
            .groupBy("batch_date", "regionid").agg(F.count(F.lit(1)).alias("rows")))


def stream_freshness_monitor(spark: SparkSession, feed_folder: str, root: str, checkpoint: str,
                             batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per batch day D: whether a good fetch has held a valid record starting on or after D.

    A streaming aggregate keeps per-day state; each batch writes the days it updated.
    """
    stream = read_feed_stream(spark, feed_folder, batch_bytes, NATIONAL_INTENSITY)
    recs = ingest.day_records(ingest.spread(stream.where(F.col("http_status") == 200)), day_filter=False).select(
        *KEYS, "position", "fetch_id", "fetched_at", "element")
    valid = validation.assess(recs, NATIONAL_INTENSITY).where(F.col("reason").isNull())
    fresh = try_parse_period("from") >= F.col("batch_date").cast("timestamp_ntz")
    fresh_rows = valid.select("batch_date", F.when(fresh, F.col("fetched_at")).alias("fresh_at"))
    seen = stream.select("batch_date", F.lit(None).cast("timestamp_ntz").alias("fresh_at"))
    agg = (fresh_rows.unionByName(seen).groupBy("batch_date")
           .agg(F.min("fresh_at").alias("first_fresh_at")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("batch_date", F.col("first_fresh_at").isNotNull().alias("fresh"), "first_fresh_at")
        zones.write_days(out, f"{root}/freshness", ["batch_date"])

    q = (agg.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", checkpoint).start())
    _run(q)
    return zones.read_days(spark, f"{root}/freshness", marker_col=None).select("batch_date", "fresh", "first_fresh_at")
