"""The chain for a date range: select fetches, validate, stage, reload raw tables, rebuild and check.

Each stage reads what the previous one stored, so a stopped run can be
repeated: every write replaces whole days and nothing is appended.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmetrics import schemas
from gridmetrics.constants import (BACKFILL_WINDOW_DAYS, DATASETS, NATIONAL_GENERATION,
                                   NATIONAL_INTENSITY, REGIONAL, SPINE_END, SPINE_START)
from gridmetrics.plans import flatten, ingest, load, validation
from gridmetrics.plans.models import StarSchema
from gridmetrics.session import shared_dir
from gridmetrics.sources import zones
from gridmetrics.sources.warehouse import Warehouse

RAW_ZONE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("from_text", T.StringType()), T.StructField("record", T.StringType()),
    T.StructField("dataset", T.StringType()), T.StructField("batch_date", T.DateType()),
    T.StructField("region_group", T.IntegerType())])

DAY_KEYS = ["dataset", "batch_date", "region_group"]


class FeedPipeline:
    """Zones and raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- ingest ----------------------------------------------------------------------------------
    def ingest(self, feed: DataFrame) -> DataFrame:
        """Write the raw zone for every day with a good fetch; report failed fetches.

        Returns the records written, one row per record.
        """
        shared_dir(self.spark)
        classified = ingest.classify_fetches(feed).checkpoint(eager=True)  # no bodies: a few numbers a fetch
        chosen = ingest.fetches_chosen_from(feed, classified)
        recs = ingest.day_records(chosen).select(
            "fetch_id", "position", "from_text", F.to_json("element").alias("record"), *DAY_KEYS)
        days = chosen.select(*DAY_KEYS)
        zones.write_days(recs, self.path("raw"), DAY_KEYS, days)
        self.store_errors(classified)
        return self.raw_zone()

    def store_errors(self, classified: DataFrame) -> None:
        """Keep the errors of classified fetches per day, in place of what these days held."""
        # Markers let a day whose fetches are all good now replace its earlier errors.
        errors, path = ingest.fetch_errors(classified), self.path("fetch_errors")
        days = zones.held_days(classified.select("batch_date").distinct(), path, errors.schema)
        zones.write_days(errors, path, ["batch_date"], days)

    def fetch_errors(self) -> DataFrame:
        """Stored errors of every ingested day: one row per fetch that gave no usable body."""
        schema = ingest.fetch_errors(self.spark.createDataFrame([], ingest.CLASSIFIED_SCHEMA)).schema
        return zones.read_days(self.spark, self.path("fetch_errors"), schema, "fetch_id").select(*schema.fieldNames())

    def export_raw_json(self, start: date, end: date, out: str) -> None:
        """Write the raw records of [start, end] as JSON text, one line per record, per dataset and day.

        Lines keep the records' array order; days in the range are replaced and
        other days under `out` stay.
        """
        rows = (self.raw_zone(start, end).repartition("dataset", "batch_date")
                .sortWithinPartitions("dataset", "batch_date", "region_group", "position"))
        (rows.select("dataset", "batch_date", "record").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("dataset", "batch_date").text(out))

    def raw_zone(self, start: date | None = None, end: date | None = None,
                 with_markers: bool = False) -> DataFrame:
        df = zones.read_days(self.spark, self.path("raw"), RAW_ZONE_SCHEMA,
                             None if with_markers else "position")
        if start is not None:
            df = df.where(F.col("batch_date").between(F.lit(start), F.lit(end)))
        return df

    # -- validate ----------------------------------------------------------------------------------
    def validate(self, start: date, end: date) -> DataFrame:
        """Validate the stored raw days in [start, end]; write validated and rejected zones.

        Returns kept-of-total per dataset, day and group.
        """
        raw = self.raw_zone(start, end, with_markers=True)
        days = raw.select(*DAY_KEYS).distinct().checkpoint(eager=True)
        recs = (raw.where(F.col("position").isNotNull())
                .withColumn("element", F.parse_json("record")))
        rejects, verdicts = None, None
        for ds in DATASETS:
            # Each record is parsed and checked once; the zone, the rejects and the counts are
            # all read from that checkpointed result.
            assessed = validation.assess(recs, ds).checkpoint(eager=True)
            valid = validation.valid_records(assessed, ds)
            if ds != REGIONAL:
                valid = valid.withColumn("region_group", F.lit(None).cast("int"))
            ds_days = days.where(F.col("dataset") == ds).select("batch_date", "region_group")
            zones.write_days(valid, self.path("validated", ds), ["batch_date", "region_group"], ds_days)
            rej = (assessed.where(F.col("reason").isNotNull())
                   .select(*DAY_KEYS, "position", "reason", F.to_json("element").alias("record")))
            ver = assessed.select(*DAY_KEYS, F.col("reason").isNull().alias("ok"))
            rejects = rej if rejects is None else rejects.unionByName(rej)
            verdicts = ver if verdicts is None else verdicts.unionByName(ver)
        path = self.path("rejected")
        zones.write_days(rejects, path, DAY_KEYS, zones.held_days(days, path, rejects.schema))
        return validation.counts_from_verdicts(verdicts, days)

    def _validated_schema(self, dataset: str) -> T.StructType:
        empty = self.spark.createDataFrame([], RAW_ZONE_SCHEMA).withColumn("element", F.parse_json("record"))
        v = validation.validate(empty, dataset)
        if dataset != REGIONAL:
            v = v.withColumn("region_group", F.lit(None).cast("int"))
        return v.schema

    def export_validated_json(self, dataset: str, start: date, end: date, out: str) -> None:
        """Write the validated records of [start, end] as JSON lines per batch day.

        Missing fields are written as nulls, so every record has the declared shape.
        Days in the range are replaced; other days under `out` stay.
        """
        rows = self.validated(dataset, start, end)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("ignoreNullFields", "false").partitionBy("batch_date").json(out))

    def validated(self, dataset: str, start: date, end: date) -> DataFrame:
        df = zones.read_days(self.spark, self.path("validated", dataset), self._validated_schema(dataset))
        return df.where(F.col("batch_date").between(F.lit(start), F.lit(end)))

    # -- stage ---------------------------------------------------------------------------------------
    def stage(self, start: date, end: date) -> DataFrame:
        """Flatten validated days in [start, end] to the staged zone; returns staged row counts."""
        staged = {}
        for ds in DATASETS:
            valid = self.validated(ds, start, end)
            flat = flatten.FLATTENERS[ds](valid)
            if ds == REGIONAL:
                parts = ["batch_date", "region_group"]
            else:
                flat = flat.withColumn("region_group", F.lit(None).cast("int"))
                parts = ["batch_date", "region_group"]
            zones.write_days(flat, self.path("staged", ds), parts)
            staged[ds] = self.staged(ds, start, end)
        return flatten.staged_counts(staged)

    def _staged_schema(self, dataset: str) -> T.StructType:
        empty = self.spark.createDataFrame([], self._validated_schema(dataset))
        flat = flatten.FLATTENERS[dataset](empty)
        if "region_group" not in flat.columns:
            flat = flat.withColumn("region_group", F.lit(None).cast("int"))
        return flat.schema

    def staged(self, dataset: str, start: date, end: date) -> DataFrame:
        df = zones.read_days(self.spark, self.path("staged", dataset), self._staged_schema(dataset),
                             marker_col=None)
        return df.where(F.col("batch_date").between(F.lit(start), F.lit(end)))

    # -- load ------------------------------------------------------------------------------------------
    def raw_table_path(self, name: str) -> str:
        return self.path("tables", name)

    def init_raw_tables(self, history: dict[str, DataFrame]) -> None:
        """Start the raw tables from loaded history, once."""
        for name, df in history.items():
            if not zones.exists(self.spark, self.raw_table_path(name)):
                zones.write_days(df.select(*schemas.RAW_TABLE_SCHEMAS[name].fieldNames()),
                                 self.raw_table_path(name), ["batch_date"])

    def raw_table(self, name: str) -> DataFrame:
        return (self.spark.read.schema(schemas.RAW_TABLE_SCHEMAS[name])
                .parquet(self.raw_table_path(name))
                .select(*schemas.RAW_TABLE_SCHEMAS[name].fieldNames()))

    def raw_tables(self) -> dict[str, DataFrame]:
        return {n: self.raw_table(n) for n in ("raw_national_intensity", "raw_generation", "raw_regional")}

    def new_rows(self, start: date, end: date, loaded_at: datetime) -> dict[str, DataFrame]:
        """Staged days in [start, end] as rows of the raw tables, the regional ones with their region group."""
        return {
            "raw_national_intensity": load.national_intensity_rows(
                self.staged(NATIONAL_INTENSITY, start, end), loaded_at),
            "raw_generation": load.generation_rows(self.staged(NATIONAL_GENERATION, start, end), loaded_at),
            "raw_regional": load.regional_rows(self.staged(REGIONAL, start, end), loaded_at),
        }

    def load(self, start: date, end: date, loaded_at: datetime) -> DataFrame:
        """Replace the raw tables' batch days (and regional groups) that have staged rows.

        Returns rows inserted per dataset, day and group.
        """
        counts = None
        for name, rows in self.new_rows(start, end, loaded_at).items():
            rows = rows.checkpoint(eager=True)
            touched = rows.select("batch_date").distinct()
            existing = self.raw_table(name).join(touched, "batch_date", "left_semi")
            if name == "raw_regional":
                groups = load.remember_groups(self.spark, self.path("region_groups"), rows)
                replaced = load.replace_regional(existing, rows, groups)
            else:
                replaced = load.replace_batches(existing, rows.select(*existing.columns), ["batch_date"])
            replaced = replaced.checkpoint(eager=True)
            zones.write_days(replaced, self.raw_table_path(name), ["batch_date"])
            ds = {"raw_national_intensity": NATIONAL_INTENSITY, "raw_generation": NATIONAL_GENERATION,
                  "raw_regional": REGIONAL}[name]
            grp = F.col("region_group") if "region_group" in rows.columns else F.lit(None).cast("int")
            c = (rows.groupBy("batch_date", grp.alias("region_group"))
                 .agg(F.count(F.lit(1)).alias("loaded"))
                 .select(F.lit(ds).alias("dataset"), "batch_date", "region_group", "loaded"))
            counts = c if counts is None else counts.unionByName(c)
        return counts


def feed_range(feed: DataFrame) -> tuple[date, date]:
    """First and last requested day in the feed."""
    r = feed.agg(F.min("batch_date").alias("a"), F.max("batch_date").alias("b")).first()
    return r["a"], r["b"]


def widened_spine(raw: dict[str, DataFrame], start: date = SPINE_START,
                  end: date = SPINE_END) -> tuple[date, date]:
    """The date spine widened to cover every loaded period day."""
    days = None
    for name in ("raw_national_intensity", "raw_generation", "raw_regional"):
        d = raw[name].select(F.to_date(F.substring("from_date", 1, 10)).alias("d"))
        days = d if days is None else days.unionByName(d)
    r = days.agg(F.min("d").alias("a"), F.max("d").alias("b")).first()
    if r["a"] is None:
        return start, end
    return min(start, r["a"]), max(end, r["b"] + timedelta(days=1))


def range_run(spark: SparkSession, feed: DataFrame | None, history: dict[str, DataFrame], root: str,
              start: date, end: date, loaded_at: datetime, skip_ingest: bool = False,
              skip_load: bool = False, skip_transform: bool = False, strict: bool = False
              ) -> tuple[DataFrame, StarSchema | None]:
    """Run ingest, validation, staging, load and transform for [start, end] (both included).

    A reversed range does nothing.  Skipping ingest starts from the records that an
    earlier run stored under `root`, and reads no feed.  Skipping the load also skips the
    transform.  Returns per dataset, day and group: records, valid, staged
    and loaded counts, and the rebuilt models (or None).
    """
    p = FeedPipeline(spark, root)
    empty = spark.createDataFrame([], "dataset string, batch_date date, region_group int, "
                                      "records bigint, valid bigint, staged bigint, loaded bigint")
    if start > end:
        return empty, None
    if not skip_ingest:
        p.ingest(feed.where(F.col("batch_date").between(F.lit(start), F.lit(end))))
    if not zones.exists(spark, p.path("raw")):
        return empty, None
    counts = p.validate(start, end)
    staged = p.stage(start, end)
    loaded = None
    models = None
    if not skip_load:
        p.init_raw_tables(history)
        loaded = p.load(start, end, loaded_at)
        if not skip_transform:
            raw = p.raw_tables()
            lo, hi = widened_spine(raw)
            models = StarSchema(spark, raw, Warehouse(spark, p.path("models")), lo, hi,
                                run_checks=True, strict=strict)
            models.build_all()
    keys = [F.col(k) for k in DAY_KEYS]
    out = counts.select(*keys, F.col("total_records").alias("records"), F.col("kept_records").alias("valid"))
    out = out.where(F.col("records") > 0)
    out = out.join(staged, [out[k].eqNullSafe(staged[k]) for k in DAY_KEYS], "left").select(
        *[out[k] for k in DAY_KEYS], "records", "valid",
        F.coalesce(staged["staged_rows"], F.lit(0)).cast("long").alias("staged"))
    if loaded is not None:
        out = out.join(loaded, [out[k].eqNullSafe(loaded[k]) for k in DAY_KEYS], "left").select(
            *[out[k] for k in DAY_KEYS], "records", "valid", "staged",
            F.coalesce(loaded["loaded"], F.lit(0)).cast("long").alias("loaded"))
    else:
        out = out.withColumn("loaded", F.lit(0).cast("long"))
    return out, models


class FreshnessGateClosed(RuntimeError):
    """Raised when no national row starts on or after the day before the run date."""


def daily_run(spark: SparkSession, feed: DataFrame, history: dict[str, DataFrame], root: str,
              run_date: date, loaded_at: datetime, strict: bool = False) -> StarSchema:
    """The scheduled run for run date R: load day R - 1, pass the freshness gate, rebuild and check.

    Returns the rebuilt models; raises FreshnessGateClosed (before any model is
    rebuilt) when the gate does not pass.
    """
    from gridmetrics.plans.reports import freshness_gate
    day = run_date - timedelta(days=1)
    range_run(spark, feed, history, root, day, day, loaded_at, skip_transform=True)
    p = FeedPipeline(spark, root)
    p.init_raw_tables(history)
    raw = p.raw_tables()
    gate = freshness_gate(raw["raw_national_intensity"], run_date).first()
    if not gate["passed"]:
        raise FreshnessGateClosed(f"no national data from {gate['target_date']} on; models not rebuilt")
    lo, hi = widened_spine(raw)
    models = StarSchema(spark, raw, Warehouse(spark, p.path("models")), lo, hi, run_checks=True, strict=strict)
    models.build_all()
    return models


def backfill(spark: SparkSession, feed: DataFrame, history: dict[str, DataFrame], root: str,
             start: date, end: date, loaded_at: datetime, days: int = BACKFILL_WINDOW_DAYS) -> DataFrame:
    """Reload [start, end] without rebuilding models; rows loaded per window of `days` days.

    The whole range is ingested, validated, staged and loaded in one distributed
    pass (each batch day is replaced on its own, so the result is the same as
    loading window after window); rows are then attributed to their window by
    its index, days since `start` divided by `days`.
    """
    schema = "window_start date, window_end date, days int, loaded_rows bigint"
    if start > end:
        return spark.createDataFrame([], schema)
    out, _ = range_run(spark, feed, history, root, start, end, loaded_at, skip_transform=True)
    idx = F.floor(F.datediff("batch_date", F.lit(start)) / days).cast("int")
    per_window = out.groupBy(idx.alias("w")).agg(F.sum("loaded").alias("loaded_rows"))
    n = (end - start).days // days + 1
    windows = spark.range(n).select(F.col("id").cast("int").alias("w"))
    w_start = F.date_add(F.lit(start), F.col("w") * days)
    w_end = F.least(F.date_add(w_start, days - 1), F.lit(end))
    return (windows.join(per_window, "w", "left")
            .select(w_start.alias("window_start"), w_end.alias("window_end"),
                    (F.datediff(w_end, w_start) + 1).cast("int").alias("days"),
                    F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows")))


def backfill_windows(start: date, end: date, days: int = BACKFILL_WINDOW_DAYS) -> list[tuple[date, date]]:
    """Windows starting at `start` and every `days` after while the start is <= end, last clipped."""
    out, s = [], start
    while s <= end:
        out.append((s, min(s + timedelta(days=days - 1), end)))
        s += timedelta(days=days)
    return out
