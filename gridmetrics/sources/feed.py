"""Sources of fetched feed responses.

`FeedFiles` is a Spark Python data source ("gridfeed") that reads responses
stored as files, one per dataset, requested day and region group, with one
input partition per dataset and range of days, so fetching spreads over the
executors.  The transport that turns (dataset, day, group) into a response
is pluggable: the default reads files; another can be named by its import
path.  `read_json_day_files` reads day files that each hold one JSON array of
records, the layout of a raw zone kept as plain files.
"""

from __future__ import annotations

import importlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, InputPartition,
                                    WriterCommitMessage)

from gridmetrics.constants import DATASETS

# Feed endpoints per dataset, for a day D: national intensity asks for D itself; the mix and
# regional datasets ask for the 24 hours after D+1's start and so need the day filter.
ENDPOINTS = {
    "national_intensity": "/intensity/date/{day}",
    "national_generation_mix": "/generation/{next_day}/pt24h",
    "regional_intensity_generation_mix": "/regional/intensity/{next_day}/pt24h",
}

FEED_SCHEMA = "dataset string, batch_date date, region_group int, http_status int, body string, error string"


def endpoint(dataset: str, day: date) -> str:
    """The request path of a dataset for day D."""
    return ENDPOINTS[dataset].format(day=day.isoformat(), next_day=(day + timedelta(days=1)).isoformat())


def response_file(day: date, group: int | None) -> str:
    """File name of a stored response."""
    return day.isoformat() + ("" if group is None else f".{group}") + ".json"


def file_transport(root: str, dataset: str, day: date, group: int | None) -> tuple[int | None, str | None, str | None]:
    """Read a stored response: {root}/{dataset}/{YYYY-MM-DD}[.{group}].json -> (status, body, error)."""
    path = os.path.join(root, dataset, response_file(day, group))
    if not os.path.exists(path):
        return None, None, f"no response for {endpoint(dataset, day)}"
    with open(path, encoding="utf-8") as fh:
        return 200, fh.read(), None


class _Range(InputPartition):
    def __init__(self, dataset: str, first: date, last: date, groups: list):
        self.dataset, self.first, self.last, self.groups = dataset, first, last, groups


class FeedFilesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.root = options["path"]
        self.start = date.fromisoformat(options["start"])
        self.end = date.fromisoformat(options["end"])
        self.datasets = [d for d in options.get("datasets", ",".join(DATASETS)).split(",") if d]
        self.days_per_partition = int(options.get("daysPerPartition", "7"))
        self.groups = [int(g) for g in options.get("regionGroups", "").split(",") if g != ""]
        self.transport = options.get("transport", "")

    def partitions(self):
        parts, d = [], self.start
        while d <= self.end:
            last = min(d + timedelta(days=self.days_per_partition - 1), self.end)
            for ds in self.datasets:
                groups = self.groups if ds == "regional_intensity_generation_mix" and self.groups else [None]
                parts.append(_Range(ds, d, last, groups))
            d = last + timedelta(days=1)
        return parts

    def _fetch(self):
        if not self.transport:
            return lambda ds, day, g: file_transport(self.root, ds, day, g)
        module, _, fn = self.transport.rpartition(".")
        return getattr(importlib.import_module(module), fn)

    def read(self, partition: _Range):
        fetch = self._fetch()
        d = partition.first
        while d <= partition.last:
            for g in partition.groups:
                status, body, error = fetch(partition.dataset, d, g)
                yield (partition.dataset, d, g, status, body, error)
            d += timedelta(days=1)


@dataclass
class _Written(WriterCommitMessage):
    files: list[tuple[str, str]]


class FeedFilesWriter(DataSourceWriter):
    """Stores responses as the files that the reader expects, each task writing its own.

    Files lie under hidden names until all tasks are done.
    """

    def __init__(self, options: dict):
        self.root = options["path"]

    def write(self, rows: Iterator[Row]) -> _Written:
        files = []
        for r in rows:
            folder = os.path.join(self.root, r.dataset)
            os.makedirs(folder, exist_ok=True)
            hidden = os.path.join(folder, f".{uuid.uuid4().hex}")
            with open(hidden, "w", encoding="utf-8") as fh:
                fh.write(r.body)
            files.append((hidden, os.path.join(folder, response_file(r.batch_date, r.region_group))))
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        for message in filter(None, messages):
            for hidden, final in message.files:
                os.replace(hidden, final)

    def abort(self, messages: list[_Written | None]) -> None:
        for message in filter(None, messages):
            for hidden, _ in message.files:
                os.remove(hidden)


class FeedFiles(DataSource):
    """Fetched responses for a range of days, read and written in parallel (format name 'gridfeed')."""

    @classmethod
    def name(cls) -> str:
        return "gridfeed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedFilesReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return FeedFilesWriter(self.options)


#: Responses that a writing task holds at once, and the setting for it.  A body may take megabytes.
ROWS_HELD, ROWS_HELD_SETTING = 16, "spark.sql.execution.arrow.maxRecordsPerBatch"


def write_feed_files(responses: DataFrame, root: str) -> None:
    """Store responses (dataset, batch_date, region_group, body) under `root`, a folder that all executors share.

    A response replaces the stored one of its dataset, day and region group.
    """
    spark = responses.sparkSession
    spark.dataSource.register(FeedFiles)
    usual = spark.conf.get(ROWS_HELD_SETTING)
    spark.conf.set(ROWS_HELD_SETTING, str(ROWS_HELD))
    try:
        (responses.select("dataset", "batch_date", "region_group", "body")
         .write.format("gridfeed").option("path", root).mode("append").save())
    finally:
        spark.conf.set(ROWS_HELD_SETTING, usual)


def read_feed_files(spark: SparkSession, root: str, start: date, end: date, **options) -> DataFrame:
    """Responses for every dataset and day in [start, end] (empty when reversed)."""
    spark.dataSource.register(FeedFiles)
    if start > end:
        return spark.createDataFrame([], FEED_SCHEMA)
    opts = {"path": root, "start": start.isoformat(), "end": end.isoformat(),
            **{k: str(v) for k, v in options.items()}}
    return spark.read.format("gridfeed").options(**opts).load()


def read_json_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of day files {folder}/{dataset}/{YYYY-MM-DD}.json, each one JSON array.

    The dataset and day come from the file's path.  A file that is not a JSON
    array gives one row with a NULL position and the reason, so it is reported
    rather than lost.
    """
    files = (spark.read.text(f"{folder.rstrip('/')}/*/*.json", wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("path")))
    dataset = F.regexp_extract("path", r"/([^/]+)/[^/]+\.json$", 1)
    day = F.to_date(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})\.json$", 1))
    arr = F.try_variant_get(F.try_parse_json("value"), "$", "array<variant>")
    parsed = files.select(dataset.alias("dataset"), day.alias("batch_date"), arr.alias("arr"))
    records = parsed.select("dataset", "batch_date", F.posexplode("arr").alias("position", "element"))
    broken = parsed.where(F.col("arr").isNull()).select(
        "dataset", "batch_date", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("variant").alias("element"))
    return (records.withColumn("position", F.col("position").cast("int"))
            .unionByName(broken)
            .withColumn("region_group", F.lit(None).cast("int"))
            .withColumn("reason", F.when(F.col("position").isNull(), F.lit("not a JSON array"))))
