"""Which fields and JSON types the feed really sends, to spot drift that validation coerces or drops."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.plans import ingest

FIELDS = "dataset string, path string, json_type string, occurrences long, first_day date, last_day date"
JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def json_values(value: Any) -> Iterator[tuple[str, str]]:
    """Path and JSON type of a value and of everything nested in it, however deep."""
    open_ = [("$", value)]
    while open_:
        path, value = open_.pop()
        yield path, JSON_TYPES[type(value)]
        if isinstance(value, dict):
            open_ += ((f"{path}.{key}", v) for key, v in value.items())
        elif isinstance(value, list):
            open_ += ((f"{path}[]", v) for v in value)


def feed_field_profile(feed: DataFrame) -> DataFrame:
    """Occurrences of each path and type in the records of each day's chosen fetch, with the first and last day.

    Tasks count where the records are, so only a few rows of each task are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str, str], list] = {}
        for batch in batches:
            for dataset, day, record in zip(*(c.to_pylist() for c in batch.columns)):
                for path, kind in json_values(json.loads(record)):
                    held = seen.setdefault((dataset, path, kind), [0, day, day])
                    held[0] += 1
                    held[1:] = min(held[1], day), max(held[2], day)
        columns = zip(*((*k, *v) for k, v in seen.items())) if seen else [()] * 6
        types = pa.string(), pa.string(), pa.string(), pa.int64(), pa.date32(), pa.date32()
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                              ["dataset", "path", "json_type", "occurrences", "first_day", "last_day"])

    records = ingest.ingest_feed_days(feed).select("dataset", "batch_date", "record")
    return records.mapInArrow(count, FIELDS).groupBy("dataset", "path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
