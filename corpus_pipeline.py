"""Prepare a training corpus: filter, deduplicate, mix and pack the documents, stage by stage.

Every stage takes its documents as a table read straight from files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.llm import exact, mixing, packing, simhash, toxicity
from gridmetrics.llm.tables import read, stored
from gridmetrics.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold of their language; fitted on the labelled documents of `folder`."""
    return toxicity.drop_toxic(docs, toxicity.fit(read(spark, folder, "documents"), read(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    return exact.drop_copies(docs, exact.DigestIndex(spark, run_dir(spark, "digest-index")), in_files=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, in_files=True)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks: none, once or twice."""
    return mixing.mixed_documents(docs, in_files=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' token ids, laid out in training sequences."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; each stage's result is stored before the next one reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
