"""Labelled documents for fitting classifiers, and which documents are held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in HELD_OUT_PARTS never takes part in fitting.
HELD_OUT_PARTS = 5
#: Labels that are sent to every task at most.
MOST_SENT = 10_000_000


def held_out(id_column: str = "doc_id") -> Column:
    """True for documents that no classifier learns from."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(HELD_OUT_PARTS)) == 0


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """All rows of `docs` that a classifier may learn from, with the label as `y`.

    Rows that are held out or whose id or label is null are left out.
    """
    known = _known(labels, label)
    # Two numbers a row; sending them spares shuffling every text.
    return docs.join(F.broadcast(known) if labels.count() <= MOST_SENT else known, "doc_id")


def _known(labels: DataFrame, label: str) -> DataFrame:
    rows = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).cast("int").alias("y"))
    return rows.dropDuplicates(["doc_id"])


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int, seed: int = 5) -> DataFrame:
    """At most `most` labelled rows of `docs` for fitting, the same ones in every run, with the label as `y`.

    Rows that are held out or whose id or label is null are left out.
    """
    chosen = _known(labels, label).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id")  # `most` rows of two numbers
