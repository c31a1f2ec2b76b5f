"""Exact deduplication against a lasting index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.tables import keyed, read, stored
from gridmetrics.session import run_dir

INDEX_COLUMNS = "digest BINARY, keep_id BIGINT, group_size BIGINT"


class DigestIndex:
    """Digests of every text seen so far, kept in a table bucketed and sorted by digest.

    Opening a folder written in an earlier session continues that index.  The
    bucket count belongs to the folder: about one bucket per 100 million texts
    keeps a bucket near 5 GB.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX_COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            carried: tuple[str, ...] = ()) -> DataFrame:
        """Compare `docs` with the index and with each other, then add the new texts to the index.

        Returns one row per input row: `id_column`, keep_id, group_size, kept,
        text_sha256 and the columns `carried`.  Of equal new texts the row with the largest id stays; a text
        that an earlier batch brought keeps that batch's row, and group_size counts
        the copies in the batch that brought it.  Adding a batch again gives the
        same answer.  A null text equals the empty text.  Rows that repeat an id and
        its text share one answer; a group whose ids are all null keeps none.

        Texts are read and hashed once; only digests are shuffled.  Equal digests
        are combined before the shuffle, so the anti-join sees each text once.
        """
        digests = stored(docs.select(
            F.col(id_column).cast("long").alias("id"),
            F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256)).alias("digest"),
            *carried), "digests")
        groups = digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        new = groups.join(self.spark.table(self.table).select("digest").hint("merge"), "digest", "left_anti")
        (new.select("digest", "keep_id", "group_size").repartition(self.buckets, "digest")
            .sortWithinPartitions("digest").write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)
        # The plain files, without their buckets: adaptive execution can then split a digest that many rows share.
        known = self.spark.read.schema(INDEX_COLUMNS).parquet(self.path)
        return digests.join(known, "digest").select(
            F.col("id").alias(id_column), "keep_id", "group_size",
            F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"), *carried)


def drop_copies(docs: DataFrame, index: DigestIndex, in_files: bool = False) -> DataFrame:
    """`docs` without the rows whose text the index or another row already has; all columns stay.

    One row of each text stays, also if its id is null or belongs to other texts too.
    `in_files`: `docs` is read straight from files (see `keyed`).  Only keys and digests are
    compared; whole texts meet the stored list of rows to drop, which is small next to them.
    """
    rows, key = keyed(docs, in_files)
    found = stored(index.add(rows.select("doc_id", "text", key), carried=(key,)).select(
        key, "text_sha256", F.expr("doc_id <=> keep_id").alias("stays")), "copies")
    kept = found.where("stays").groupBy("text_sha256").agg(F.max(key).alias(key))
    dropped = stored(found.select(key).join(kept, key, "left_anti"), "dropped-copies")
    return rows.join(dropped, key, "left_anti").select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the row that stays for its text, compared through a new index."""
    return DigestIndex(spark, run_dir(spark, "digest-index")).add(read(spark, folder, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
