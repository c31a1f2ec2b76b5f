"""Tables written to a folder and read back, so each model is built once and reused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridmetrics.session import writes_spread

#: Half the size of Spark's default for the hexadecimal keys that fill most of a fact.
COMPRESSION = "zstd"


class Warehouse:
    """A folder of Parquet tables, one sub-folder per table.

    `write` replaces the table and returns it read back from storage: later
    steps then start from the stored files instead of recomputing the lineage,
    and Spark sees the stored size when it plans joins against the table.  The
    row count of each write is observed during the write itself (no second
    job) and kept in `row_counts`, a proven bound for broadcasting.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.row_counts: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: str | None = None,
              sort_by: list[str] | None = None, together: bool = False) -> DataFrame:
        """Replace table `name` with `df` and return it read back.

        `sort_by` orders rows within each written file (the table's natural
        order), which also helps Parquet compress and skip row groups.  `together`
        says that the rows of each partition are together and in order already.
        """
        columns = df.columns
        obs = Observation(f"rows of {name}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if partition_by:
            # Rebalance on the partition column so each day lands in few files whatever the
            # input layout (adaptive execution splits a hot day), then sort locally as the
            # partitioned writer needs.
            if not together:
                writer = writer.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *(sort_by or []))
            w = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
            with writes_spread(self.spark):
                w.partitionBy(partition_by).option("compression", COMPRESSION).parquet(self.path(name))
        else:
            if sort_by:
                writer = writer.sortWithinPartitions(*sort_by)
            writer.write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path(name))
        self.row_counts[name] = int(obs.get.get("rows", 0))
        return self.read(name, df.schema).select(*columns)

    def read(self, name: str, schema=None) -> DataFrame:
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(self.path(name))
