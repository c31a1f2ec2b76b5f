"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Partitions up to which Spark writes rows straight to a shuffle's files instead of collecting them in memory.
DIRECT_PARTITIONS = 200


def first_row_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per `keys`: the row whose `order` columns sort first (ascending, NULLs last).

    Written as row_number() = 1 so that Catalyst adds a group limit before the
    window's shuffle: each task keeps only its first row per key.  That limit sorts
    its input, and one file may hold many millions of rows in few bytes, so rows are
    rebalanced by the first key before, into partitions of bounded size however large
    the table is, and into so few that the tasks which read those files hold no rows.
    Columns not in `order` do not take part in the choice.
    """
    # A column of its own: partitions by the key itself would serve the window too, and so could not be split.
    rows = (df.withColumn("__part", F.pmod(F.hash(keys[0]), F.lit(1 << 14)).cast("smallint"))
            .hint("rebalance", DIRECT_PARTITIONS, "__part").drop("__part"))
    w = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in order])
    return (rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
              .drop("__rn"))
