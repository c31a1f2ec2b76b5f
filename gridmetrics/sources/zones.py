"""Day-partitioned zones: raw records, validated records, rejects and staged rows.

Every write replaces only the days it carries (dynamic partition overwrite),
so reloading a day is idempotent and leaves other days untouched.  Raw,
validated and rejected zones also write one marker row per day processed, so
a day whose new content is empty still replaces its old content; readers
drop the markers.  Rejects are rare, so that zone marks only the days whose old
rejects must go.  The staged zone writes nothing for an empty day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmetrics.session import writes_spread


def write_days(df: DataFrame, path: str, partition_by: list[str],
               days: DataFrame | None = None) -> None:
    """Replace the partitions present in `df` (plus marker rows for `days`) under `path`."""
    out = df
    if days is not None:
        marker = days.select(*partition_by)
        for f in df.schema.fields:
            if f.name not in partition_by:
                marker = marker.withColumn(f.name, F.lit(None).cast(f.dataType))
        out = df.unionByName(marker.select(*df.columns))
    with writes_spread(df.sparkSession):
        (out.hint("rebalance", *partition_by).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def held_days(days: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Those of `days` that the zone under `path` holds: the only ones where emptiness replaces something."""
    spark = days.sparkSession
    if not exists(spark, path):
        return days.where(F.lit(False))
    held = read_days(spark, path, schema, None).select(*days.columns).distinct()
    same = [days[c].eqNullSafe(held[c]) for c in days.columns]
    return days.join(held, same, "left_semi").checkpoint(eager=True)  # read before the days are replaced


def read_days(spark: SparkSession, path: str, schema=None, marker_col: str | None = "position") -> DataFrame:
    """Read a zone, dropping marker rows."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    df = r.parquet(path)
    # Partition values come back typed by the declared schema or by inference; pin the keys.
    if "region_group" in df.columns:
        df = df.withColumn("region_group", F.col("region_group").cast("int"))
    if "batch_date" in df.columns:
        df = df.withColumn("batch_date", F.col("batch_date").cast("date"))
    return df.where(F.col(marker_col).isNotNull()) if marker_col else df


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
