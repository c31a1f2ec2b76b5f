"""Import staged Parquet files whose column types drift from file to file.

Files written by a tool that infers types per file may hold a measure as
int64 one day, double the next and an all-null column another.  Spark cannot
read such files together, so the files are grouped by their physical schema,
each group is read on its own and cast to the declared schema, and the groups
are unioned.  Only footers are read on the driver; the data is read by tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def list_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[str]:
    """Data files under a folder, recursively, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(path, True)
    out = []
    while it.hasNext():
        p = it.next().getPath().toString()
        name = p.rsplit("/", 1)[-1]
        if p.endswith(suffix) and not name.startswith(("_", ".")):
            out.append(p)
    return sorted(out)


def _converted(name: str, held: T.DataType, wanted: T.DataType) -> Column:
    """A column in its declared type; a fraction in a column declared as whole numbers fails the read."""
    c = F.col(f"`{name}`")
    if not (isinstance(held, T.FractionalType) and isinstance(wanted, T.IntegralType)):
        return c.cast(wanted)
    lost = F.raise_error(F.concat(F.lit(f"{name} is declared as whole numbers but holds "), c.cast("string")))
    return F.when(c.isNull() | (c == F.floor(c)), c.cast(wanted)).otherwise(lost.cast(wanted))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    present = {f.name: f for f in df.schema.fields}
    for f in schema.fields:
        if f.name in present and not isinstance(present[f.name].dataType, T.NullType):
            cols.append(_converted(f.name, present[f.name].dataType, f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_drifted_parquet(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All Parquet files under `folder`, each conformed to `schema`, as one DataFrame."""
    groups: dict[str, list[str]] = {}
    for path in list_files(spark, folder):
        key = spark.read.parquet(path).schema.json()
        groups.setdefault(key, []).append(path)
    out = spark.createDataFrame([], schema)
    for paths in groups.values():
        part = spark.read.option("basePath", folder).parquet(*paths)
        out = out.unionByName(_conform(part, schema))
    return out
