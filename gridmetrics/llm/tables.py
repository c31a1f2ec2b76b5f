"""Read tables, keep results between steps, and order text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.session import run_dir
from gridmetrics.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a folder that holds one Parquet file or folder per table."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder of the shared storage and read back.

    Later steps start from the written files: an executor that is lost costs
    only its own unfinished tasks, and nothing upstream runs twice.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it for as long as `df` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keyed(df: DataFrame, in_files: bool = False) -> tuple[DataFrame, str]:
    """`df` with a key of its own for each row, and that column's name; rows are found again if ids repeat or are null.

    Rows are stored with their keys.  If `in_files` says that `df` is a table read
    straight from Parquet files, a row's place there is its key and nothing is stored.
    """
    key = free_name(df, "row_key")
    if not in_files:
        return stored(df.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key
    path, number = free_name(df, "row_file"), free_name(df, "row_file_number")
    files = df.select(F.col("_metadata.file_path").alias(path)).distinct().withColumn(
        number, F.expr(f"row_number() OVER (ORDER BY {path})").cast("long"))
    rows = df.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(key))
    return rows.join(F.broadcast(files), path).select(  # one row for each file
        *(rows[c] for c in df.columns), (F.shiftleft(number, 40) + F.col(key)).alias(key)), key
