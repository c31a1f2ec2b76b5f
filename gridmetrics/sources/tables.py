"""Read the loaded raw tables and the fetched feed responses with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmetrics import schemas


def table_path(source_dir: str, name: str) -> str:
    """Location of table `name` under a folder of one Parquet file or folder per table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table by name with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three loaded raw tables, keyed by name."""
    return {n: read_table(spark, source_dir, n)
            for n in ("raw_national_intensity", "raw_generation", "raw_regional")}
