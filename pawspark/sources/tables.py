"""Typed scans of the shelter's tables and writes of new table versions.

A table lives at ``<root>/<name>.parquet`` (one file or a folder of files).
Every scan names its schema, so a missing table fails at once instead of
yielding nothing, and a type drift is caught at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawspark.schema import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; fails if the path is missing."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Write a table version as Parquet; never overwrites unless asked."""
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path
