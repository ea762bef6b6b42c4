"""Writing job output under the shared work folder and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written rows."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
