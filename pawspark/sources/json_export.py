"""Whole pet rows as JSON documents, NULLs kept as null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Zone-less timestamps are UTC wall time, written with milliseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def rows_as_json(df: DataFrame, key: str = "id") -> DataFrame:
    """(key, json): every column of each row as one JSON object."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": JSON_TIME_FORMAT,
               "timestampFormat": JSON_TIME_FORMAT}
    return df.select(F.col(key), F.to_json(F.struct(*df.columns), options).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write each row's JSON document as one line of text."""
    rows_as_json(df).select("json").write.mode("errorifexists").text(path)


def read_json_lines(spark, path: str, key: str = "id") -> DataFrame:
    docs = spark.read.text(path)
    return docs.select(F.get_json_object("value", f"$.{key}").cast("long").alias(key),
                       F.col("value").alias("json"))
