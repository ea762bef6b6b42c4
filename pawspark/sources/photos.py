"""Photo files as a manifest, matched to the declared uploads.

The files are listed with Spark's ``binaryFile`` source; only the path,
length and modification time are selected, so file contents are never read.
Files whose names start with '_' or '.' are skipped by the source; stored
photo names never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawspark.operators.feed import screen_uploads


def scan_images(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, path, file_bytes, modified_at) of every file in ``folder``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(folder).select("path", "length", "modificationTime"))
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "path",
                        F.col("length").alias("file_bytes"),
                        F.col("modificationTime").alias("modified_at"))


def match_photos(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join stored files to the uploads expected on disk (accepted ones).

    One row per accepted upload and per unexpected file: seq,
    original_name, mime_type, declared_bytes, file_name, file_bytes and a
    status: 'ok', 'size_mismatch', 'missing_file' or 'unexpected_file'.
    """
    expected = (screen_uploads(uploads).where(F.col("verdict") == "accepted")
                .join(uploads.select("seq", "original_name", "mime_type",
                                     F.col("size_bytes").alias("declared_bytes")), "seq")
                .select("seq", "original_name", "mime_type", "declared_bytes",
                        F.col("stored_name").alias("file_name")))
    joined = expected.join(files.select("file_name", "file_bytes"), "file_name", "full_outer")
    status = (F.when(F.col("seq").isNull(), "unexpected_file")
              .when(F.col("file_bytes").isNull(), "missing_file")
              .when(F.col("file_bytes") != F.col("declared_bytes"), "size_mismatch")
              .otherwise("ok"))
    return joined.select("seq", "original_name", "mime_type", "declared_bytes", "file_name",
                         "file_bytes", status.alias("status"))
