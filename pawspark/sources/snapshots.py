"""Published table snapshots: pets and adoptions change together, atomically.

A batch writes its tables under ``<target>/batches/<id>/``, then a small
metadata table (row counts and last issued ids), and only then its commit
marker ``<target>/commits/batch_id=<id>``.  Readers take the newest
committed batch, so a batch that stops half way is never seen; publishing a
batch whose marker exists does nothing.  Nothing that a reader may be
reading is overwritten: an uncommitted batch folder is only rewritten by a
retry of that same batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawspark.schema import TABLES


COMMIT = "stream string, stream_batch long"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _commits(spark: SparkSession, target: str) -> DataFrame | None:
    return read_if_there(spark, f"{target}/commits", f"{COMMIT}, batch_id long")


def is_committed(spark: SparkSession, target: str, batch_id: int) -> bool:
    commits = _commits(spark, target)
    return commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty()


def has_applied(spark: SparkSession, target: str, stream: str, stream_batch: int) -> bool:
    """Whether a published batch already holds this micro-batch of this stream."""
    commits = _commits(spark, target)
    return commits is not None and not commits.where(
        (F.col("stream") == stream) & (F.col("stream_batch") == stream_batch)).isEmpty()


def latest_batch(spark: SparkSession, target: str) -> int | None:
    commits = _commits(spark, target)
    if commits is None:
        return None
    return commits.agg(F.max("batch_id")).first()[0]


def batch_dir(target: str, batch_id: int) -> str:
    return f"{target}/batches/{batch_id}"


def read_snapshot(spark: SparkSession, target: str, name: str,
                  batch_id: int | None = None) -> DataFrame:
    """A table of the newest committed batch (or of ``batch_id``)."""
    batch_id = latest_batch(spark, target) if batch_id is None else batch_id
    if batch_id is None:
        raise FileNotFoundError(f"no committed batch under {target}")
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{batch_dir(target, batch_id)}/{name}.parquet")


def read_meta(spark: SparkSession, target: str, batch_id: int | None = None) -> dict:
    """{table_name: (row_count, last_id)} of a committed batch."""
    batch_id = latest_batch(spark, target) if batch_id is None else batch_id
    if batch_id is None:
        return {}
    rows = spark.read.parquet(f"{batch_dir(target, batch_id)}/_meta").collect()
    return {r["table_name"]: (r["row_count"], r["last_id"]) for r in rows}


def publish(spark: SparkSession, target: str, batch_id: int, tables: dict[str, DataFrame],
            last_ids: dict[str, int], source: tuple[str, int] | None = None) -> bool:
    """Write ``tables`` as batch ``batch_id`` and commit it; False if the
    batch was already committed (nothing is written then).

    ``last_ids`` names the highest id ever issued for each table, rows deleted
    since included, so that no id is used again.  ``source`` is the stream and
    its micro-batch that the tables come from.
    """
    if is_committed(spark, target, batch_id):
        return False
    base = batch_dir(target, batch_id)
    counts = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}.parquet")
        counts[name] = spark.read.parquet(f"{base}/{name}.parquet").count()
    meta = spark.createDataFrame(
        [(n, counts[n], last_ids[n]) for n in tables],
        "table_name string, row_count long, last_id long")
    meta.coalesce(1).write.mode("overwrite").parquet(f"{base}/_meta")
    spark.createDataFrame([source or (None, None)], COMMIT).coalesce(1).write.mode(
        "overwrite").parquet(f"{target}/commits/batch_id={batch_id}")
    return True
