"""Create the shelter tables where missing and seed only those just created."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawspark.schema import STORED_TABLES, TABLES
from pawspark.sources.tables import table_path


def bootstrap(spark: SparkSession, target: str,
              seeds: dict[str, DataFrame | None]) -> DataFrame:
    """Create users, pets and adoptions under ``target`` if absent.

    A missing table is written with its schema and its seed rows; an
    existing one is left untouched (save mode 'ignore'), so a second run is
    a no-op.  Returns (table_name, row_count) after the run.
    """
    counts = []
    for name in STORED_TABLES:
        schema = TABLES[name]
        seed = seeds.get(name)
        rows = (seed.select(*schema.names) if seed is not None
                else spark.createDataFrame([], schema))
        path = table_path(target, name)
        rows.write.mode("ignore").parquet(path)
        counts.append((name, spark.read.schema(schema).parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")
