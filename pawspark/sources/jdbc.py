"""The web application's relational database as a source and a sink.

Reads are split into id ranges.  Ids are sparse and skewed, so fixed-width
ranges (``partitionColumn``/``lowerBound``/``upperBound``) would leave some
tasks empty and others huge; instead the cut points are approximate
quantiles of the ids, and the ranges are written as explicit predicates
that cover every id exactly once (the first and last are open-ended).
Writes only ever append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawspark.schema import TABLES


def range_predicates(cuts: list[int], column: str = "id") -> list[str]:
    """WHERE clauses splitting ``column`` at sorted ``cuts``: each value
    matches exactly one clause, NULL included."""
    cuts = sorted(set(int(c) for c in cuts))
    if not cuts:
        return [f"{column} IS NOT NULL OR {column} IS NULL"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def id_cuts(ids: DataFrame, parts: int, column: str = "id") -> list[int]:
    """Cut points giving ``parts`` ranges of about equal row counts."""
    if parts <= 1:
        return []
    probs = [i / parts for i in range(1, parts)]
    return sorted(set(int(v) for v in ids.approxQuantile(column, probs, 0.01)))


def read_table(spark: SparkSession, url: str, table: str, parts: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read a stored table split into ``parts`` balanced id ranges, typed
    with its declared schema; a missing table fails at once."""
    props = dict(properties or {})
    ids = spark.read.jdbc(url, f"(SELECT id FROM {table}) ids", properties=props)
    preds = range_predicates(id_cuts(ids, parts))
    raw = spark.read.jdbc(url, table, predicates=preds, properties=props)
    schema = TABLES[table]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(df: DataFrame, url: str, table: str,
                 properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table; never overwrites or truncates."""
    df.write.mode("append").jdbc(url, table, properties=dict(properties or {}))
