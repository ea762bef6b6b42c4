"""Order-dependent building blocks that stay parallel at any size.

Spark evaluates a window without PARTITION BY, a global ``row_number`` or a
running value over a whole table in one task.  These helpers give the same
results with range partitioning, per-partition work and small tables of
per-partition totals that are broadcast back (their size is bounded by the
partition or bucket count, not by the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawspark.session import staged

# created_at descending with NULL first, then id descending (a total order).
NEWEST_FIRST = [("created_at", True, True), ("id", True, False)]


def newest_first_order() -> list[Column]:
    return order_columns(NEWEST_FIRST)


def newest_first(df: DataFrame) -> DataFrame:
    """Sort newest first: created_at descending with NULL first, then id."""
    return df.orderBy(*newest_first_order())


def order_columns(spec: list[tuple[str, bool, bool]]) -> list[Column]:
    out = []
    for name, desc, nulls_first in spec:
        c = F.col(name)
        if desc:
            out.append(c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
        else:
            out.append(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
    return out


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``name`` = the 0-based 64-bit position of each row in ``order``.

    Spark's range sort spreads the rows; each row then knows its place inside
    its partition, and a table with one offset per partition adds what came
    before.  The sorted rows are written once, so places never change.  Rows
    that tie in ``order`` get different positions.
    """
    low = F.lit((1 << 33) - 1)
    placed = staged(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()),
                    "ordered").withColumn("_part", F.shiftright("_at", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_at").bitwiseAND(low))
            .drop("_part", "_at", "_offset"))


def global_rank(df: DataFrame, spec: list[tuple[str, bool, bool]], name: str = "rank") -> DataFrame:
    """Number rows 1..n (64-bit) in the order ``spec`` names.

    ``spec`` lists (column, descending, nulls_first) and should end with a
    unique key.
    """
    return number_rows(df, order_columns(spec), name).withColumn(name, F.col(name) + 1)


def assign_ids(df: DataFrame, order_col: str, start: int, name: str = "id") -> DataFrame:
    """New keys ``start + 1, start + 2, ...`` in order of a unique column."""
    ranked = number_rows(df, [F.col(order_col)], "_rank")
    return ranked.withColumn(name, F.lit(start + 1).cast("long") + F.col("_rank")).drop("_rank")


def _in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """Rows sorted by ``order`` and written once, with ``_b``, the number of their range.

    The ranges are the partitions of Spark's range sort, cut where the rows are, so
    they hold about as many rows each however the values are spread.
    """
    return staged(df.orderBy(*order).withColumn("_b", F.spark_partition_id()), "ranges")


def prior_max(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """``out`` = max of ``value_col`` over rows with a lower ``order_col``.

    A running maximum over the whole table, split into ranges of the order:
    within a range a window computes it; across ranges a table of one maximum
    per range supplies what came before.  ``order_col`` must be unique.
    """
    b = _in_ranges(df, order_col)
    local = Window.partitionBy("_b").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    per_range = b.groupBy("_b").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_b", F.max("_bmax").over(earlier).alias("_carry"))
    return (b.withColumn("_local", F.max(value_col).over(local))
            .join(F.broadcast(carry), "_b", "left")
            .withColumn(out, F.greatest("_local", "_carry"))
            .drop("_b", "_local", "_carry"))


def last_values_before(df: DataFrame, key: str, order_col: str, values: dict[str, str]) -> DataFrame:
    """For each column named in ``values``, its last non-NULL value before the row within its key.

    ``values`` maps columns to the names of the new ones.  "Before" is by ``order_col``
    (unique within a key).  Rows are cut into ranges of key and order, so a hot key
    spreads over many: a window finds the last value inside the row's range, and a
    small table with one entry per key and range carries the last value of earlier ranges.
    """
    b = _in_ranges(df, key, order_col)
    local = Window.partitionBy(key, "_b").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    ends = b.groupBy(key, "_b").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_col))).alias(f"_end_{c}") for c in values])
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = ends.select(key, "_b", *[
        F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in values])
    found = b.withColumns({f"_local_{c}": F.last(c, ignorenulls=True).over(local) for c in values})
    return (found.join(carry, [key, "_b"], "left")
            .withColumns({out: F.coalesce(f"_local_{c}", f"_carry_{c}") for c, out in values.items()})
            .drop("_b", *[f"_{kind}_{c}" for c in values for kind in ("local", "carry")]))


def last_before(df: DataFrame, key: str, order_col: str, value_col: str, out: str) -> DataFrame:
    """``out`` = the last non-NULL ``value_col`` before each row of its key."""
    return last_values_before(df, key, order_col, {value_col: out})


def number_within(df: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """``name`` = 1, 2, ... within each ``key`` (never NULL) by ``order``.

    All rows are numbered by key and order, then each key's first number is taken
    off, so no task has to hold a hot key.
    """
    placed = number_rows(df, [F.col(key), *order], "_no")
    firsts = placed.groupBy(F.col(key).alias("_key")).agg(F.min("_no").alias("_first"))
    return (placed.join(firsts, F.col(key) == F.col("_key"))
            .withColumn(name, F.col("_no") - F.col("_first") + 1).drop("_key", "_no", "_first"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first k rows of each group with their rank 1..k.

    The filter on the row number lets Spark cut every group to k rows inside
    each map task before the shuffle, so a hot group arrives pre-reduced.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def dedup_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, where rows that share a key are exact copies."""
    return df.dropDuplicates(list(keys))
