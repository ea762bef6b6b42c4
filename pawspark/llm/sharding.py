"""Shard a corpus into equal byte sizes with a k-d tree over document metadata.

Each split halves a node's bytes at the weighted median of its widest metadata
dimension, so a shard holds documents alike in crawl position, length, language
and source.  Medians are found by histograms that Spark sums and that narrow in
on the cut; the driver only sees a fixed number of buckets for each node.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawspark.operators.ordering import number_rows
from pawspark.session import staged

SHARDS = 8
BUCKETS = 1024
TOLERANCE = 1e-5        # of a node's bytes, by which a cut may miss its median
_TIE_BITS = 31
_SCALE = 2 ** 31 - 1


def _tied(code: Column) -> Column:
    """A dimension's code with a row hash below it, so that equal values can be parted."""
    return F.shiftleft(code.cast("long"), _TIE_BITS).bitwiseOR(F.col("tie"))


def _scaled(value: Column, low, high) -> Column:
    span = (high - low) if low is not None and high > low else 1
    return F.coalesce((value.cast("double") - (low or 0)) / span * _SCALE, F.lit(0.0))


def _metadata(docs: DataFrame, key: str, text: str, categories: list[str]) -> DataFrame:
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    narrow = staged(docs.select(
        F.col(key).alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.monotonically_increasing_id().alias("row"),
        *[F.shiftrightunsigned(F.xxhash64(F.col(f"`{c}`")), 33).alias(f"c{i}")
          for i, c in enumerate(categories)]), "shard-metadata")
    ends = narrow.agg(F.min("key"), F.max("key"), F.max("size")).first()
    tied = narrow.withColumn("tie", F.shiftrightunsigned(F.xxhash64("row"), 33))
    return tied.select("key", "size", "text_crc32", "row", F.array(
        _tied(_scaled(F.col("key"), ends[0], ends[1])),
        _tied(_scaled(F.log2("size"), 0.0, math.log2(ends[2] or 1))),
        *[_tied(F.col(f"c{i}")) for i in range(len(categories))]).alias("at"))


def _cuts(rows: DataFrame, parts: dict[int, int]) -> list[tuple[int, int, int]]:
    """(node, dimension, cut) for every node that still holds several parts."""
    dims = len(rows.select("at").first()["at"])
    ends = rows.where(F.col("node").isin(*[n for n, k in parts.items() if k > 1])).groupBy("node").agg(
        F.sum("size").alias("bytes"),
        *[f(F.col("at")[i]).alias(f"{n}{i}") for i in range(dims) for n, f in (("lo", F.min), ("hi", F.max))])
    open_, done = {}, []
    for r in ends.collect():
        dim = max(range(dims), key=lambda i: (r[f"hi{i}"] >> _TIE_BITS) - (r[f"lo{i}"] >> _TIE_BITS))
        want = r["bytes"] * (parts[r["node"]] // 2) / parts[r["node"]]
        open_[r["node"]] = [dim, r[f"lo{dim}"], r[f"hi{dim}"], want, r["bytes"]]
    while open_:
        spec = [(n, dim, lo, (hi - lo) // BUCKETS + 1) for n, (dim, lo, hi, _, _) in open_.items()]
        looking = rows.sparkSession.createDataFrame(spec, "node long, dim int, lo long, step long")
        value = F.get("at", F.col("dim"))
        sums: dict[int, dict[int, tuple[int, int]]] = {n: {} for n in open_}
        for r in (rows.join(F.broadcast(looking), "node")
                  .select("node", "size", value.alias("v"), "lo", "step").where("v >= lo")
                  .withColumn("b", F.expr("(v - lo) div step")).where(F.col("b") < BUCKETS)
                  .groupBy("node", "b").agg(F.sum("size").alias("s"), F.count("size").alias("n")).collect()):
            sums[r["node"]][r["b"]] = r["s"], r["n"]
        for n, dim, lo, step in spec:
            want, below = open_[n][3], 0
            for b in sorted(sums[n]):
                inside, documents = sums[n][b]
                if below + inside >= want:
                    break
                below += inside
            start = lo + b * step
            if step == 1 or documents == 1 or inside <= TOLERANCE * open_[n][4]:
                nearer = start if want - below < below + inside - want else start + step
                done.append((n, dim, nearer))
                del open_[n]
            else:
                open_[n] = [dim, start, start + step - 1, want - below, open_[n][4]]
    return done


def kd_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text",
              categories: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: key, size, text_crc32, shard and slot.

    A document's size is its UTF-8 bytes plus one.  Slots count from 0 within a
    shard.  NULL texts have no bytes; NULL keys and categories are values like
    any other; repeated rows are separate documents.
    """
    rows = _metadata(docs, key, text, list(categories)).withColumn("node", F.lit(0).cast("long"))
    parts = {0: shards} if rows.select("row").first() else {}
    first = {0: 0}
    while any(k > 1 for k in parts.values()):
        cuts = _cuts(rows, parts)
        split = rows.sparkSession.createDataFrame(
            [(n, d, c, 2 * n + 1) for n, d, c in cuts], "node long, dim int, cut long, child long")
        right = F.when(F.get("at", F.col("dim")) >= F.col("cut"), 1).otherwise(0)
        # One row for each node of this level of the tree.
        rows = (rows.join(F.broadcast(split), "node", "left")
                .withColumn("node", F.coalesce(F.col("child") + right, "node")).drop("dim", "cut", "child"))
        for n, _, _ in cuts:
            left = parts[n] // 2
            parts |= {2 * n + 1: left, 2 * n + 2: parts.pop(n) - left}
            first |= {2 * n + 1: first[n], 2 * n + 2: first[n] + left}
        parts = {n: k for n, k in parts.items()}
    leaves = rows.sparkSession.createDataFrame([(n, first[n]) for n in parts] or [(0, 0)],
                                               "node long, shard int")
    placed = number_rows(rows.join(F.broadcast(leaves), "node").drop("node", "at"),
                         [F.col("shard"), F.col("row")], "place")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    return placed.join(starts, "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard out of eight of near equal bytes, and its slot there."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return kd_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                                  "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
