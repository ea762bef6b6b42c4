"""Exact top-k search by inner product with a pivot-distance index.

Vectors become integers, floor(64 * x).  With one more component that gives all
indexed vectors the same length, the largest inner product is the smallest
distance.  Every vector is filed under its nearest pivot, in an annulus of its
distance to it.  The triangle inequality bounds how near an annulus can come to
a query: |d(query, pivot) - d(vector, pivot)| <= d(query, vector).  A query
first searches the annuli that may be nearest until they hold k vectors, and
then only those whose bound still reaches its k-th score.

The index's shape is a parameter (pivots and rings), so its summary is small at
any size; crowded annuli are cut into chunks that separate tasks search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawspark.session import staged

SCALE = 64
PIVOTS, RINGS = 16, 4
CHUNK = 4096            # vectors, and queries, that one task compares at a time
K = 20


def integer_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, v): floor(64 * x) of the vectors that are whole; others are left out."""
    x = F.col(vector)
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return rows.where(x.isNotNull() & ~bad).select(
        F.col(key).cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("double")).alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros, which add nothing to an inner product."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _distances(m: np.ndarray, pivots: np.ndarray, length: float, indexed: bool) -> np.ndarray:
    """Distances to the pivots, with the component that levels lengths; queries have 0 there."""
    own = (m ** 2).sum(axis=1)
    level = lambda norms: np.sqrt(np.maximum(0, length - norms))
    extra = (level(own) if indexed else np.zeros(len(m)))[:, None] - level((pivots ** 2).sum(axis=1))
    apart = own[:, None] + (pivots ** 2).sum(axis=1) - 2 * m @ pivots.T
    return np.sqrt(np.maximum(0, apart + extra ** 2))


def _nearest_scores(queries: pd.DataFrame, vectors: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """The k best vectors of a chunk for each query, among those that reach its least score."""
    vectors = vectors.sort_values("vec_id")
    ids = vectors["vec_id"].to_numpy()
    scores = _matrix(queries["q"], width) @ _matrix(vectors["v"], width).T
    own = queries["query_id"].to_numpy()[:, None] == ids
    # One number orders by score and then by smaller id.
    order = np.where(own, -np.inf, scores) * len(ids) - np.arange(len(ids))
    most = min(k, len(ids))
    top = np.argpartition(-order, most - 1, axis=1)[:, :most] if most else np.empty((len(own), 0), int)
    row = np.repeat(np.arange(len(own)), most)
    col = top.ravel()
    keep = ~own[row, col] & (scores[row, col] >= queries["least"].to_numpy()[row])
    row, col = row[keep], col[keep]
    return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[row], "vec_id": ids[col],
                         "score": scores[row, col].astype(np.int64)})


def _search(visits: DataFrame, queries: DataFrame, index: DataFrame, width: int, k: int) -> DataFrame:
    """Compare each query with the annuli it visits, chunk by chunk."""
    sizes = index.groupBy("cell").agg((F.max("chunk") + 1).alias("chunks"))
    asked = (visits.join(sizes, "cell").join(queries, "query_id")
             .select("cell", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
                     F.col("block"), "query_id", "q", "least"))
    blocks = asked.select("cell", "chunk", "block").distinct()
    held = index.join(blocks, ["cell", "chunk"]).select(
        F.col("cell").alias("c"), F.col("chunk").alias("h"), F.col("block").alias("b"), "vec_id", "v")

    def compare(some: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        return _nearest_scores(some, vectors, width, k)

    return (asked.groupBy("cell", "chunk", "block").cogroup(held.groupBy("c", "h", "b"))
            .applyInPandas(compare, "query_id long, vec_id long, score long"))


def top_k(rows: DataFrame, queries: DataFrame, k: int = K, key: str = "vec_id",
          vector: str = "embedding", pivots: int = PIVOTS, rings: int = RINGS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of every query.

    Equal scores go to the smaller id; a query's own id is no candidate.  Rows
    whose vector is NULL or holds NULL or non-finite components take no part;
    vectors of different lengths count as padded with zeros.  Fewer candidates
    than k are all returned.  A query id that repeats is asked once, with its least
    vector; other rows of one id are candidates of their own.
    """
    spark = rows.sparkSession
    vectors = staged(integer_vectors(rows, key, vector), "integer-vectors")
    asked = (integer_vectors(queries, key, vector).groupBy(F.col("vec_id").alias("query_id"))
             .agg(F.min("v").alias("q")))
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    shape = vectors.agg(F.max(F.size("v")), F.max(norm), F.count("*")).first()
    if not shape[2] or not shape[0]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, length = shape[0], shape[1]
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    centres = np.unique(_matrix(sample["v"], width), axis=0)

    def nearest(v: pd.Series) -> pd.DataFrame:
        d = _distances(_matrix(v, width), centres, length, True)
        return pd.DataFrame({"pivot": d.argmin(axis=1), "distance": d.min(axis=1)})

    filed = staged(vectors.withColumn("p", F.pandas_udf(nearest, "pivot int, distance double")("v"))
                   .select("vec_id", "v", "p.*"), "pivot-distances")
    cuts = filed.groupBy("pivot").agg(F.percentile_approx(
        "distance", [i / rings for i in range(1, rings)] or [0.5]).alias("cuts"))
    ringed = (filed.join(F.broadcast(cuts), "pivot")
              .withColumn("cell", F.col("pivot") * rings + F.size(F.filter("cuts", lambda c: c < F.col("distance")))))
    cells = ringed.groupBy("cell", "pivot").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("*").alias("n")).toPandas()
    chunks = spark.createDataFrame([(int(c), -(-int(n) // CHUNK)) for c, n in zip(cells["cell"], cells["n"])],
                                   "cell int, chunks int")
    index = staged(ringed.join(F.broadcast(chunks), "cell").select(
        "cell", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int").alias("chunk"), "vec_id", "v"), "pivot-index")

    def bounds(q: pd.Series) -> pd.Series:
        """For every annulus, the largest score that the triangle inequality allows."""
        m = _matrix(q, width)
        d = _distances(m, centres, length, False)[:, cells["pivot"].to_numpy()]
        gap = np.maximum(0, np.maximum(d - cells["high"].to_numpy(), cells["low"].to_numpy() - d) - 1e-6)
        return pd.Series(list(((m ** 2).sum(axis=1)[:, None] + length - gap ** 2) / 2 + 1e-3))

    count = asked.count()
    blocks = -(-count // CHUNK) or 1
    asked = staged(asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
                   .withColumn("most", F.pandas_udf(bounds, "array<double>")("q")), "queries")
    each = asked.select("query_id", F.posexplode("most").alias("i", "most"))
    names = spark.createDataFrame([(i, int(c), int(n)) for i, (c, n) in enumerate(zip(cells["cell"], cells["n"]))],
                                  "i int, cell int, n long")
    nearest_first = Window.partitionBy("query_id").orderBy(F.col("most").desc(), "cell").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = staged(each.join(F.broadcast(names), "i").withColumn(
        "before", F.coalesce(F.sum("n").over(nearest_first), F.lit(0))), "annuli")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")

    first = ranked.where(F.col("before") <= k)  # k others, the query itself aside
    found = staged(_search(first.select("query_id", "cell"), asked.drop("most").withColumn(
        "least", F.lit(float("-inf"))), index, width, k), "first-scores")
    reached = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(
        "query_id", F.col("score").cast("double").alias("least"))
    known = staged(asked.drop("most").join(reached, "query_id", "left").fillna(float("-inf"), ["least"]), "reached")
    rest = (ranked.where(F.col("before") > k).join(known.select("query_id", "least"), "query_id")
            .where(F.col("most") >= F.col("least")).select("query_id", "cell"))
    everything = found.unionByName(_search(rest, known, index, width, k))
    return (everything.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(rows, rows.where(F.col("vec_id") % 20 == 0))
