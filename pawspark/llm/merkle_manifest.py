"""Merkle trees over a dataset's rows, with a membership proof for every row.

A group's rows, in key order, are the leaves of one tree; the groups' roots are the
leaves of a last tree.  On each level every ``fanout`` consecutive nodes become the
digest of their digests, until one is left.

The trees are stored by content: a record maps a node's digest to the nodes ``SPAN``
levels below it, each with its siblings on the way.  Every such node has a row of its
own, so no row grows with the tree.  Equal subtrees share a record.
A row's proof is found by descending from the root: the digits of the row's rank
choose the next node in each record, the siblings on the way are collected, and the
path is turned round at the end, so that it leads from the row to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawspark.operators.ordering import number_rows
from pawspark.session import staged

FANOUT = 2
SPAN = 10               # levels in a record, which holds at most FANOUT ** SPAN nodes
_PATH = "array<struct<before string, after string>>"
_RECORD = f"tree long, block long, digest string, digit long, node string, path {_PATH}"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: ``-`` for NULL, else the value's UTF-8 length, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _fold(nodes: list[str], levels: int | None, fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The digest above ``nodes`` and each node's siblings, level by level from the top.

    Goes up ``levels`` levels, or with None until one node is left.
    """
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    width = 1               # nodes below each node of the present level
    while levels or (levels is None and len(nodes) > 1):
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        siblings = [("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))]
        for i, path in enumerate(paths):
            path.append(siblings[i // width])
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        width *= fanout
        levels = levels and levels - 1
    for path in paths:
        path.reverse()
    return nodes[0], paths


def _records(batches: Iterator[pd.DataFrame], span: int, fanout: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for tree, block, only, nodes in batch.itertuples(index=False):
            digest, paths = _fold(list(nodes), None if only else span, fanout)
            yield pd.DataFrame({"tree": tree, "block": block, "digest": digest, "digit": range(len(nodes)), "node": nodes,
                                "path": [[{"before": b, "after": a} for b, a in path] for path in paths]})


def build_trees(leaves: DataFrame, fanout: int = FANOUT, span: int = SPAN) -> tuple[DataFrame, list[DataFrame]]:
    """Fold ``leaves`` (tree, rank from 0, node) into one root for each tree.

    Returns (tree, digest) of the roots and the records of every ``span`` levels,
    the lowest first.  Each record is made in one task from at most ``fanout ** span``
    nodes, so a tree of any size spreads over tasks.
    """
    wide, stores = fanout ** span, []
    level = leaves
    while True:
        # One row for each tree, broadcast: a join by tree would bring a whole tree to one task.
        last = F.broadcast(level.groupBy("tree").agg(F.max("rank").alias("last")))
        blocks = (level.withColumn("block", F.expr(f"rank div {wide}")).groupBy("tree", "block")
                  .agg(F.sort_array(F.collect_list(F.struct("rank", "node")))["node"].alias("nodes"))
                  .join(last, "tree").select("tree", "block", (F.col("last") < wide).alias("only"), "nodes"))
        stores.append(staged(blocks.mapInPandas(partial(_records, span=span, fanout=fanout), _RECORD), "digest-records"))
        level = stores[-1].where("digit = 0").select("tree", F.col("block").alias("rank"), F.col("digest").alias("node"))
        if level.where("rank > 0").isEmpty():
            return level.select("tree", F.col("node").alias("digest")), stores


def descend(requests: DataFrame, stores: list[DataFrame], fanout: int = FANOUT, span: int = SPAN) -> DataFrame:
    """Follow each request (rank, node: its tree's root, path: what lies above it) down to its leaf.

    ``node`` becomes the leaf's digest; ``path`` gets the siblings met, topmost first.
    """
    wide = fanout ** span
    for height in reversed(range(len(stores))):
        entries = stores[height].dropDuplicates(["digest", "digit"]).select(
            F.col("digest").alias("node"), "digit", F.col("node").alias("next"), F.col("path").alias("more"))
        at = requests.withColumn("digit", F.expr(f"rank div {wide ** height}L % {wide}"))
        requests = (at.join(entries, ["node", "digit"]).withColumn("path", F.concat("path", "more"))
                    .drop("node", "digit", "more").withColumnRenamed("next", "node"))
    return requests


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path, leaf first, lead to."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256))


def membership_proofs(rows: DataFrame, group: str, key: str, leaf: str, fanout: int = FANOUT,
                      span: int = SPAN) -> DataFrame:
    """``rows`` with subroot, root and path, the siblings from the row up to the root.

    Within a group (NULL is one, and the first) leaves stand in the order of ``key``, NULL first;
    rows that share a key stand in the order of their digests, so repeated rows are
    equal leaves side by side.  Columns of these names are replaced; others stay.
    An empty table gives no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    row = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(group).alias("group"),
                      F.col(key).alias("key"), F.col(leaf).alias("node"))
    placed = number_rows(row, [F.col(c).asc_nulls_first() for c in ("group", "key", "node")], "at")
    sizes = placed.groupBy("group").agg(F.min("at").alias("first"))
    # One row for each group reaches this window.
    trees = staged(sizes.withColumn("tree", F.row_number().over(Window.orderBy("first")).cast("long") - 1), "digest-trees")
    leaves = (placed.join(trees, placed["group"].eqNullSafe(trees["group"]))
              .select("row", "tree", (F.col("at") - F.col("first")).alias("rank"), "node"))
    subroots, stores = build_trees(leaves.select("tree", "rank", "node"), fanout, span)
    top, top_stores = build_trees(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"),
                                                  F.col("digest").alias("node")), fanout, span)
    whole = top.first()     # one digest; None for an empty table
    whole = F.lit(whole and whole["digest"]).cast("string")
    from_root = subroots.select("tree", F.col("tree").alias("rank"), whole.alias("root"), whole.alias("node"),
                                F.array().cast(_PATH).alias("path"))
    groups = descend(from_root, top_stores, fanout, span).select("tree", "root", F.col("node").alias("subroot"), "path")
    requests = leaves.drop("node").join(F.broadcast(groups), "tree").withColumn("node", F.col("subroot"))
    found = descend(requests, stores, fanout, span)
    return found.select("row.*", "subroot", "root", F.reverse("path").alias("path"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the manifest, and whether its row still leads to the root.

    For every seventh document or so, by the CRC of its id, the check is made on a
    row whose n_chars is one too high; only those may fail.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    digest = lambda n_chars: row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
                         F.when(tampered, digest(F.col("n_chars") + 1)).alias("other"))
    proven = membership_proofs(leaves, "lang", "doc_id", "leaf")
    siblings = F.array_join(F.transform("path", lambda at: F.concat(at["before"], at["after"])), "")
    return (proven.withColumn("folded_root", fold_path(F.coalesce("other", "leaf"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
