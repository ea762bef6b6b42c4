"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is set where more than half of the document's
word-shingle hashes have it.  Two fingerprints are linked when they differ in
at most ``radius`` bits, and linked fingerprints form groups.

Finding the links: cut the 64 bits into ``radius + 1`` pieces.  Two linked
fingerprints agree in at least one piece, so each piece value is a shard, and
every link lies inside some shard.  A task keeps the fingerprints of one shard
in a BK-tree (children keyed by their Hamming distance to the parent) and
follows only edges within the radius.  A shard with too many fingerprints is
cut again by pieces of its remaining bits; distinct fingerprints that share all
but n bits number at most 2**n, so this always ends, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawspark.llm.expressions import free_name
from pawspark.operators.components import connected_components
from pawspark.session import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
SHARD_LIMIT = 4096
_SEED = 42
_ALL = (1 << 64) - 1


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _fingerprint(text: bytes | None, words_per_shingle: int, chunk: int = 1 << 16) -> int:
    """SimHash of one text; bytes.lower and bytes.split treat only ASCII letters and spaces."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    ones, total = np.zeros(64, np.int64), 0
    while hashes := list(islice(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), chunk)):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def simhash(text: str, shingle_words: int = SHINGLE_WORDS):
    """64-bit fingerprint column (BIGINT) of a text column; no words give 0."""
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(batch, "long")(F.col(text).cast("binary"))


class BKTree:
    """Distinct integers arranged so that a search follows only near branches."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        pending = [self.root]
        while pending:
            held, children = pending.pop()
            distance = (held ^ value).bit_count()
            if distance <= radius:
                yield held
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    pending.append(children[edge])


def _shard_links(prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the shard's groups: at most one fewer than it has members."""
    group = {p: p for p in prints}

    def top(p: int) -> int:
        while group[p] != p:
            group[p] = group[group[p]]
            p = group[p]
        return p

    tree = BKTree(prints[0])
    for p in prints[1:]:
        for near in tree.within(p, radius):
            a, b = top(p), top(near)
            if a != b:
                group[max(a, b)] = min(a, b)
                yield p, near
        tree.add(p)


def _links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Search each shard; rows arrive sorted, so a shard ends where its key changes."""
    shard, prints = None, []

    def flush() -> pd.DataFrame:
        pairs = list(_shard_links(prints, radius)) if prints else []
        signed = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame(signed, columns=["a", "b"])

    for batch in batches:
        out = []
        for mask, bits, value in zip(batch["mask"].tolist(), batch["bits"].tolist(),
                                     batch["fp"].to_numpy(np.int64).view(np.uint64).tolist()):
            if (mask, bits) != shard:
                out.append(flush())
                shard, prints = (mask, bits), []
            prints.append(value)
        if out:
            yield pd.concat(out)
    yield flush()


def _finer(fixed: int, radius: int) -> list[int]:
    """Masks that each add one of ``radius + 1`` pieces of the bits not yet fixed."""
    free = [b for b in range(64) if not fixed >> b & 1]
    return [fixed | sum(1 << b for b in piece.tolist()) for piece in np.array_split(free, radius + 1)]


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS,
                      shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` at most ``radius`` bits apart."""
    shard_limit = max(shard_limit, 2 ** (radius + 1))  # beyond it, bits remain to cut by
    whole = F.array(*[F.lit(_signed(m)) for m in _finer(0, radius)])
    masked, found = prints.select(F.explode(whole).alias("mask"), "fp"), None
    while masked is not None:
        keyed = masked.withColumn("bits", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "bits").agg(F.count("fp").alias("n")).where("n > 1")
        level = staged(keyed.join(sizes, ["mask", "bits"]), "fingerprint-shards")
        ready = level.where(F.col("n") <= shard_limit).drop("n")
        found = ready if found is None else found.unionByName(ready)
        rows = level.where(F.col("n") > shard_limit).select("mask", "fp")
        pieces = [(r["mask"], [_signed(m) for m in _finer(r["mask"] & _ALL, radius)])
                  for r in rows.select("mask").distinct().collect()]
        finer = prints.sparkSession.createDataFrame(pieces, "mask long, finer array<long>")
        masked = rows.join(finer, "mask").select(F.explode("finer").alias("mask"), "fp") if pieces else None
    shards = found.repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fp")
    return shards.mapInPandas(partial(_links, radius=radius), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One row per document: its fingerprint and the group that links reach.

    Returns ``key``, text_hash, fp (BIGINT) and root, a fingerprint that stands
    for the group.  A NULL text or one without words has fingerprint 0 and
    links like any other; repeated rows stay repeated; other columns are ignored.
    """
    prints = staged(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                                simhash(text, shingle_words).alias("fp")), "fingerprints")
    links = fingerprint_links(prints.select("fp").distinct(), radius)
    groups = staged(connected_components(links), "fingerprint-groups")
    return (prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
            .select(F.col("key").alias(key), "text_hash", "fp",
                    F.coalesce("component", "fp").alias("root")))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Documents without their near copies: the lowest key of each group stays.

    All columns are kept.  A NULL key loses to any other; among equal keys the
    text decides, and exact repeats of the kept row count as copies.
    """
    grouped = near_duplicates(docs, key, text, shingle_words, radius)
    first = F.min(F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("k"),
                           F.col("text_hash").alias("h")))
    kept = grouped.groupBy("root").agg(first.alias("first")).select("first.k", "first.h")
    mark = free_name(docs, "_hash")
    hashed = docs.withColumn(mark, F.xxhash64(text))
    same = hashed[key].eqNullSafe(kept["k"]) & (hashed[mark] == kept["h"])
    return (hashed.join(kept, same, "left_semi").dropDuplicates([key, mark])
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its group."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    grouped = near_duplicates(docs)
    first = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(first, "root")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))
