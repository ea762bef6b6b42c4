"""Mix the sources of a corpus to target shares by entropy balancing.

Every document starts with the same weight.  Among all document rates that give
each source its target number of words, entropy balancing picks those closest to
the starting weights in relative entropy.  They are exponentially tilted by size,
rate = exp(tilt * size), and end at the most copies a document may have.  Newton
steps on the convex dual find each source's tilt; every step sums the words and
their slope over all documents, counted by source and size.  Rates are then rounded
into whole copies so that every stretch of similar-sized documents keeps its share.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawspark.llm.expressions import free_name, split_words
from pawspark.operators.ordering import number_rows
from pawspark.session import staged

SPACE = r"[\x20\x09-\x0D]"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
NEWTON_STEPS = 40       # with halving where Newton leaves the bracket; ten or so are usual
CLOSE = 1e-4            # part of its target by which a source's expected words may miss it
UNIT = 1_000_000        # rates are whole numbers of these parts, so that sums don't depend on their order
REPAIRS = 3


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target``: the words each source should give.

    ``sources`` has one row per source (source, source_size).  Sources in order
    of their name, NULL last, take the weights in turn and share all words by
    them; no source gives more than ``max_copies`` times its size, and what it
    leaves is shared by weight among the rest.  Windows here run over one row
    per source, never over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    most = F.lit(float(max_copies)) * F.col("source_size")
    ranked = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                        turn.cast("int")))
              .withColumn("most", most).withColumn("fills_at", F.col("most") / F.col("weight")))
    whole = Window.partitionBy()
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    # If exactly the sources before this one are full, the others fill to this level.
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(whole))
            .withColumn("target", F.least("most", F.col("weight") * F.col("level")))
            .drop("weight", "most", "fills_at", "level"))


def _rate(tilt: Column, size: Column, max_copies: int) -> Column:
    """Copies that a document of ``size`` is due, in parts of ``UNIT``."""
    most = math.log(max_copies)
    return F.round(F.exp(F.least(tilt * size, F.lit(most))) * UNIT).cast("long")


def solve_tilts(sizes: DataFrame, sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """(of, tilt) for each source in ``sources`` (of, source_size, target).

    ``sizes`` counts the documents (docs) by source (of) and size, sizes above 0.
    """
    ratio = F.col("target") / F.col("source_size")
    # Sizes are at least 1, so these tilts give too few and too many words.
    state = sources.where("source_size > 0").select(
        "of", "target", F.least(F.log(F.greatest(ratio, F.lit(1e-9))), F.lit(0.0)).alias("low"),
        F.when(ratio <= 1, 0.0).otherwise(math.log(max_copies)).alias("high"), F.lit(0.0).alias("tilt"), F.lit(False).alias("done"))
    exact = lambda c: F.sum(c.cast("decimal(38,0)")).cast("double") / UNIT
    for _ in range(NEWTON_STEPS):
        rate, below = _rate(F.col("tilt"), F.col("size"), max_copies), F.col("tilt") * F.col("size") < math.log(max_copies)
        words = F.col("docs") * F.col("size") * rate
        sums = sizes.join(state.select("of", "tilt"), "of").groupBy("of").agg(
            exact(words).alias("words"), exact(F.when(below, words * F.col("size")).otherwise(0)).alias("slope"))
        short = F.col("words") < F.col("target")
        moved = (state.join(sums, "of").withColumn("done", F.abs(F.col("words") - F.col("target")) <= CLOSE * F.col("target"))
                 .withColumns({"low": F.when(short, F.col("tilt")).otherwise(F.col("low")),
                               "high": F.when(short, F.col("high")).otherwise(F.col("tilt"))})
                 .withColumn("next", F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))))
        inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
        state = staged(moved.select("of", "target", "low", "high", F.when(F.col("done"), F.col("tilt")).when(
            inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "done"), "tilts")
        if state.where("not done").isEmpty():
            break
    return state.select("of", "tilt")


def _closer(copied: DataFrame, max_copies: int) -> DataFrame:
    """Change one document of each source by one copy where that nears the target most."""
    gaps = copied.groupBy("first").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    change = F.when(F.col("gap") > 0, 1).otherwise(-1)
    free = F.when(F.col("gap") > 0, F.col("copies") < max_copies).otherwise(F.col("copies") > 0)
    left = F.abs(F.abs("gap") - F.col("size"))
    best = (copied.join(gaps, "first").where(free & (left < F.abs("gap")))
            .groupBy("first").agg(F.min(F.struct(left.alias("left"), "at", change.alias("by"))).alias("b")))
    changes = staged(best.select("b.at", "b.by"), "copy-changes")
    return (copied.join(changes, "at", "left")
            .withColumn("copies", F.col("copies") + F.coalesce("by", F.lit(0))).drop("by"))


def document_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, key: str = "doc_id",
                    text: str = "text", source: str = "source",
                    max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per document: key, text_hash, size, source_size, target and copies.

    Documents of a source are laid out by size, and one gets a copy whenever the
    rates up to it pass a whole number; then a few single copies are added or taken back to close what the
    rounding of long documents left open.
    A NULL text has no words; NULL is a source of its own; repeated rows are
    separate documents.  Results do not change between runs.
    """
    sized = staged(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), F.xxhash64(text).alias("text_hash"),
        F.size(split_words(F.col(text), SPACE)).cast("long").alias("size")), "sizes")
    counts = staged(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "size-counts")
    totals = counts.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"),
                                          F.sum("docs").alias("source_docs"))
    ahead = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # A source goes by the place of its first document, since its name can be NULL.
    targets = staged(source_targets(totals, weights, max_copies).withColumn(
        "of", F.coalesce(F.sum("source_docs").over(ahead), F.lit(0))).withColumnRenamed("source", "name"), "targets")
    sizes = staged(counts.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "of", "name", "size", "docs", "source_size", "target"), "sizes-by-source")
    tilts = solve_tilts(sizes.where("size > 0").select("of", "size", "docs"), targets, max_copies)
    smaller = Window.partitionBy("of").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(smaller), F.lit(0))
    rates = staged(sizes.join(tilts, "of", "left").withColumn(
        "rate", F.when(F.col("size") > 0, _rate(F.col("tilt"), F.col("size"), max_copies)).otherwise(UNIT)).select(
        F.col("of").alias("first"), "name", F.col("size").alias("of_size"), "source_size", "target", "rate",
        (F.col("of") + before(F.col("docs"))).alias("begins"), before(F.col("docs") * F.col("rate")).alias("due")), "rates")
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("key", "text_hash"),
             F.col("key")]
    placed = number_rows(sized, order, "at").join(
        rates, F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("of_size")))
    upto = lambda n: F.expr(f"(due + (at - begins + {n}) * rate + {UNIT // 2}) div {UNIT}")
    copied = placed.withColumn("copies", F.least(upto(1) - upto(0), F.lit(max_copies)))
    for _ in range(REPAIRS):
        copied = _closer(copied, max_copies)
    return copied.select(F.col("key").alias(key), "text_hash", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, key: str = "doc_id",
                text: str = "text", source: str = "source",
                max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: each document as often as its copies say, all columns kept.

    Repeated rows share their copies: each gets its whole part, and what is left
    over goes to as many of them as it is due, chosen by their place in the table.
    """
    taken = document_copies(docs, weights, key, text, source, max_copies)
    copies = (taken.groupBy(F.col(key).alias("k"), F.col("text_hash").alias("h"))
              .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")))
    mark, place = free_name(docs, "_hash"), free_name(docs, "_place")
    chance = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) / (1 << 20)
    hashed = docs.withColumns({mark: F.xxhash64(text), place: chance})
    joined = hashed.join(copies, hashed[key].eqNullSafe(copies["k"]) & (hashed[mark] == copies["h"]))
    part = copies["copies"] / copies["rows"]
    each = (F.floor(part) + (hashed[place] < part - F.floor(part)).cast("int")).cast("int")
    return (joined.select(*[hashed[f"`{c}`"] for c in docs.columns], F.explode(F.array_repeat(F.lit(1), each)).alias(mark))
            .drop(mark))


def words_taken(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its size, its source's target and the words the mix takes of it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return (document_copies(docs)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))
