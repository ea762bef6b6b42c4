"""Judge page addresses by rules, and the rest by what their path templates are like.

A host's paths form a tree of segments, digits counting as ``#``.  Where the labelled
pages of a place disagree, its branches are compared with it: those whose share of bad
pages differs by more than chance stay branches of their own, and all others merge into
one wildcard.  Labels come from what the pages say, so they reach hosts that no rule
names.  A template is rejected when its labelled pages are mostly bad, smoothed so that
a few labels don't decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawspark.llm.expressions import ascii_lower, once
from pawspark.session import staged

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CHANCE = 2.0            # standard deviations that a branch may differ from its place by chance
SMOOTHING = 2.0         # labelled pages that the overall share counts as
REJECT = 0.75
BAD_WORDS = r"(?i)\b(casinos?|bets|betting|poker|jackpots?|pills|viagra|porn)\b"
SYMBOLS = 0.1           # share of a text's characters above which it is junk
_UNSEEN = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&#?\w+;"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A to Z lower-cased) and path; both empty without a ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _ADDRESS, i), F.lit(""))
    return (pages.withColumn("host", ascii_lower(part(1)))
            .withColumn("path", part(2)))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits host and path, or NULL."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits.append(F.when(on_host & F.startswith("path", F.lit(slash + path)), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def with_label(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``bad``: whether the visible text has bad words or is junk; NULL without text."""
    seen = once(pages, "_seen", F.regexp_replace(F.col(html), _UNSEEN, " "))
    symbols = F.length(F.regexp_replace("_seen", r"[\p{L}\p{M}\p{N}\s]+", ""))
    bad = F.col("_seen").rlike(BAD_WORDS) | (symbols > SYMBOLS * F.length("_seen"))
    return seen.withColumn("bad", F.when(F.trim("_seen") != "", bad)).drop("_seen")


def template_purity(shapes: DataFrame) -> DataFrame:
    """(host, shape, purity): the smoothed bad share of each shape's template.

    ``shapes`` holds host, shape, labelled and bad, one row per distinct shape.  The
    tree is followed only where labels disagree, so a long path costs no more than others.
    """
    total = shapes.agg(F.sum("labelled"), F.sum("bad")).first()
    overall = (total[1] or 0) / max(1, total[0] or 0)
    smooth = lambda bad, labelled: (F.col(bad) + SMOOTHING * overall) / (F.col(labelled) + SMOOTHING)
    sums = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")]
    tree, level = shapes.select("host", "shape", "labelled", "bad", F.lit("").alias("node"), F.lit(True).alias("open")), 0
    while not tree.where("open").isEmpty():
        level += 1
        parts = F.split("shape", "/")
        tree = tree.withColumn("segment", F.when(F.col("open"), F.coalesce(F.get(parts, F.lit(level)), F.lit(""))))
        branches = tree.where("open").groupBy("host", "node", "segment").agg(
            F.count(F.lit(1)).alias("shapes"), F.max(F.size(parts)).alias("deepest"), *sums)
        places = branches.groupBy("host", "node").agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
        share = smooth("all_bad", "all_labelled")
        differs = (F.abs(F.col("bad") - F.col("labelled") * share)
                   > CHANCE * F.sqrt(F.col("labelled") * share * (1 - share)))
        named = branches.join(places, ["host", "node"]).withColumn(
            "branch", F.when(differs, F.concat(F.lit("/"), "segment")).otherwise("/*"))
        mixed = (F.sum("bad") > 0) & (F.sum("bad") < F.sum("labelled"))
        grown = named.groupBy("host", "node", "branch").agg(
            (mixed & (F.sum("shapes") > 1) & (F.max("deepest") > level + 1)).alias("goes_on"))
        steps = named.select("host", "node", "segment", "branch").join(grown, ["host", "node", "branch"])
        tree = staged(tree.join(steps, ["host", "node", "segment"], "left").select(
            "host", "shape", "labelled", "bad", F.concat("node", F.coalesce("branch", F.lit(""))).alias("node"),
            F.coalesce("goes_on", F.lit(False)).alias("open")), "url-tree")
    purity = tree.groupBy("host", "node").agg(*sums).select("host", "node", smooth("bad", "labelled").alias("purity"))
    return tree.join(purity, ["host", "node"]).select("host", "shape", "purity")


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, url: str = "url",
               html: str = "html") -> DataFrame:
    """``pages`` with host, path, rule, purity and verdict (``allow`` or ``block``).

    The rule's verdict holds where a rule fits, the template's elsewhere.  Templates
    learn from the text in ``html``; without that column nothing is rejected by
    template.  A NULL url has an empty host and path; repeated rows stay; columns
    of these names are replaced.
    """
    rules = RULES if rules is None else rules
    shape = F.regexp_replace("path", r"[0-9]+", "#")
    placed = with_address(pages, url).withColumn("rule", matching_rule(rules)).withColumn("_shape", shape)
    ruling = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    known = placed.select("host", F.col("_shape").alias("shape"),
                          (F.col(html) if html in pages.columns else F.lit(None).cast("string")).alias("html"))
    shapes = staged(with_label(known).groupBy("host", "shape").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")), "url-shapes")
    templates = template_purity(shapes).withColumnsRenamed({"host": "_host", "shape": "_of"})
    found = placed.drop("purity").join(
        templates, (F.col("host") == F.col("_host")) & (F.col("_shape") == F.col("_of")), "left")
    by_template = F.when(F.col("purity") >= REJECT, "block").otherwise("allow")
    return found.withColumn("verdict", F.coalesce(ruling, by_template)).drop("_host", "_of", "_shape")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "purity")
