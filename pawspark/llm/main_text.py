"""The main text of web pages: what a page doesn't share with the page nearest to it.

Every page is cut into lines of text, one for each block of its markup.  Pages of a
host stand in the order of their paths, so the nearest page is one of the two
neighbours; copies of one article share a place, as they would delete each other.  The
lines of a page and of its nearest page are aligned by their longest common
subsequence, and shared lines go: menus, notices and footers that a site repeats.

Two kinds of line don't depend on the neighbour.  Text inside an ``article`` element
always stays, because articles may quote each other.  Elsewhere, lines that the markup
itself marks as furniture go even if no other page has them.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawspark.llm.expressions import ascii_lower
from pawspark.operators.ordering import number_rows

ARTICLE, OPEN, FURNITURE = 0, 1, 2
UNSEEN = "script|style|noscript|template|title|textarea|select|iframe|object|svg|button"
FURNITURE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
BLOCK_TAGS = FURNITURE_TAGS | {
    "html", "head", "body", "article", "main", "section", "header", "div", "p", "ul", "ol", "li", "dl", "dt", "dd",
    "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "figcaption", "address", "details", "summary",
    "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th", "fieldset", "hr"}
# Words in a block's class, id or role that mark it as furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "replies", "reply", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th"}     # an end tag is optional

# No part looks past the next "<" except for what really runs on, so time grows with the length only.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*>.*?(?:</\1\b[^<>]*>|\Z)|<[!?][^<>]*>"""
    r"""|<(/?)([a-z][^\s/<>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*'|["'])*+)>""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _kind(tag: str, attributes: str, around: int) -> int:
    """What text in a new block is, given what the text around it is."""
    if around == FURNITURE or tag in FURNITURE_TAGS or (tag == "header" and around != ARTICLE):
        return FURNITURE
    names = " ".join(_NAMES.findall(attributes)).lower() if attributes else ""
    if tag not in ("html", "body", "main") and not FURNITURE_WORDS.isdisjoint(re.split("[^a-z]+", names)):
        return FURNITURE
    return ARTICLE if tag == "article" else around


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """(text, kind) of each block with text, in page order, references decoded and space collapsed."""
    lines, text, blocks, counts = [], [], [("", OPEN)], Counter()
    html = html or ""

    def end_line() -> None:
        if line := " ".join(references.unescape("".join(text)).split()):
            lines.append((line, blocks[-1][1]))
        text.clear()

    def close(tag: str) -> None:
        while counts[tag]:
            last = blocks.pop()[0]
            counts[last] -= 1
            if last == tag:
                return

    at = 0
    for found in _MARKUP.finditer(html):
        text.append(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag in BLOCK_TAGS:
            end_line()
            if found[2]:
                close(tag)
                continue
            if blocks[-1][0] == "p" or (tag in _CLOSED_BY_NEXT and blocks[-1][0] == tag):
                close(blocks[-1][0])
            if tag != "hr":
                blocks.append((tag, _kind(tag, found[4], blocks[-1][1])))
                counts[tag] += 1
    text.append(html[at:])
    end_line()
    return lines


_MOST_BITS = 1 << 30


def _common(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``.

    One integer holds a whole row of the alignment table, a zero bit where the length
    grows; a table too large to keep is split in two.
    """
    if not a or not b:
        return []
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1

    def rows(b, places):
        row = every
        for x in b:
            met = row & places.get(x, 0)
            row = ((row + met) | (row - met)) & every
            yield row

    if len(a) * len(b) > _MOST_BITS and len(b) > 1:
        half = len(b) // 2
        *_, above = rows(b[:half], places)
        turned = {x: int(f"{p:0{len(a)}b}"[::-1], 2) for x, p in places.items()}
        *_, below = rows(b[:half - 1:-1], turned)
        grows, shrinks = f"{above:0{len(a)}b}"[::-1], f"{below:0{len(a)}b}"
        length = best = shrinks.count("0")
        cut = 0
        for i in range(len(a)):
            length += (grows[i] == "0") - (shrinks[i] == "0")
            if length > best:
                best, cut = length, i + 1
        return _common(a[:cut], b[:half]) + [cut + i for i in _common(a[cut:], b[half:])]
    table = [every, *rows(b, places)]
    i, j, found = len(a) - 1, len(b), []
    while i >= 0 and j:
        if table[j] >> i & 1:
            i -= 1
        elif not table[j - 1] >> i & 1:
            j -= 1
        else:
            found.append(i)
            i, j = i - 1, j - 1
    return found[::-1]


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("kind", T.IntegerType())])))
def _lines_of(pages: pd.Series) -> pd.Series:
    return pd.Series([[{"text": t, "kind": k} for t, k in page_lines(page)] for page in pages], dtype=object)


@F.pandas_udf(T.ArrayType(T.BooleanType()))
def _shared(own: pd.Series, other: pd.Series) -> pd.Series:
    """Which lines of ``own`` (hashes; 0 for those that stay anyway) ``other`` has in the same order."""
    out = []
    for a, b in zip(own, other):
        theirs = [] if b is None else b.tolist()
        met = set(a.tolist()).intersection(theirs) - {0}
        places = [i for i, x in enumerate(a.tolist()) if x in met]
        flags = [False] * len(a)
        for i in _common([int(a[i]) for i in places], [x for x in theirs if x in met]):
            flags[places[i]] = True
        out.append(flags)
    return pd.Series(out, dtype=object)


def _alike(path: str, other: str) -> Column:
    """How many characters two paths have in common at their start; -1 without another path."""
    same = F.zip_with(F.split(path, ""), F.split(other, ""), lambda x, y: x.eqNullSafe(y))
    first = F.array_position(same, False)
    return F.when(F.col(other).isNull(), -1).when(first == 0, F.length(path)).otherwise(first - 1)


def nearest_pages(lines: DataFrame) -> DataFrame:
    """(host, article, other): for each article of a host, the lines of the page nearest by path.

    ``lines`` has host, path, article (a hash that copies share) and marks (line hashes).
    """
    places = lines.where("host != '' and article is not null").groupBy("host", "article").agg(
        F.min(F.struct("path", "marks")).alias("page")).select("host", "article", "page.*")
    placed = number_rows(places, [F.col("host"), F.col("path"), F.col("article")], "at")
    near = lambda step, name: placed.select(F.col("host"), (F.col("at") + step).alias("at"), F.col("path").alias(f"{name}_path"),
                                            F.col("marks").alias(name))
    both = placed.join(near(1, "before"), ["host", "at"], "left").join(near(-1, "after"), ["host", "at"], "left")
    return both.select("host", "article", F.when(_alike("path", "before_path") >= _alike("path", "after_path"), F.col("before"))
                       .otherwise(F.col("after")).alias("other"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without their html, with main_text and n_shared, the lines that the nearest page has too.

    Blocks are joined by an empty line.  A NULL or empty page has an empty text; a page
    without a host (NULL url) has no neighbour, nor has one whose host shows a single
    article; repeated rows stay; columns of these two names are replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "main_text", "n_shared")]
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, address, i), F.lit(""))
    # Read and cut once for the neighbours and once for the texts: cheaper than keeping all texts on disk in between.
    cut = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), ascii_lower(part(1)).alias("host"),
                       part(2).alias("path"), _lines_of(F.col(html)).alias("lines"))
    # The longest line tells an article; text length first, then the text.
    longest = F.array_max(F.transform("lines", lambda x: F.struct(F.length(x["text"]), x["text"])))
    marks = F.transform("lines", lambda x: F.when(x["kind"] != ARTICLE, F.xxhash64(x["text"])).otherwise(F.lit(0)))
    lines = cut.withColumn("article", F.xxhash64(longest)).withColumn("article", F.when(F.size("lines") > 0, F.col("article"))
                                                                      ).withColumn("marks", marks)
    # Furniture never comes back, so its text needn't travel.
    lines = lines.withColumn("lines", F.transform("lines", lambda x: F.struct(
        F.when(x["kind"] != FURNITURE, x["text"]).alias("text"), x["kind"].alias("kind"))))
    paired = lines.drop("path").join(nearest_pages(lines), ["host", "article"], "left").withColumn("shared", _shared("marks", "other"))
    stays = F.filter("lines", lambda x, i: (x["kind"] == ARTICLE) | ((x["kind"] == OPEN) & ~F.get("shared", i)))
    return paired.select("row.*", F.array_join(F.transform(stays, lambda x: x["text"]), "\n\n").alias("main_text"),
                         F.size(F.filter("shared", lambda x: x)).alias("n_shared"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                           F.length("main_text").cast("long").alias("n_chars"), "n_shared")
