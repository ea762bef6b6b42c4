"""Find secrets in documents and tell live-looking ones from copied examples.

Detectors propose candidates in every whole text.  Each candidate's hash is
then counted over the corpus by distinct repositories and owners: a value that
several owners have is a copied example; one that a single owner has, and that
looks random, is likely a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawspark.llm.expressions import once
from pawspark.session import staged

# Detectors in the order that breaks ties between spans: pattern, group of the
# secret value, least characters of that value.
DETECTORS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "opaque": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+", 0, 24),
}
BASE = ("assign", "access", "hex")
COPIED_OWNERS = 3       # so many owners make a value a copied example
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your_|test|x{4}|0{6}|1234567"


def _random_looking(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(PLACEHOLDER)


def _spans_of(kind: str, text: str) -> Column:
    """The matches of one kind in order, NULL if there are none."""
    pattern, group, least = DETECTORS[kind]
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.col("m")[kind].alias("match"))

    def span(pair: Column, nth: Column) -> Column:
        value = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        return F.struct(
            F.lit(kind).alias("kind"), nth.alias("nth"), F.char_length(pair["gap"]).cast("long").alias("gap"),
            F.char_length(pair["match"]).cast("long").alias("length"), (F.length(value) >= least).alias("holds"),
            _random_looking(value).alias("random"), F.sha2(value.cast("binary"), 256).alias("hash"))

    matches = F.size(F.col("m")[kind])
    return F.when(matches > 0, F.transform(F.slice(pairs, 1, matches), span))


def _candidates(docs: DataFrame, text: str) -> DataFrame:
    """Narrow rows with an array of matches: how far each lies from the one before, and its value's hash."""
    matches = F.struct(*[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k)
                         for k, (p, _, _) in DETECTORS.items()])
    held = once(docs, "m", matches)
    arrays = [_spans_of(kind, text) for kind in DETECTORS]
    return held.select("row", "key", "owner", "repository",
                       F.flatten(F.array_compact(F.array(*arrays))).alias("found"))


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """(documents, spans).

    Documents: row, key.  Spans: row, kind, start, end (code points, end
    exclusive), owners, repositories and verdict, ``live``, ``copied`` or
    ``unclear``.  Matches of a kind don't overlap.  Opaque strings only count
    where they look random, have few owners and touch no other span.  A NULL
    text is empty; a NULL owner or repository is one more value; repeated rows
    are separate documents.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    narrow = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                         F.col(owner).cast("string").alias("owner"),
                         F.col(repository).cast("string").alias("repository"), body.alias("text"))
    rows = staged(_candidates(narrow, "text"), "secret-candidates")
    each = rows.select("row", "owner", "repository", F.explode("found").alias("f")).select(
        "row", "owner", "repository", "f.*")
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    spans = (each.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
             .where("holds and (kind != 'opaque' or random)"))
    by_repository = spans.groupBy("hash", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
    by_owner = by_repository.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    spread = by_owner.groupBy("hash").agg(F.count(F.lit(1)).alias("owners"),
                                          F.sum("repositories").alias("repositories"))
    copied = F.col("owners") >= COPIED_OWNERS
    judged = (spans.drop("repository").join(spread, "hash")
              .withColumn("verdict", F.when(copied, "copied").when(F.col("random") & (F.col("owners") == 1), "live")
                          .otherwise("unclear"))
              .where((F.col("kind") != "opaque") | ~copied))
    return rows.select("row", "key"), judged.select(
        "row", "kind", "start", "end", "owners", "repositories", "verdict")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts by kind, their places, and how many look live or copied."""
    docs, spans = secret_spans(spark.read.parquet(f"{root}/documents.parquet"))
    place = F.coalesce(*[F.when(F.col("kind") == k, i) for i, k in enumerate(DETECTORS)])
    held = (spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", place.alias("place"), "kind", "end", "verdict"))).alias("s")))
    base = F.filter("s", lambda s: s["place"] < len(BASE))
    # Opaque strings inside another span say nothing new.
    told = F.filter("s", lambda s: (s["place"] < len(BASE)) | ~F.exists("base", lambda b: (
        b["start"] < s["end"]) & (s["start"] < b["end"])))
    found = once(once(held, "base", base), "spans", told)
    full = docs.join(found, "row", "left")
    spans_of = lambda c: F.coalesce(F.col(c), F.array().cast(found.schema["s"].dataType))

    def count(c: str, field: str, value: str) -> Column:
        return F.size(F.filter(spans_of(c), lambda s: s[field] == value)).cast("long")

    return full.select(
        F.col("key").alias("doc_id"),
        *[count("base", "kind", k).alias(f"n_{k}") for k in BASE],
        F.sha2(_listed(spans_of("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(spans_of("spans")).alias("spans"),
        count("spans", "verdict", "live").alias("n_live"),
        count("spans", "verdict", "copied").alias("n_copied"))
