"""Find benchmark passages in documents by winnowing.

Every six-word gram of a text has a hash, and of each five grams in a row the
smallest is kept.  Ten words in a row hold exactly five grams, so two
texts that share ten words keep a common hash: joining the kept hashes finds
every shared span.  Each hit is then extended to its ten words and compared
word by word, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawspark.llm.expressions import ascii_lower, free_name, once, split_words
from pawspark.session import staged

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WINDOW = 10
GRAM = 6
_LOW = (1 << 32) - 1


def words(text: str) -> Column:
    """Lower-cased words of a text; none for NULL."""
    return split_words(ascii_lower(F.col(text)), NO_WORD)


def _run(array: str, first: Column, length: Column) -> Column:
    """``length`` elements from the 1-based ``first`` on; slice would copy the whole array each time."""
    return F.transform(F.sequence(first, first + length - 1), lambda i: F.get(array, i - 1))


def _winnow(df: DataFrame, window: int, gram: int) -> DataFrame:
    """Replace ``words`` by ``kept``: the winnowed hashes, each with its gram's place in the low bits.

    Grams are ordered by their first word's hash, then by place, last first, so
    the full hash is only needed for the grams that are kept.
    """
    rest = [c for c in df.columns if c != "words"]
    leads = F.transform("words", lambda w, i: F.xxhash64(w).bitwiseAND(F.lit(~_LOW)).bitwiseOR(F.lit(_LOW) - i))
    led = once(df.where(F.size("words") >= window), "lead", leads)
    least = F.transform(F.sequence(F.lit(0), F.size("lead") - window),
                        lambda i: F.least(*[F.get("lead", i + j) for j in range(window - gram + 1)]))
    chosen = once(led, "least", F.array_distinct(least))

    def full(lead: Column) -> Column:
        at = _place(lead).cast("int")
        return (F.xxhash64(*[F.get("words", at + j) for j in range(gram)])
                .bitwiseAND(F.lit(~_LOW)).bitwiseOR(lead.bitwiseAND(F.lit(_LOW))))

    return chosen.select(*rest, F.transform("least", full).alias("kept"))


def _place(value: Column) -> Column:
    return F.lit(_LOW) - value.bitwiseAND(F.lit(_LOW))


def item_windows(items: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(item, words): every window of every item; a shorter item is one window."""
    split = once(items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")),
                 "w", words("text")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    return split.select("item", F.explode(F.transform(
        starts, lambda i: _run("w", i, F.least(F.size("w"), F.lit(window))))).alias("words"))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                  gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """(documents, occurrences).

    Documents: row, key, hash (of the text), n_words, n_hit (words inside any occurring window).
    Occurrences: row, item, once for each item with an occurring window.  NULL
    and empty texts have no words; repeated documents and items stay as they
    are; other columns are ignored.
    """
    windows = item_windows(items, item, item_text, window)
    distinct = staged(windows.select("words").distinct().select(
        F.monotonically_increasing_id().alias("window"), "words"), "benchmark-windows")
    keyed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))

    prints = _winnow(distinct, window, gram).select("window", F.explode("kept").alias("v"))
    prints = staged(prints.select("window", F.shiftright("v", 32).alias("print"), _place(F.col("v")).alias("at")),
                    "benchmark-prints")
    kept = _winnow(once(keyed, "words", words("text")).drop("text"), window, gram)
    seen = kept.select("key", F.explode("kept").alias("v")).select(
        "key", F.shiftright("v", 32).alias("print"), _place(F.col("v")).alias("place"))
    hits = (seen.join(prints.select("print").distinct(), "print").join(prints, "print")
            .select("key", "window", (F.col("place") - F.col("at") + 1).alias("start")))
    # Items shorter than a window: look for their longest word, then at every place.
    short = staged(distinct.where(F.size("words") < window).select("window", F.reduce(
        "words", F.lit(""), lambda a, b: F.when(F.length(b) > F.length(a), b).otherwise(a)).alias("anchor")),
        "short-items")
    if short.first():
        single = once(keyed, "w", words("text")).select("key", F.explode(F.array_distinct("w")).alias("anchor"))
        hits = hits.unionByName(single.join(short, "anchor").select(
            "key", "window", F.lit(0).cast("long").alias("start")))

    candidates = staged(hits.distinct().join(distinct, "window").groupBy("key").agg(
        F.collect_list(F.struct("window", "start", "words")).alias("candidates")), "contamination-hits")
    full = keyed.join(candidates.withColumnRenamed("key", "k"), F.col("key").eqNullSafe(F.col("k")), "left")
    split = once(full.select("key", "hash", "text", "candidates"), "w", words("text")).drop("text")

    def occurrences(c: Column) -> Column:
        last = F.size("w") - F.size(c["words"]) + 1
        places = F.when(c["start"] > 0, F.array(c["start"].cast("int"))).when(
            last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        same = F.filter(places, lambda i: _run("w", i, F.size(c["words"])) == c["words"])
        return F.transform(same, lambda i: F.struct(c["window"].alias("window"), i.alias("from"),
                                                    (i + F.size(c["words"]) - 1).alias("to")))

    found = once(split, "found", F.flatten(F.transform("candidates", occurrences)))
    covered = F.array_distinct(F.flatten(F.transform("found", lambda f: F.sequence(f["from"], f["to"]))))
    judged = staged(found.select(
        F.monotonically_increasing_id().alias("row"), "key", "hash", F.size("w").cast("long").alias("n_words"),
        F.coalesce(F.when(F.size("found") > 0, F.size(covered)), F.lit(0)).cast("long").alias("n_hit"),
        F.array_distinct(F.transform("found", lambda f: f["window"])).alias("windows")), "contamination")
    owners = distinct.join(windows.distinct(), "words").select("window", "item")
    items_of = (judged.select("row", F.explode("windows").alias("window")).join(owners, "window")
                .select("row", "item").distinct())
    return judged.drop("windows"), items_of


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents without any benchmark window, all columns kept.

    Documents that share a key, or have none, are judged one by one.
    """
    judged, _ = contamination(docs, items, key)
    of_key, of_text = free_name(docs, "_leaked"), free_name(docs, "_of")
    leaked = judged.where("n_hit > 0").select(F.col("key").alias(of_key), F.col("hash").alias(of_text)).distinct()
    same = F.col(key).eqNullSafe(F.col(of_key)) & (F.xxhash64("text") == F.col(of_text))
    return docs.join(leaked, same, "left_anti")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, those inside benchmark passages, and the items they come from."""
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    judged, found = contamination(read("documents"), read("benchmark"))
    listed = found.groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return judged.join(listed, "row", "left").select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
