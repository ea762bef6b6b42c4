"""What pipeline stages do to a caller's columns and to repeated rows.  All texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from pawspark.llm import decontamination, language, mixing, near_duplicates


def test_columns_with_the_stages_own_names_come_back(spark):
    texts = ["the cat sat on a mat by the door", "le chat dort sur la table du salon", "der Hund schläft unter dem Tisch"]
    names = ["_hash", "_of", "_leaked", "_language", "_place"]
    rows = [(i, texts[i % 3] + f" {i} {i * i}", "edf"[i % 3], "s", *[f"{n}{i}" for n in names]) for i in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    items = spark.createDataFrame([(1, "nobody wrote this")], "item_id long, text string")
    for kept in (language.keep_identified(docs), decontamination.drop_contaminated(docs, items), mixing.mix_sources(docs),
                 near_duplicates.keep_one_of_each_group(docs, radius=0)):
        assert kept.columns == docs.columns
        found = {tuple(r) for r in kept.collect()}
        assert found and found <= set(rows)


def test_repeated_rows_keep_to_the_target(spark):
    rows = [(1, "one two", "a")] * 200 + [(i, "five words are in here", "b") for i in range(2, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = mixing.document_copies(docs, weights=[1, 4]).where("source_size = 400").first()["target"]
    taken = mixing.mix_sources(docs, weights=[1, 4]).where(F.col("source") == "a").count() * 2
    assert abs(taken - target) < 0.3 * target
