"""Each operator against a plain version, and on odd rows.  Texts and secrets are made up."""

from __future__ import annotations

import hashlib
import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pawspark.llm import (decontamination, language, mixing, secret_scan, sharding,
                          token_files, url_filter, vector_search)


def test_secret_places_and_verdicts(spark, tmp_path):
    shared, own = "password = Secr3tShared99", 'api_key: "zX81kfPq20Lm"'
    texts = [f"é {shared} x token=ab", f"{shared}!", f"🐶{shared}", f"a {own} AKIA{'Q7' * 8}", "secret:token:abcdefghij",
             "0a" * 16, None, ""]
    rows = [(i, t, f"owner{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    assert got[0].spans == "assign:2:27" and got[0].n_copied == 1 and got[0].n_live == 0
    assert got[3].spans == "assign:2:24,access:26:46" and got[3].n_live == 2
    assert (got[4].n_assign, got[5].n_hex, got[6].spans, got[7].spans) == (0, 1, "", "")
    assert got[6].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_contamination_equals_window_lookup(spark, odd_documents):
    words = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(words[:25])), (2, " ".join(words[20:35])), (3, "tiny Item"), (4, None), (4, "")]
    texts = ["x y " + " ".join(words[5:19]).upper() + " z", " ".join(words[18:31]), " ".join(words[:9]),
             "a TINY-item b tiny item", None, ""]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged, found = decontamination.contamination(docs, bench)
    rows = {r.row: r for r in judged.collect()}
    assert {r.key: (r.n_words, r.n_hit) for r in rows.values()} == {
        0: (17, 14), 1: (13, 11), 2: (9, 0), 3: (6, 4), 4: (0, 0), 5: (0, 0)}
    assert sorted((rows[r.row].key, r.item) for r in found.collect()) == [(0, "1"), (1, "2"), (3, "3")]
    assert decontamination.drop_contaminated(odd_documents, bench).count() == odd_documents.count()


def test_clean_documents_stay_beside_a_contaminated_one_of_their_key(spark):
    passage = " ".join(f"w{c}" for c in "abcdefghijkl")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = [(key, text) for key in (None, 7) for text in (f"x {passage} y", "clean", None)]
    kept = decontamination.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(str(r) for r in rows if r[1] in ("clean", None))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(60)]
    rows += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.top_k(df, df.where("vec_id % 20 = 0"), k=7).collect()
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in rows[:460]}
    expected = [(q, n + 1, i, int(s)) for q in whole if q % 20 == 0 for n, (s, i) in enumerate(
        sorted(((whole[q] @ v, i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:7])]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == sorted(expected)
    assert vector_search.top_k(df.limit(0), df).count() == 0
    twice = df.where("vec_id % 20 = 0")
    assert {tuple(r) for r in vector_search.top_k(df, twice.union(twice), k=7).collect()} == {tuple(r) for r in got}


def test_languages_of_held_out_documents(spark, small, odd_documents):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    got = language.document_languages(spark, small).join(docs.select("doc_id", "lang"), "doc_id")
    assert got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert language.keep_identified(odd_documents.limit(0)).count() == 0
    assert language.keep_identified(odd_documents).where("text is null or trim(text) = ''").count() == 0


def test_shards_are_even_and_slots_gapless(spark, small, odd_documents):
    rows = sharding.document_shards(spark, small).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 2 * rows["size"].max()
    for _, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert sharding.kd_shards(odd_documents).count() == odd_documents.count()
    assert sharding.kd_shards(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("ids", [[5], [7] * 3000, list(range(70000)), [2**32 - 1, 0] * 700])
def test_packed_ids_come_back(ids):
    payload, starts = token_files.pack(np.array(ids, np.uint32))
    assert token_files.unpack(payload, starts, len(ids)).tolist() == ids


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_documents, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["it's  two. spaces ,x", " lead", "tail ", "a\n b\tc d.", "", None, "don't, won't. 3.14, é. <|endoftext|>",
             "a<|endoftext|>b <|endoftext|> c"]
    docs = odd_documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    token_files.write_tokens(docs, f"{tmp_path}/tokens", path)
    got = token_files.read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    plain = Tokenizer.from_file(path)
    wanted = sorted([*plain.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect())
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in got) == wanted
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()


def test_common_words_skip_the_tokenizers_other_steps():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, rng = Tokenizer.from_file(path), random.Random(3)
    encoder = token_files.Encoder(path)
    wanted = lambda text: plain.encode(text, add_special_tokens=False).ids
    # Made-up texts: the first kind needs the model only, the second has characters of every sort.
    common = ["a", "B", "the", "'ll", "'", " ", " ", "\n", "\t", ".", ",", "17", "é", "ß", "ж", "λ", "猫", "が", "가", "&&", "_", "<"]
    odd = [*common, "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "²", "½", "ª", "ー", "٣", "ǅ", "ʰ", "🐶", "\x00", "\x7f"]
    for kinds in (odd, common):
        for _ in range(2000):
            text = "".join(rng.choices(kinds, k=rng.randint(1, 14)))
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == wanted(text), repr(text)
        encoder.ids.tokenizer = None


def test_mix_meets_targets(spark, small, odd_documents):
    rows = mixing.words_taken(spark, small)
    by_source = rows.join(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "source"), "doc_id")
    for r in by_source.groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("k")).collect():
        assert abs(r.k - r.t) <= 0.02 * r.t
    assert rows.where("taken > 3 * size").count() == 0
    assert mixing.document_copies(odd_documents).count() == odd_documents.count()
    assert mixing.mix_sources(odd_documents.limit(0)).count() == 0


def test_rates_are_tilted_by_size(spark):
    # Made-up sizes of two sources; a plain search for the tilt gives the same.
    sizes = {0: {1: 50, 10: 40, 200: 3}, 93: {5: 100, 7: 10, 3000: 1}}
    targets = {0: 700.0, 93: 5000.0}
    rows = [(of, size, n) for of, counts in sizes.items() for size, n in counts.items()]
    words = {of: sum(size * n for size, n in counts.items()) for of, counts in sizes.items()}
    found = mixing.solve_tilts(spark.createDataFrame(rows, "of long, size long, docs long"), spark.createDataFrame(
        [(of, words[of], target) for of, target in targets.items()], "of long, source_size long, target double"))
    for r in found.collect():
        given = lambda tilt: sum(n * size * min(3.0, np.exp(min(tilt * size, 2))) for size, n in sizes[r.of].items())
        low, high = -10.0, 2.0
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (middle, high) if given(middle) < targets[r.of] else (low, middle)
        assert r.tilt == pytest.approx(low, rel=1e-3, abs=1e-7)


def _similar_pairs(norms):
    """All (a, b) with a < b whose lines are similar, by comparing every two lines."""
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT unnest(range(len($1))) AS i, unnest($1) AS n", [norms])
    return con.execute("SELECT a.i, b.i FROM t a JOIN t b ON a.i < b.i WHERE levenshtein(a.n, b.n)"
                       " <= 0.2 * greatest(length(a.n), length(b.n))").fetchall()


def test_url_rules_and_templates(spark):
    urls = {"http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "http://x.net/fr": ("x.net", "/fr", "net/", "block"), "http://x.net": ("x.net", "", None, "allow"),
            "https://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
            "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"), "no scheme": ("", "", None, "allow"),
            None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, host int")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == urls
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_templates_without_a_rule_get_verdicts_of_their_own(spark):
    # Made-up pages; no rule fits any of them.
    rows = [(f"http://{host}.example.com/en/{i}", f"<p>{text} {i}</p><script>casino</script>")
            for i in range(60) for host, text in (("win", "Best casino and free bets"), ("news", "The council met today"))]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string, html string"))
    assert {tuple(r) for r in judged.select("host", "rule", "verdict").distinct().collect()} == {
        ("win.example.com", None, "block"), ("news.example.com", None, "allow")}


def test_frequent_segments_stay_apart_on_hosts_with_many(spark):
    # Made-up pages: one bad section of a host with many sections.
    rows = [(f"http://a.example.com/{part}/{i}", f"<p>{text}</p>") for i in range(300)
            for part, text in (("play", "casino"), *([("en", "news")] if i < 25 else []))]
    rows += [(f"http://a.example.com/{'x' * n}/1", "<p>news</p>") for n in range(1, 25)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string, html string"))
    blocked = judged.where("verdict = 'block'").select("path").collect()
    assert len(blocked) == 300 and all(r.path.startswith("/play/") for r in blocked)


def test_a_few_bad_pages_and_long_paths(spark):
    # Made-up pages; the junk address has 2,000 segments.
    rows = [(f"http://a.example.com/{part}/{i}", f"<p>{text}</p>") for i in range(10) for part, text in
            (("play", "casino"), ("en", "news"), ("fr", "news"))]
    rows += [("http://a.example.com" + "/x/y" * 1000, "<p>news</p>"), ("http://b.example.com/1", "<p>casino</p>")]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string, html string"))
    assert {r.path for r in judged.where("verdict = 'block'").collect()} == {f"/play/{i}" for i in range(10)}


def test_templates_reach_the_last_segment(spark):
    # Made-up pages that differ in their sixth segment only.
    rows = [(f"http://a.example.com/a/b/c/d/e/{part}/{i}", f"<p>{text}</p>") for i in range(600)
            for part, text in (("ads", "casino"), *([("news", "news")] if i < 30 else []))]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string, html string"))
    blocked = judged.where("verdict = 'block'").select("path").collect()
    assert len(blocked) == 600 and all("/ads/" in r.path for r in blocked)
