"""Merkle proofs, source distances and page texts against plain versions.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pawspark.llm import main_text, merkle_manifest

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, rank long, _at string"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(nodes, fanout):
    """The top node, and for each leaf its siblings before and after it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, places):
            first = i - i % fanout
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + fanout])))
        places = [i // fanout for i in places]
        nodes = [_sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout, span", [(2, 2), (3, 1), (2, 10)])
def test_proofs_equal_a_plain_tree(spark, fanout, span):
    rows = [(i, lang, _sha(str(i % 40), str(lang))) for lang, n in ((None, 1), ("é", 37), ("z", 90), ("", 2)) for i in range(n)]
    rows += [(3, "z", _sha("again")), (None, "z", _sha("no key")), (None, "z", _sha("no key"))]
    df = spark.createDataFrame([(*r, "x") for r in rows], "k long, lang string, leaf string, node string")
    got = merkle_manifest.membership_proofs(df, "lang", "k", "leaf", fanout, span).collect()
    groups = defaultdict(list)
    for k, lang, leaf in rows:
        groups[lang].append((k is not None, k or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: _climb([leaf for _, _, leaf in sorted(groups[g])], fanout) for g in order}
    root, over = _climb([tops[g][0] for g in order], fanout)
    expected = sorted((str(g), leaf, tops[g][0], root, path + over[i]) for i, g in enumerate(order)
                      for (_, _, leaf), path in zip(sorted(groups[g]), tops[g][1]))
    assert sorted((str(r.lang), r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in got) == expected
    assert {r.node for r in got} == {"x"}
    assert merkle_manifest.membership_proofs(df.limit(0), "lang", "k", "leaf").count() == 0


def test_stored_trees_have_a_row_for_each_node(spark):
    leaves = spark.range(100).selectExpr("0L as tree", "id as rank", "sha2(string(id), 256) as node")
    roots, stores = merkle_manifest.build_trees(leaves, fanout=2, span=3)
    assert [s.count() for s in stores] == [100, 13, 2]
    assert [r.digest for r in roots.collect()] == [_climb([_sha(str(i)) for i in range(100)], 2)[0]]


def test_only_altered_rows_leave_the_root(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = merkle_manifest.document_proofs(spark, str(tmp_path)).collect()
    n_chars = {r.doc_id: r.n_chars for r in odd_documents.collect()}
    assert len(got) == odd_documents.count()
    for r in got:
        altered = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and n_chars[r.doc_id] is not None
        assert r.verified == (not altered)


def _plain_divergence(rows, min_documents, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = []
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: c for (g, s), c in counts.items() if g == lang}
        p, whole = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            terms = [(whole[t] - p[s][t], t.encode(), t) for t in kept if own[s][t] and p[s][t] > whole[t]]
            out += [(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(sorted(pairs))]
            out += [(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(sorted(terms)[:top])]
    return sorted(out)


def _common_length(a, b):
    last = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
        last = row
    return last[-1]


@pytest.mark.parametrize("most_bits", [1 << 30, 20])
def test_alignment_is_a_longest_common_subsequence(monkeypatch, most_bits):
    monkeypatch.setattr(main_text, "_MOST_BITS", most_bits)
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(14))] for _ in range(2))
        places = main_text._common(a, b)
        rest = iter(b)
        assert places == sorted(set(places)) and all(a[i] in rest for i in places)
        assert len(places) == _common_length(a, b)


def test_shared_lines_go_and_articles_stay(spark):
    menu = "<div>Home</div><div>Our  services</div>"
    page = lambda text: f"<body>{menu}<h1>{text}</h1><p>About {text} &amp; more,<br>told\nat length<p>Page {text}{menu}<aside>{text}?</aside>"
    article = "<nav>Menu</nav><article><h1>News</h1><p>All rights reserved</p><div class='share-box'>Share</div></article>"
    rows = [("http://A.org/x/1", page("one")), ("http://a.org/x/2?y", page("two")), ("http://a.org/x/2/", page("two")),
            ("http://b.org/1", article), ("http://b.org/2", article.replace("News", "Old")), ("http://c.org/", page("alone")),
            (None, page("none")), ("http://a.org/x/3", None), ("http://a.org/x/4", ""), ("http://a.org/x/5", "<p>"),
            ("http://d.org/", "<![foo[x]]>a<!-- <p>b --> c<script>'</p>'</script><p title='a>b'>d<footer>e</footer>f")]
    pages = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "url string, html string, n int, host string")
    got = {r.n: r.main_text for r in main_text.extract_main_text(pages).collect()}
    told = lambda text: f"{text}\n\nAbout {text} & more, told at length\n\nPage {text}"
    whole = lambda text: f"Home\n\nOur services\n\n{told(text)}\n\nHome\n\nOur services"
    assert got == {0: told("one"), 1: told("two"), 2: told("two"), 3: "News\n\nAll rights reserved",
                   4: "Old\n\nAll rights reserved", 5: whole("alone"), 6: whole("none"), 7: "", 8: "", 9: "", 10: "a c\n\nd\n\nf"}
    assert main_text.extract_main_text(pages).columns == ["url", "n", "host", "main_text", "n_shared"]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_given_pages_keep_their_whole_articles(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    got = main_text.page_texts(spark, small).join(pages.select("page_id", "html"), "page_id")
    article = F.regexp_replace(F.regexp_extract("html", r"(?s)<article>(.*?)</article>", 1), "<[^>]*>|&amp;|&quot;", "")
    letters = lambda c: F.regexp_replace(c, r"[\s\"&]+", "")
    assert got.where(letters(article) != letters(F.col("text"))).count() == 0


@pytest.mark.parametrize("page", ["<" * 200_000, "<!--" * 50_000, "<p " * 100_000, "<a b=\"'" * 50_000, "<script>" * 50_000,
                                  "<div>" * 100_000 + "</p>" * 100_000])
def test_broken_markup_takes_no_longer(page):
    assert len(main_text.page_lines(page)) <= 1
