from __future__ import annotations

import random

import xxhash

from pawspark.llm import near_duplicates as nd


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42)
              for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict, radius: int) -> dict:
    """Smallest reachable key by comparing every pair."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def near_texts() -> list[str]:
    rng = random.Random(5)
    vocab = [f"word{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = [rng.choice(vocab) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            edited = list(base)
            edited[rng.randrange(400)] = "Edited"
            texts.append(" ".join(edited))
    return texts + [texts[0], texts[0].upper(), "two words", "TWO words", None, "", " "]


def test_groups_equal_a_comparison_of_all_pairs(spark, tmp_path):
    texts = dict(enumerate(near_texts(), start=10))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in nd.document_groups(spark, str(tmp_path)).collect()}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {k: r.component_id for k, r in got.items()} == plain_groups(prints, 2)


def test_crowded_shards_are_cut_again_without_losing_links(spark):
    rng = random.Random(1)
    prints = {0b111 << 61}
    while len(prints) < 250:  # a crowd of neighbours that share most of their bits
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(12))
    prints |= {rng.getrandbits(64) for _ in range(50)}
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp long")
    everything = plain_groups({p: p for p in prints}, 2)
    parent = {p: p for p in prints}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for r in nd.fingerprint_links(df, 2, shard_limit=64).collect():
        a, b = r.a % 2**64, r.b % 2**64
        assert (a ^ b).bit_count() <= 2
        lo, hi = sorted((top(a), top(b)))
        parent[hi] = lo
    assert {p: top(p) for p in prints} == everything


def test_odd_rows_keep_one_of_each_group(spark, odd_documents):
    kept = nd.keep_one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    # 1, 2 and 6 have no words; both rows 3 and row 8 say the same.
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 5, 7]
    assert nd.near_duplicates(odd_documents).count() == odd_documents.count()
    assert nd.keep_one_of_each_group(odd_documents.limit(0)).count() == 0
