"""Approximate and learned jobs, checked against exact brute-force answers."""

from __future__ import annotations

import math

import pandas as pd

from pawspark.operators import identity, model, sketches
from pawspark.plans import insights
from pawspark.sources.tables import load_table


def _adoptions(spark, root) -> pd.DataFrame:
    return load_table(spark, root, "adoptions").toPandas()


def test_distinct_adopters_within_error(spark, small):
    got = insights.approx_distinct_adopters_per_pet(spark, small).toPandas()
    a = _adoptions(spark, small)
    a = a[a.pet_id.notna()].copy()
    a["key"] = a.adopter_email.str.strip().str.lower()
    exact = a.groupby("pet_id").agg(n=("id", "size"), d=("key", "nunique")).reset_index()
    m = got.merge(exact, on="pet_id")
    assert len(m) == len(exact) == len(got)
    assert (m.n_requests == m.n).all()
    err = (m.n_adopters - m.d).abs() / m.d
    assert (err <= 0.10).mean() >= 0.95 and (err <= 0.25).all()
    assert (m.n_adopters <= m.n_requests).all()


def test_age_quantiles_rank_bounds(spark, small):
    got = insights.approx_age_quantiles(spark, small).toPandas().set_index("species")
    p = load_table(spark, small, "pets").toPandas()
    p = p[(p.status == "available") & p.species.isin(["dog", "cat", "other"])
          & p.age_months.notna()]
    for sp, grp in p.groupby("species"):
        ages = sorted(grp.age_months.astype(int))
        n = len(ages)
        assert got.loc[sp, "n"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            v = got.loc[sp, col]
            lo = sum(1 for x in ages if x < v)
            hi = sum(1 for x in ages if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_exact_membership(spark, small):
    got = insights.approx_top_requested_pets(spark, small).toPandas()
    a = _adoptions(spark, small)
    counts = a[a.pet_id.notna()].pet_id.value_counts()
    total = counts.sum()
    must = set(counts[counts >= 0.01 * total].index)
    never = set(counts[counts < 0.009 * total].index)
    reported = dict(zip(got.pet_id, got.est_n))
    assert must <= set(reported) and not (set(reported) & never)
    assert 7 in reported
    for k, est in reported.items():
        assert abs(est - counts[k]) <= 0.001 * total


def test_heavy_hitters_with_one_key_holding_a_third(spark):
    rows = [(7,)] * 400 + [(i,) for i in range(800)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "pet_id long").repartition(6)
    got = {r.pet_id: r.est_n for r in sketches.heavy_hitters(df, "pet_id", 0.01).collect()}
    assert got == {7: 401}


def _union_find_clusters(a: pd.DataFrame) -> dict:
    parent = {i: i for i in a.id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(x, y):
        rx, ry = find(x), find(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)

    keys = {}
    for rid, email, phone in zip(a.id, a.adopter_email, a.adopter_phone):
        ek = email.strip().lower() if isinstance(email, str) else ""
        digits = "".join(ch for ch in phone if ch in "0123456789") if isinstance(phone, str) else ""
        for k in ([f"e:{ek}"] if ek else []) + ([f"p:{digits}"] if len(digits) >= 8 else []):
            if k in keys:
                union(rid, keys[k])
            else:
                keys[k] = rid
    return {i: find(i) for i in a.id}


def test_identity_clusters_match_union_find(spark, small):
    a = _adoptions(spark, small)
    expected = _union_find_clusters(a)
    got = insights.adopter_identity_clusters(spark, small).toPandas()
    assert len(got) == len(a)
    # Union by smaller root, so each root is its component's smallest id.
    assert dict(zip(got.id, got.cluster_id)) == expected
    sizes = pd.Series(expected).value_counts()
    assert (got.cluster_size == got.cluster_id.map(sizes)).all()


def test_identity_chain_links_transitively(spark):
    # Made-up requests: 1-2 share an e-mail, 2-3 a phone, 4 stands alone,
    # 5 has a short phone that must not link.
    rows = [(1, " A@x.org", None), (2, "a@x.org", "(11) 9999-0000"),
            (3, "c@x.org", "11 9999 0000"), (4, "", ""), (5, "e@x.org", "123"),
            (6, "f@x.org", "123")]
    df = spark.createDataFrame(rows, "id long, adopter_email string, adopter_phone string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in identity.adopter_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_approval_model_auc_and_scores(spark, small):
    trained = model.train_and_score(load_table(spark, small, "adoptions"))
    assert trained.auc >= 0.68, trained.auc
    scores = trained.scores.toPandas()
    a = _adoptions(spark, small)
    assert set(scores.id) == set(a[a.status == "pending"].id)
    assert scores.p_approved.between(0, 1).all() and not scores.p_approved.isna().any()
    assert not math.isnan(trained.auc)
