"""Row numbering and connected components, at few and at very many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pawspark.operators.components import connected_components
from pawspark.operators.ordering import number_rows


@pytest.fixture()
def shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("partitions", [8, 2000])
def test_row_numbers_do_not_depend_on_the_partition_count(spark, shuffle_partitions, partitions):
    shuffle_partitions(partitions)
    df = spark.range(5000).select(F.when(F.col("id") % 7 > 0, F.xxhash64("id")).alias("k"), "id")
    got = number_rows(df, [F.col("k").asc_nulls_last(), F.col("id")], "at").collect()
    expected = sorted(got, key=lambda r: (r.k is None, r.k or 0, r.id))
    assert [r["at"] for r in expected] == list(range(5000))
    assert number_rows(df.limit(0), [F.col("id")], "at").count() == 0


def test_components_of_long_chains_stars_and_loose_links(spark):
    chain = [(i, i + 1) for i in range(1000)]
    star = [(5000, 5000 + i) for i in range(1, 300)]
    rng = random.Random(3)
    loose = [(rng.randrange(9000, 9200), rng.randrange(9000, 9200)) for _ in range(120)]
    edges = chain + star + loose + [(7000, 7000)] + star[:5]
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        lo, hi = sorted((find(a), find(b)))
        parent[hi] = lo
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in got} == {(x, find(x)) for x in parent}
    assert len(got) == len(parent)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
