"""Catalog, page and report jobs: reference SQL, seed-shaped cases, plans."""

from __future__ import annotations

import datetime as dt

import pytest

from pawspark.operators import catalog, reports
from pawspark.operators.ordering import global_rank
from pawspark.plans import catalog as catalog_plans
from pawspark.schema import PETS


T0 = dt.datetime(2025, 1, 1)


def _seed_pets(spark):
    # The six sample pets of the web application's seed, ids in insertion order.
    rows = [(1, "Thor", "dog", "Vira-lata", 24, "large", "male", True, True),
            (2, "Luna", "cat", "Siamês", 12, "small", "female", True, True),
            (3, "Bob", "dog", "Labrador", 6, "large", "male", True, False),
            (4, "Mel", "cat", "Persa", 36, "medium", "female", True, True),
            (5, "Rex", "dog", "Pastor Alemão", 18, "large", "male", True, True),
            (6, "Mia", "cat", "Vira-lata", 8, "small", "female", False, False)]
    return spark.createDataFrame(
        [(i, n, s, b, a, z, g, "placeholder", "/img/x.jpg", v, ne, "available", T0)
         for i, n, s, b, a, z, g, v, ne in rows], PETS)


def _ids(df, order="rank"):
    return [r.id for r in df.orderBy(order).collect()]


def test_seed_searches(spark):
    pets = _seed_pets(spark)
    assert _ids(reports.pet_cards(catalog.featured_pets(pets), "rank")) == [6, 5, 4, 3, 2, 1]
    assert _ids(catalog.ranked_newest_first(catalog.search_pets(pets, "dog"))) == [5, 3, 1]
    assert _ids(catalog.ranked_newest_first(catalog.search_pets(pets, "cat", "small"))) == [6, 2]
    assert catalog.search_pets(pets, "dog", gender="female").count() == 0
    assert catalog.search_pets(pets, "Dog").count() == 0
    assert catalog.search_pets(pets, "", "", None).count() == 6
    ages = {r.id: r.age_label for r in reports.pet_cards(pets).collect()}
    assert [ages[i] for i in range(1, 7)] == ["2 ano(s)", "1 ano(s)", "6 meses", "3 ano(s)",
                                              "1 ano(s)", "8 meses"]


def test_null_time_first_then_id_descending(spark):
    rows = [(i, f"P{i}", "dog", None, None, None, None, None, None, None, None, "available",
             None if i == 1 else T0) for i in range(1, 9)]
    pets = spark.createDataFrame(rows, PETS)
    assert _ids(catalog.featured_pets(pets)) == [1, 8, 7, 6, 5, 4]


def test_labels_catch_all_and_ages(spark):
    rows = [(i, "x", "bird", None, age, None, None, "", "", None, None, None, T0)
            for i, age in enumerate([None, 0, 1, 11, 12, 23, -3], start=1)]
    pets = spark.createDataFrame(rows, PETS)
    details = {r.id: r for r in reports.pet_details(pets).collect()}
    cards = {r.id: r for r in reports.pet_cards(pets).collect()}
    assert [cards[i].age_label for i in range(1, 8)] == [
        "Idade desconhecida", "Idade desconhecida", "1 meses", "11 meses", "1 ano(s)",
        "1 ano(s)", "-3 meses"]
    assert details[2].age_label == "Desconhecida"
    d = details[1]
    assert (d.size_label, d.gender_label, d.status_banner, d.can_request) == (
        "Grande", "♀ Fêmea", "Reservado", False)
    assert (d.vaccinated_label, d.description, d.image, d.breed_label) == (
        "❌ Não", None, "/img/pets/default.jpg", "SRD")
    assert cards[1].tags == ["Grande"]


def test_message_preview_and_queue_labels(spark):
    from pawspark.functions import message_preview, next_actions
    df = spark.createDataFrame([("",), ("a" * 50,), ("b" * 51,), (None,)], "message string")
    got = [r[0] for r in df.select(message_preview("message")).collect()]
    assert got == [None, "a" * 50, "b" * 50 + "...", None]
    s = spark.createDataFrame([("pending",), ("approved",), (None,)], "status string")
    assert [r[0] for r in s.select(next_actions("status")).collect()] == [
        ["approved", "rejected"], ["pending"], ["pending"]]


def test_global_rank_matches_sort_with_ties_and_nulls(spark):
    # Odd rows: repeated times, NULL times, negative ids.
    rows = [(i, None if i % 7 == 0 else T0 + dt.timedelta(days=i % 5)) for i in range(-40, 300)]
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz").repartition(5)
    ranked = global_rank(df, [("created_at", True, True), ("id", True, False)], "rank")
    got = [(r.rank, r.id) for r in ranked.orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] - T0).total_seconds()
                                           if r[1] else 0, -r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_missing_table_fails(spark, scratch):
    with pytest.raises(Exception):
        catalog_plans.available_pets(spark, scratch).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_use_top_k(spark, tiny):
    from pawspark.sources.tables import load_table
    pets = load_table(spark, tiny, "pets")
    found = catalog.search_pets(pets, "dog", "large").select("id")
    text = found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(species), IsNotNull(size), " \
           "EqualTo(status,available), EqualTo(species,dog), EqualTo(size,large)]" in text
    assert "ReadSchema: struct<id:bigint,species:string,size:string,status:string>" in text
    featured = catalog.featured_pets(pets)
    assert "TakeOrderedAndProject" in _plan(featured)
    for df in (featured, catalog_plans.request_review_queue(spark, tiny)):
        assert "PythonUDF" not in _plan(df) and "BatchEvalPython" not in _plan(df)


def test_top_k_per_group_limits_before_the_shuffle(spark, tiny):
    df = catalog_plans.featured_per_species(spark, tiny)
    df.collect()
    text = _plan(df)
    assert "WindowGroupLimit" in text and "Partial" in text
