"""Jobs that load, rebuild, compare and clean up stored data.  All people and pets are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pawspark.operators import changes
from pawspark.operators.differences import version_differences
from pawspark.operators.feed import distinct_changes, distinct_uploads, late_changes
from pawspark.operators.ordering import _in_ranges, last_before
from pawspark.plans import recovery, requests, writes
from pawspark.schema import ADOPTIONS, CHANGES, FORM_POSTS, PETS, UPLOADS
from pawspark.sources.tables import load_table
from tests.feed_model import replay as model_replay
from tests.oracle import assert_same

T0 = dt.datetime(2025, 9, 1)
FORM = "application/x-www-form-urlencoded"


def _pet(i, status="available", species="dog", size="small", gender="male", image=None, day=0):
    return (i, f"Pet {i}", species, None, 5, size, gender, None, image, True, None, status, T0 + dt.timedelta(days=day))


def _request(i, pet, email="ana@x.org", status="pending", day=0):
    return (i, pet, "Ana", email, "555", "Street 1", "Hello", status, T0 + dt.timedelta(days=day))


def _change(seq, op, target=None, **fields):
    row = dict.fromkeys(CHANGES.names) | {"seq": seq, "ts": T0, "op": op, "target_id": target} | fields
    return tuple(row[c] for c in CHANGES.names)


def _save(spark, root, **tables):
    schemas = {"pets": PETS, "adoptions": ADOPTIONS, "changes": CHANGES, "uploads": UPLOADS, "form_posts": FORM_POSTS}
    for name, schema in schemas.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("job, sql", [
    (requests.alternative_pets_for_requests, requests.ALTERNATIVE_PETS_FOR_REQUESTS_SQL),
    (requests.stale_pending_requests, requests.STALE_PENDING_REQUESTS_SQL),
    (requests.reservations_without_approval, requests.RESERVATIONS_WITHOUT_APPROVAL_SQL),
    (requests.adoption_funnel_by_month, requests.ADOPTION_FUNNEL_BY_MONTH_SQL),
    (recovery.unused_photo_files, recovery.UNUSED_PHOTO_FILES_SQL)])
def test_jobs_equal_their_sql(spark, small, job, sql):
    assert assert_same(job(spark, small), small, sql) > 0


def test_left_out_columns_take_defaults_and_nulls_stay(spark):
    rows = spark.createDataFrame([(5, "Rex", "dog", None), (3, "Ada", "cat", True)],
                                 "source_id long, name string, species string, neutered boolean")
    time = F.lit("2025-10-01 00:00:00")
    got = {r.source_id: r for r in changes.load_rows(rows, "pets", "source_id", 40, time).collect()}
    assert [got[i].id for i in (3, 5)] == [41, 42]
    assert (got[5].neutered, got[5].vaccinated, got[5].status, got[5].breed) == (None, False, "available", None)
    assert got[3].neutered is True and got[3].created_at == dt.datetime(2025, 10, 1)
    with pytest.raises(ValueError, match="species"):
        changes.with_defaults(rows.drop("species"), "pets", time)
    people = spark.createDataFrame([(i, "A", e, "hash") for i, e in enumerate(["b@x", "a@x", "b@x", "B@x"])],
                                   "source_id long, name string, email string, password_hash string")
    loaded = changes.load_rows(people, "users", "source_id", 9, time).collect()
    assert sorted((r.source_id, r.id) for r in loaded) == [(0, 10), (1, 11), (3, 12)]


def test_offers_follow_each_filter(spark, scratch):
    pets = [_pet(i, day=i) for i in range(1, 9)] + [
        _pet(20, "adopted"), _pet(21, None, size=None), _pet(22, "", species="cat"), _pet(9, gender="male ", size="", day=30)]
    _save(spark, scratch, pets=pets, adoptions=[_request(100 + i, p) for i, p in enumerate((20, 20, 21, 22, 1, None, 99))])
    offers = {}
    for r in requests.alternative_pets_for_requests(spark, scratch).orderBy("request_id", "rank").collect():
        offers.setdefault(r.request_id, []).append(r.pet_id)
    assert offers == {100: [8, 7, 6, 5, 4, 3], 101: [8, 7, 6, 5, 4, 3], 102: [8, 7, 6, 5, 4, 3]}


def test_a_shared_photo_is_used_while_one_pet_shows_it(spark, scratch):
    pets = [_pet(1, image="/uploads/both.png"), _pet(2, image="/uploads/both.png"), _pet(3, image="/uploads/old.png"),
            _pet(4, image="/img/pets/default.jpg")]
    feed = [_change(1, "delete_pet", 1), _change(2, "update_pet", 3, name="Rex", species="dog"), _change(3, "create_pet"),
            _change(4, "create_pet", name="New", species="cat")]
    uploads = [(s, T0, "p.png", "image/png", s * 10) for s in (2, 3, 4, 9)]
    _save(spark, scratch, pets=pets, changes=feed, uploads=uploads)
    ms = int((T0 - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    got = {tuple(r) for r in recovery.unused_photo_files(spark, scratch).collect()}
    assert got == {("/uploads/old.png", None), (f"/uploads/{ms}-3.png", 30), (f"/uploads/{ms}-9.png", 90)}


def test_versions_differ_both_ways_alike(spark):
    old = spark.createDataFrame([_pet(1), _pet(2), _pet(3, None)], PETS)
    new = spark.createDataFrame([_pet(4), _pet(2, "reserved", size=None), _pet(3, "")], PETS)
    ids = lambda df: {(r.id, r.change, tuple(r.changed_columns or ())) for r in df.collect()}
    changed = {(2, "changed", ("size", "status")), (3, "changed", ("status",))}
    assert ids(version_differences(old, new, "pets")) == changed | {(1, "removed", ()), (4, "added", ())}
    assert ids(version_differences(new, old, "pets")) == changed | {(1, "added", ()), (4, "removed", ())}
    assert version_differences(old, old, "pets").count() == 0


def test_one_far_seq_and_a_hot_pet_still_spread(spark):
    # 20,000 rows of one pet and a seq far beyond all others.
    far = 10**14
    rows = spark.range(20_000).select(F.lit(7).alias("pet"), F.when(F.col("id") == 19_999, far).otherwise(F.col("id")).alias("seq"),
                                      F.when(F.col("id") % 1000 == 0, F.col("id").cast("string")).alias("effect"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in _in_ranges(rows, "pet", "seq").groupBy("_b").count().collect()]
        assert len(sizes) > 4 and max(sizes) < 20_000 / 3
        got = last_before(rows, "pet", "seq", "effect", "seen").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(got) == 20_000
    for r in got:
        at = 19_999 if r.seq == far else r.seq
        assert r.seen == (None if at == 0 else str((at - 1) // 1000 * 1000))
    late = spark.createDataFrame([(far, T0), (1, T0 + dt.timedelta(hours=1)), (2, T0)], "seq long, ts timestamp_ntz")
    assert {r.seq for r in late_changes(late).collect()} == {far, 2}


@pytest.fixture(scope="module")
def applied(spark, small):
    """The feed's rows and what the row model makes of them."""
    rows = [r.asDict() for r in distinct_changes(load_table(spark, small, "changes")).collect()]
    by = lambda df, key: {r[key]: r.asDict() for r in df.collect()}
    model = model_replay(by(load_table(spark, small, "pets"), "id"), by(load_table(spark, small, "adoptions"), "id"), rows,
                         by(distinct_uploads(load_table(spark, small, "uploads")), "seq"))
    return rows, model


def test_outcome_counts_and_admissions_equal_the_row_model(spark, small, applied):
    rows, (_, _, outcomes) = applied
    for r in writes.change_outcome_summary(spark, small).collect():
        mine = [outcomes[c["seq"]][0] for c in rows if c["op"] == r.op]
        assert (r.total, r.applied, r.invalid, r.not_found) == (len(mine), *[mine.count(o) for o in ("applied", "invalid", "not_found")])
    seen = {r.seq: (r.admitted, r.status_seen) for r in writes.admission_status_at_request(spark, small).collect()}
    assert {s: a for s, (a, _) in seen.items()} == {
        c["seq"]: outcomes[c["seq"]][0] != "unavailable" for c in rows if c["op"] == "submit_request"}
    assert all(status == "available" for a, status in seen.values() if a)


def test_status_timeline_ends_in_the_final_status(spark, small, applied):
    last = {}
    for r in writes.pet_status_timeline(spark, small).orderBy("seq").collect():
        assert last.get(r.pet_id, r.status_before) == r.status_before
        last[r.pet_id] = r.status_after
    pets = applied[1][0]
    assert last and {i: s for i, s in last.items() if s != "deleted"} == {i: pets[i]["status"] for i in last if i in pets}
