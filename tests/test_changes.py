"""Batch change operators: decisions, deletes, edits, creates, staff inserts."""

from __future__ import annotations

import datetime as dt

from pawspark.operators import changes as ch
from pawspark.operators import quality
from pawspark.plans import writes
from pawspark.schema import ADOPTIONS, CHANGES, PETS, UPLOADS, USERS
from pawspark.sources import snapshots

T0 = dt.datetime(2025, 10, 1)


def _pets(spark, rows):
    return spark.createDataFrame(
        [(i, f"P{i}", "dog", b, a, None, None, None, "/uploads/old.jpg", v, None, s, T0)
         for i, s, a, b, v in rows], PETS)


def _change(seq, op, target=None, **kw):
    row = {f: None for f in CHANGES.names}
    row.update(seq=seq, ts=T0 + dt.timedelta(minutes=seq), op=op, target_id=target, **kw)
    return tuple(row[f] for f in CHANGES.names)


def test_approvals_reserve_even_adopted_and_reversed(spark):
    pets = _pets(spark, [(1, "adopted", 3, "x", True), (2, "available", 3, "x", True)])
    reqs = spark.createDataFrame(
        [(10, 1, "A", "a@x", None, None, None, "pending", T0),
         (11, 1, "B", "b@x", None, None, None, "pending", T0),
         (12, 2, "C", "c@x", None, None, None, "pending", T0),
         (13, None, "D", "d@x", None, None, None, "pending", T0)], ADOPTIONS)
    decisions = spark.createDataFrame([
        _change(1, "set_status", 10, status="approved"),
        _change(2, "set_status", 11, status="approved"),
        _change(3, "set_status", 12, status="approved"),
        _change(4, "set_status", 12, status="rejected"),
        _change(5, "set_status", 99, status="approved"),
        _change(6, "set_status", 99, status="APPROVED"),
        _change(7, "set_status", 13, status="approved")], CHANGES)
    new_reqs, new_pets, out = ch.decide_requests(reqs, pets, decisions)
    statuses = {r.id: r.status for r in new_reqs.collect()}
    assert statuses == {10: "approved", 11: "approved", 12: "rejected", 13: "approved"}
    assert {r.id: r.status for r in new_pets.collect()} == {1: "reserved", 2: "reserved"}
    got = {r.seq: (r.outcome, r.pet_id) for r in out.collect()}
    assert got[5] == ("not_found", None) and got[6] == ("invalid", None)
    assert got[7] == ("applied", None) and got[1] == ("applied", 1)


def test_delete_cascades_and_keeps_null_pet_requests(spark):
    pets = _pets(spark, [(1, "available", 3, "x", True), (2, "available", 3, "x", True)])
    reqs = spark.createDataFrame(
        [(10, 1, "A", "a@x", None, None, None, "approved", T0),
         (11, 1, "B", "b@x", None, None, None, "pending", T0),
         (12, None, "C", "c@x", None, None, None, "pending", T0),
         (13, 2, "D", "d@x", None, None, None, "pending", T0)], ADOPTIONS)
    deletes = spark.createDataFrame([_change(1, "delete_pet", 1), _change(2, "delete_pet", 1),
                                     _change(3, "delete_pet", -1), _change(4, "delete_pet")],
                                    CHANGES)
    new_pets, new_reqs, out = ch.delete_pets(pets, reqs, deletes)
    assert [r.id for r in new_pets.collect()] == [2]
    assert sorted(r.id for r in new_reqs.collect()) == [12, 13]
    assert {r.seq: r.outcome for r in out.collect()} == {
        1: "applied", 2: "applied", 3: "not_found", 4: "not_found"}
    assert quality.check_request_references(new_reqs, new_pets).count() == 0


def test_edit_is_full_overwrite_and_keeps_old_photo(spark):
    pets = _pets(spark, [(1, "adopted", 3, "Lab", True), (2, "available", 0, None, None)])
    edits = spark.createDataFrame([
        _change(1, "update_pet", 1, name="Rex", species="dog"),
        _change(2, "update_pet", 2, name="A", species="cat"),
        _change(3, "update_pet", 2, name="B", species="cat", status="reserved"),
        _change(4, "update_pet", 9, name="C", species="cat"),
        _change(5, "update_pet", 2, name="n" * 101, species="cat")], CHANGES)
    uploads = spark.createDataFrame([(2, T0, "new.png", "image/png", 10)], UPLOADS)
    new_pets, out = ch.edit_pets(pets, edits, uploads)
    got = {r.id: r for r in new_pets.collect()}
    p1 = got[1]
    assert (p1.name, p1.status, p1.vaccinated, p1.breed, p1.age_months, p1.image_url) == (
        "Rex", "available", False, None, None, "/uploads/old.jpg")
    p2 = got[2]
    assert (p2.name, p2.status) == ("B", "reserved")
    assert p2.image_url.startswith("/uploads/") and p2.image_url.endswith("-2.png")
    assert {r.seq: r.outcome for r in out.collect()} == {
        1: "applied", 2: "applied", 3: "applied", 4: "not_found", 5: "invalid"}


def test_created_ids_follow_the_last_issued_id(spark):
    pets = _pets(spark, [(1, "available", 3, "x", True), (5, "available", 3, "x", True)])
    creates = spark.createDataFrame([
        _change(7, "create_pet", name="A", species="dog", age_months="2"),
        _change(3, "create_pet", name=None, species="dog"),
        _change(9, "create_pet", name="B", species="cat", age_months="abc"),
        _change(4, "create_pet", name="C" + " " * 120, species="cat", status="adopted")], CHANGES)
    uploads = spark.createDataFrame([(7, T0, "big.png", "image/png", 5242881)], UPLOADS)
    # Id 8 was issued before (and deleted), so new ids start after it.
    new_pets, out = ch.create_pets(pets, creates, uploads, issued=8)
    got = {r.seq: (r.outcome, r.id) for r in out.collect()}
    assert got == {7: ("invalid", None), 3: ("invalid", None), 9: ("invalid", None),
                   4: ("applied", 9)}
    new = [r for r in new_pets.collect() if r.id == 9][0]
    assert (new.name, new.status, new.image_url) == ("C" + " " * 99, "available",
                                                      "/img/pets/default.jpg")


def test_staff_insert_first_row_wins_exact_case(spark):
    users = spark.createDataFrame([(4, "Ana", "ana@x.org", "h", T0)], USERS)
    cands = spark.createDataFrame(
        [(1, "Ana", "ana@x.org", "h"), (2, "Ana", "ANA@X.ORG", "h"), (3, "Bo", "bo@x.org", "h"),
         (4, "Bo", "bo@x.org", "h"), (5, None, "c@x.org", "h")],
        "seq long, name string, email string, password_hash string")
    new_users, out = ch.insert_users(users, cands)
    got = {r.seq: (r.outcome, r.id) for r in out.collect()}
    assert got == {1: ("conflict", None), 2: ("applied", 5), 3: ("applied", 6),
                   4: ("conflict", None), 5: ("invalid", None)}
    assert new_users.count() == 3


def test_deleted_ids_are_not_issued_again(spark, scratch):
    pets = _pets(spark, [(1, "available", 3, "x", True), (9, "available", 3, "x", True)])
    changes = spark.createDataFrame([_change(1, "delete_pet", 9)], CHANGES)
    for name, table in (("pets", pets), ("changes", changes), ("adoptions", spark.createDataFrame([], ADOPTIONS))):
        table.write.parquet(f"{scratch}/{name}.parquet")
    writes.delete_pets_cascade(spark, scratch, f"{scratch}/out")
    left = snapshots.read_snapshot(spark, f"{scratch}/out/tables", "pets")
    issued = snapshots.read_meta(spark, f"{scratch}/out/tables")["pets"][1]
    creates = spark.createDataFrame([_change(2, "create_pet", name="New", species="cat")], CHANGES)
    _, outcomes = ch.create_pets(left, creates, spark.createDataFrame([], UPLOADS), issued)
    assert [r.id for r in left.collect()] == [1]
    assert outcomes.first().id == 10


def test_new_accounts_without_a_date_get_the_current_time(spark):
    users = spark.createDataFrame([], USERS)
    rows = spark.createDataFrame([(1, "Ana", "ana@x", "hash")], "seq long, name string, email string, password_hash string")
    added, _ = ch.insert_users(users, rows)
    assert added.first().created_at is not None
