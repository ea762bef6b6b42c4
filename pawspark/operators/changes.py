"""Set-based table changes: each takes a batch of changes and returns the new
table versions and one outcome per change.

Outcomes are ``applied``, ``invalid``, ``unavailable``, ``not_found`` and
``conflict``.  The order of checks follows the web application's: a request
is refused as unavailable before its fields are validated; a decision is
validated before its request is looked up; an edit is validated before its
pet is looked up.  New rows get ids ``base + 1, base + 2, ...`` in seq order
among the applied rows, where ``base`` is the table's last issued id, so a
deleted id is never reused.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawspark.functions import age_invalid, over_limit
from pawspark.operators.feed import gate_requests, normalize_pet_fields, screen_uploads
from pawspark.operators.ordering import assign_ids
from pawspark.schema import (ADOPTIONS, DEFAULT_IMAGE, DEFAULTS, LIMITS, LOAD_TIME, PETS,
                             REQUEST_FORM_FIELDS, REQUEST_STATUSES, TABLES, UPLOAD_PREFIX, USERS)
from pawspark.session import checkpointed


def _any(conds: list[Column]) -> Column:
    return F.coalesce(reduce(or_, conds), F.lit(False))


def request_invalid() -> Column:
    """A request's fields break NOT NULL or a length limit ('' is valid)."""
    limits = {c: n for c, n in LIMITS["adoptions"].items() if c != "status"}
    return _any([F.col("adopter_name").isNull(), F.col("adopter_email").isNull()]
                + [over_limit(c, n) for c, n in limits.items()])


def pet_invalid(with_status: bool = False) -> Column:
    """A create or edit breaks NOT NULL, a length limit or the age rule, or
    came with an oversized photo (column ``upload_verdict``)."""
    limits = {c: n for c, n in LIMITS["pets"].items() if with_status or c != "status"}
    return _any([F.col("name").isNull(), F.col("species").isNull(),
                 age_invalid("age_months"), F.col("upload_verdict") == "too_large"]
                + [over_limit(c, n) for c, n in limits.items()])


def last_id(table: DataFrame, issued: int | None = None) -> int:
    """The highest id issued so far: the recorded value or the table's max."""
    found = table.agg(F.max("id")).first()[0]
    return max(v for v in (found, issued, 0) if v is not None)


def with_defaults(rows: DataFrame, table: str, load_time: Column) -> DataFrame:
    """Add the columns of ``table`` (but its id) that ``rows`` leave out, with their defaults.

    Only a missing column takes its default: a NULL that was supplied stays.  A
    column without a default is NULL, and one that must not be NULL is an error.
    """
    defaults, absent = DEFAULTS[table], {}
    for field in TABLES[table].fields:
        if field.name == "id" or field.name in rows.columns:
            continue
        if not field.nullable:
            raise ValueError(f"rows for {table} need a {field.name}")
        value = defaults.get(field.name)
        absent[field.name] = (load_time if value is LOAD_TIME else F.lit(value)).cast(field.dataType)
    return rows.withColumns(absent)


def load_rows(rows: DataFrame, table: str, order: str, issued: int, load_time: Column) -> DataFrame:
    """Rows to store in an empty ``table``: defaults filled, ids after ``issued`` by ``order``.

    ``order`` (unique) is kept beside the table's columns.  Of staff accounts with
    one e-mail only the first is loaded.
    """
    if table == "users":
        first = rows.groupBy("email").agg(F.min(order).alias(order))
        rows = rows.join(first.select(order), order, "left_semi")
    numbered = assign_ids(with_defaults(rows, table, load_time), order, issued)
    return numbered.select(order, *TABLES[table].names)


def with_uploads(changes: DataFrame, uploads: DataFrame) -> DataFrame:
    """Adds the screened photo of each change (verdict, stored path)."""
    screened = screen_uploads(uploads).select(
        "seq", F.col("verdict").alias("upload_verdict"),
        F.when(F.col("verdict") == "accepted",
               F.concat(F.lit(UPLOAD_PREFIX), F.col("stored_name"))).alias("upload_path"))
    return changes.join(screened, "seq", "left")


def _cut(c: str, table: str) -> Column:
    n = LIMITS[table].get(c)
    return (F.substring(F.col(c), 1, n) if n else F.col(c)).alias(c)


def new_request_rows(applied: DataFrame) -> DataFrame:
    """Stored rows of admitted requests: pending, filed at the change's ts."""
    return applied.select(
        "id", F.col("target_id").alias("pet_id"),
        *[_cut(c, "adoptions") for c in REQUEST_FORM_FIELDS],
        F.lit("pending").alias("status"), F.col("ts").alias("created_at"))


def submit_requests(adoptions: DataFrame, pets: DataFrame, requests: DataFrame,
                    issued: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Admit, validate, number and append requests.

    Returns (adoptions, outcomes[seq, outcome, id, pet_id]).  Requests never
    change a pet, so admission depends only on the snapshot.
    """
    gated = requests.join(gate_requests(requests, pets).select("seq", "admitted"), "seq")
    outcome = (F.when(~F.col("admitted"), "unavailable")
               .when(request_invalid(), "invalid").otherwise("applied"))
    # Screened once and checkpointed: ids, outcomes and rows all read it.
    screened = gated.withColumn("outcome", outcome).transform(checkpointed)
    applied = assign_ids(screened.where(F.col("outcome") == "applied"), "seq",
                         last_id(adoptions, issued))
    new_rows = new_request_rows(applied)
    outcomes = (screened.select("seq", "outcome")
                .join(applied.select("seq", "id", F.col("target_id").alias("pet_id")),
                      "seq", "left"))
    return adoptions.unionByName(new_rows.select(*ADOPTIONS.names)), outcomes


def decide_requests(adoptions: DataFrame, pets: DataFrame,
                    decisions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply staff decisions; approved requests reserve their pets.

    Returns (adoptions, pets, outcomes[seq, outcome, pet_id]).  A request
    takes the status of its applied decision with the highest seq; every pet
    of a request that received any applied approval becomes 'reserved', even
    if it was adopted or the approval was later reversed.
    """
    known = adoptions.select(F.col("id").alias("target_id"), "pet_id", F.lit(True).alias("_known"))
    screened = (decisions.join(known, "target_id", "left")
              .withColumn("outcome",
                          F.when(~F.coalesce(F.col("status").isin(*REQUEST_STATUSES),
                                             F.lit(False)), "invalid")
                          .when(F.col("_known").isNull(), "not_found").otherwise("applied")))
    applied = screened.where(F.col("outcome") == "applied")
    latest = applied.groupBy("target_id").agg(F.max_by("status", "seq").alias("_new"))
    new_adoptions = (adoptions.join(latest.withColumnRenamed("target_id", "id"), "id", "left")
                     .withColumn("status", F.coalesce("_new", "status"))
                     .select(*ADOPTIONS.names))
    reserved = (applied.where((F.col("status") == "approved") & F.col("pet_id").isNotNull())
                .select(F.col("pet_id").alias("id")).distinct()
                .withColumn("_reserve", F.lit(True)))
    new_pets = (pets.join(reserved, "id", "left")
                .withColumn("status", F.when(F.col("_reserve"), F.lit("reserved"))
                            .otherwise(F.col("status")))
                .select(*PETS.names))
    outcomes = screened.select("seq", "outcome",
                             F.when(F.col("outcome") == "applied", F.col("pet_id")).alias("pet_id"))
    return new_adoptions, new_pets, outcomes


def new_pet_rows(applied: DataFrame) -> DataFrame:
    """Stored rows of created pets (fields typed as a create types them)."""
    typed = normalize_pet_fields(applied.withColumn("op", F.lit("create_pet")), keep=("id", "ts", "upload_path"))
    return (typed
            .select("id", "name", "species", "breed", "age_months", "size", "gender",
                    "description",
                    F.coalesce("upload_path", F.lit(DEFAULT_IMAGE)).alias("image_url"),
                    "vaccinated", "neutered", F.lit("available").alias("status"),
                    F.col("ts").alias("created_at")))


def create_pets(pets: DataFrame, creates: DataFrame, uploads: DataFrame,
                issued: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate and number new pets. Returns (pets, outcomes[seq, outcome, id])."""
    screened = with_uploads(creates, uploads).withColumn(
        "outcome", F.when(pet_invalid(), "invalid").otherwise("applied")
    ).transform(checkpointed)
    applied = assign_ids(screened.where(F.col("outcome") == "applied"), "seq",
                         last_id(pets, issued))
    outcomes = screened.select("seq", "outcome").join(applied.select("seq", "id"), "seq", "left")
    return pets.unionByName(new_pet_rows(applied).select(*PETS.names)), outcomes


_EDIT_FIELDS = ["name", "species", "breed", "age_months", "size", "gender", "description",
                "vaccinated", "neutered", "status"]


def apply_edits(pets: DataFrame, applied: DataFrame) -> DataFrame:
    """Overwrite edited pets with their latest applied edit (``seq``,
    ``target_id``, form fields, ``upload_path``); the photo changes only when
    an edit brought one."""
    typed = normalize_pet_fields(applied.withColumn("op", F.lit("update_pet")), keep=("target_id", "upload_path"))
    latest = typed.groupBy(F.col("target_id").alias("id")).agg(
        F.max_by(F.struct(*_EDIT_FIELDS), "seq").alias("_edit"),
        F.max_by("upload_path", F.when(F.col("upload_path").isNotNull(), F.col("seq")))
        .alias("_image"))
    joined = pets.join(latest, "id", "left")
    edited = F.col("_edit").isNotNull()
    return joined.select(*[
        F.when(edited, F.col(f"_edit.{c}")).otherwise(F.col(c)).alias(c) if c in _EDIT_FIELDS
        else F.coalesce("_image", "image_url").alias(c) if c == "image_url"
        else F.col(c) for c in PETS.names])


def photos_in_use(pets: DataFrame, creates: DataFrame, edits: DataFrame, deletes: DataFrame,
                  uploads: DataFrame) -> DataFrame:
    """(path): what pets show after the creates, edits and deletes; a path can repeat."""
    gone = deletes.select(F.col("target_id").alias("id"))
    shown = edit_pets(pets, edits, uploads)[0].join(gone, "id", "left_anti")
    new = with_uploads(creates, uploads).where(~pet_invalid())
    return shown.select(F.col("image_url").alias("path")).union(new.select("upload_path")).where("path is not null")


def unused_photos(pets: DataFrame, uploads: DataFrame, in_use: DataFrame) -> DataFrame:
    """(path, size_bytes) of stored photo files that are not ``in_use``.

    Files are known from accepted uploads, and from pets that show one.
    """
    stored = screen_uploads(uploads).where("verdict = 'accepted'").join(uploads.select("seq", "size_bytes"), "seq").select(
        F.concat(F.lit(UPLOAD_PREFIX), F.col("stored_name")).alias("path"), "size_bytes")
    shown = pets.where(F.startswith("image_url", F.lit(UPLOAD_PREFIX))).select(
        F.col("image_url").alias("path"), F.lit(None).cast("long").alias("size_bytes"))
    known = stored.union(shown).groupBy("path").agg(F.max("size_bytes").alias("size_bytes"))
    return known.join(in_use, "path", "left_anti")


def edit_pets(pets: DataFrame, edits: DataFrame,
              uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Full overwrites by id. Returns (pets, outcomes[seq, outcome])."""
    known = pets.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    screened = (with_uploads(edits, uploads).join(known, "target_id", "left")
              .withColumn("outcome", F.when(pet_invalid(with_status=True), "invalid")
                          .when(F.col("_known").isNull(), "not_found").otherwise("applied"))
              .transform(checkpointed))
    new_pets = apply_edits(pets, screened.where(F.col("outcome") == "applied"))
    return new_pets, screened.select("seq", "outcome")


def delete_pets(pets: DataFrame, adoptions: DataFrame,
                deletes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove pets and every request for them, whatever its status.

    Returns (pets, adoptions, outcomes[seq, outcome]).  Requests with a NULL
    pet_id, or naming a pet that stays, are kept.
    """
    known = pets.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    screened = deletes.join(known, "target_id", "left").withColumn(
        "outcome", F.when(F.col("_known"), "applied").otherwise("not_found"))
    gone = screened.where(F.col("outcome") == "applied").select(
        F.col("target_id").alias("id")).distinct()
    new_pets = pets.join(gone, "id", "left_anti")
    new_adoptions = adoptions.join(gone.withColumnRenamed("id", "pet_id"), "pet_id", "left_anti")
    return new_pets, new_adoptions, screened.select("seq", "outcome")


def insert_users(users: DataFrame, candidates: DataFrame,
                 issued: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Insert staff accounts unless the e-mail is taken (exact text).

    ``candidates`` has seq, name, email, password_hash and optionally
    created_at (the current time if there is no such column).  Among valid candidates of one free e-mail the lowest seq
    wins; the rest conflict.  Returns (users, outcomes[seq, email, outcome, id]).
    """
    invalid = _any([F.col("name").isNull(), F.col("email").isNull(),
                    F.col("password_hash").isNull(), over_limit("name", LIMITS["users"]["name"]),
                    over_limit("email", LIMITS["users"]["email"])])
    taken = users.select("email", F.lit(True).alias("_taken")).distinct()
    screened = candidates.withColumn("_invalid", invalid).join(taken, "email", "left")
    free = screened.where(~F.col("_invalid") & F.col("_taken").isNull())
    winners = free.groupBy("email").agg(F.min("seq").alias("seq")).withColumn("_wins", F.lit(True))
    screened = screened.join(winners.select("seq", "_wins"), "seq", "left").withColumn(
        "outcome", F.when(F.col("_invalid"), "invalid")
        .when(F.col("_wins").isNull(), "conflict").otherwise("applied")
    ).transform(checkpointed)
    applied = assign_ids(screened.where(F.col("outcome") == "applied"), "seq",
                         last_id(users, issued))
    created = (F.col("created_at") if "created_at" in candidates.columns
               else F.localtimestamp())
    new_rows = applied.select("id", "name", "email", "password_hash",
                              created.alias("created_at"))
    outcomes = screened.select("seq", "email", "outcome").join(
        applied.select("seq", "id"), "seq", "left")
    return users.unionByName(new_rows.select(*USERS.names)), outcomes
