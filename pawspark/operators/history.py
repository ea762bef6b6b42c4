"""What happened to each pet over a change feed: its versions, returns and first reservation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawspark.functions import email_key, nz
from pawspark.operators.changes import new_pet_rows, pet_invalid, with_uploads
from pawspark.operators.feed import normalize_pet_fields, whole_seconds
from pawspark.operators.ordering import last_before, last_values_before, number_within
from pawspark.operators.replay import FeedResult
from pawspark.schema import PETS
from pawspark.session import staged

# What an edit overwrites; photo and status can also come from elsewhere.
_DETAILS = ["name", "species", "breed", "age_months", "size", "gender", "description", "vaccinated", "neutered"]


def pet_versions(pets: DataFrame, result: FeedResult) -> DataFrame:
    """Every state of every pet's row: (id, version, from_seq, to_seq, the pet's columns).

    ``result`` is what the feed made of ``pets``.  Each edit or approval starts from
    the last details, photo and status before it, and makes a version only if
    something differs then.  No task has to hold a pet that changed very often.
    """
    details = normalize_pet_fields(result.forms.where("op = 'update_pet' and not invalid"), keep=("upload_path",)).select(
        "seq", F.col("upload_path").alias("photo"), F.struct(*_DETAILS).alias("details"))
    steps = result.changes.where("effect is not null").select(
        "seq", F.col("pet_key").alias("id"), F.col("effect").alias("status")).join(details, "seq", "left")
    known = last_values_before(steps, "id", "seq", {"details": "old_details", "photo": "old_photo", "status": "old_status"})
    start = pets.select("id", F.struct(*_DETAILS).alias("first_details"), F.col("image_url").alias("first_photo"),
                        F.col("status").alias("first_status"), "created_at")
    known = known.join(start, "id")
    # The status can be NULL only in the stored row, where no earlier effect replaces it.
    old = {c: F.coalesce(f"old_{c}", f"first_{c}") for c in ("details", "photo", "status")}
    new = {c: F.coalesce(F.col(c), value) for c, value in old.items()}
    same = [new[c].eqNullSafe(old[c]) for c in old]
    changed = known.where(~(same[0] & same[1] & same[2])).select(
        "id", F.col("seq").alias("from_seq"), new["details"].alias("now"), new["photo"].alias("image_url"),
        new["status"].alias("status"), "created_at").select(
        "from_seq", *[F.col(f"now.{c}").alias(c) if c in _DETAILS else F.col(c) for c in PETS.names])
    created = new_pet_rows(result.created).join(result.created.select("id", F.col("seq").alias("from_seq")), "id")
    # Versions are numbered by their ids alone; whole rows are joined only once.
    rows = staged(pets.select(F.lit(None).cast("long").alias("from_seq"), *PETS.names)
                  .unionByName(changed).unionByName(created).withColumn("row", F.monotonically_increasing_id()), "pet-rows")
    numbered = number_within(rows.select("row", "id", "from_seq"), "id", [F.col("from_seq").asc_nulls_first()], "version")
    following = numbered.select("id", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("next_seq"))
    deletes = result.changes.where("op = 'delete_pet' and outcome = 'applied'").select(
        F.col("pet_key").alias("id"), F.col("seq").alias("gone_seq"))
    spans = numbered.join(following, ["id", "version"], "left").join(deletes, "id", "left").select(
        "row", "version", F.coalesce("next_seq", "gone_seq").alias("to_seq"))
    return rows.join(spans, "row").select("id", "version", "from_seq", "to_seq", *PETS.names[1:])


def return_notices(result: FeedResult) -> DataFrame:
    """Who to tell that a pet is back: one row for each pet, adopter and return.

    A request refused because its pet was taken is answered by the next edit that
    makes the pet available.  Adopters are told apart by their e-mail key; without
    one there is nobody to tell.
    """
    edit = (F.col("op") == "update_pet") & (F.col("effect") == "available")
    refused = ((F.col("op") == "submit_request") & F.col("pet_known") & F.col("alive")
               & ~F.col("status_seen").eqNullSafe("available"))
    forms = result.forms.where("op in ('update_pet', 'submit_request')").select("seq", "ts", "name", "adopter_email")
    met = result.changes.where(edit | refused).join(forms, "seq").select(
        F.col("pet_key").alias("pet_id"), (-F.col("seq")).alias("backwards"),
        F.when(edit, F.struct("seq", "ts", F.substring("name", 1, 100).alias("name"))).alias("back"),
        F.when(F.col("op") == "submit_request", nz(email_key("adopter_email"))).alias("email_key"))
    # Seen backwards, the next return is the last one before.
    answered = last_before(met, "pet_id", "backwards", "back", "next").where("email_key is not null and next is not null")
    return (answered.groupBy("pet_id", "email_key", F.col("next.seq").alias("back_seq"))
            .agg(F.first("next.ts").alias("back_at"), F.first("next.name").alias("pet_name"),
                 F.count(F.lit(1)).alias("n_refused")))


def first_reservations(pets: DataFrame, adoptions: DataFrame, changes: DataFrame, uploads: DataFrame,
                       snapshot_time: str) -> DataFrame:
    """The first change that reserved each pet, and the seconds to it from its creation and from the snapshot.

    An approved request reserves its pet, and so does an edit to that status.  Pets
    deleted before, or never reserved, give no row.
    """
    named = adoptions.where("pet_id is not null").select(F.col("id").alias("target_id"), "pet_id")
    approvals = changes.where("op = 'set_status' and status = 'approved'").join(named, "target_id").select(
        F.col("pet_id").alias("id"), "seq", "ts")
    edits = with_uploads(changes.where("op = 'update_pet' and status = 'reserved'"), uploads).where(
        ~pet_invalid(with_status=True)).select(F.col("target_id").alias("id"), "seq", "ts")
    deletes = changes.where("op = 'delete_pet'").select(F.col("target_id").alias("id"), "seq")
    marked = approvals.unionByName(edits).select("id", F.struct("seq", "ts").alias("reserved"), F.lit(None).cast("long").alias("gone"))
    # If the first reservation comes after the delete, so do all others.
    first = (marked.unionByName(deletes.select("id", F.lit(None).cast(marked.schema["reserved"].dataType).alias("reserved"),
                                               F.col("seq").alias("gone")))
             .groupBy("id").agg(F.min("reserved").alias("reserved"), F.min("gone").alias("gone"))
             .where("reserved is not null and (gone is null or reserved.seq < gone)"))
    seconds = lambda since: whole_seconds(F.timestamp_diff("MICROSECOND", since, F.col("reserved.ts")))
    return first.join(pets.select("id", "species", "created_at"), "id").select(
        "id", "species", F.col("reserved.seq").alias("reserved_seq"), F.col("reserved.ts").alias("reserved_at"),
        seconds(F.col("created_at")).alias("seconds_from_creation"),
        seconds(F.lit(snapshot_time).cast("timestamp_ntz")).alias("seconds_from_snapshot"))


def waiting_by_species(reservations: DataFrame) -> DataFrame:
    """Pets reserved per species, with the mean and the approximate median of both times."""
    times = ("seconds_from_creation", "seconds_from_snapshot")
    return reservations.groupBy("species").agg(
        F.count(F.lit(1)).alias("n_pets"), *[F.avg(c).alias(f"mean_{c}") for c in times],
        *[F.percentile_approx(c, 0.5).alias(f"median_{c}") for c in times])
