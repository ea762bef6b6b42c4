"""Request analytics: per-pet and per-adopter summaries, backlog, top pets.

Aggregations group after a map-side partial aggregate, so the hot pet (a
tenth of all requests) is collapsed inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawspark.functions import email_key
from pawspark.operators.ordering import number_within


def request_counts_per_pet(pets: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Requests per pet split by status; pets without requests get zeros."""
    s = F.col("status")
    counts = (adoptions.where(F.col("pet_id").isNotNull()).groupBy("pet_id")
              .agg(F.count(F.lit(1)).alias("n_requests"),
                   F.count_if(s == "pending").alias("n_pending"),
                   F.count_if(s == "approved").alias("n_approved"),
                   F.count_if(s == "rejected").alias("n_rejected")))
    joined = pets.select(F.col("id").alias("pet_id")).join(counts, "pet_id", "left")
    n = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
         for c in ("n_requests", "n_pending", "n_approved", "n_rejected")]
    return joined.select("pet_id", *n).withColumn(
        "n_other", F.col("n_requests") - F.col("n_pending") - F.col("n_approved")
        - F.col("n_rejected"))


def adopter_request_history(adoptions: DataFrame) -> DataFrame:
    """Per adopter identity: requests, distinct pets, approvals, first/last."""
    return (adoptions.withColumn("email_key", email_key("adopter_email"))
            .groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_distinct("pet_id").alias("n_pets"),
                 F.count_if(F.col("status") == "approved").alias("n_approved"),
                 F.min("created_at").alias("first_request_at"),
                 F.max("created_at").alias("last_request_at")))


def pending_backlog_by_day(adoptions: DataFrame) -> DataFrame:
    """Pending requests per filing day and cumulatively up to that day.

    The running sum is over the per-day table, whose size is the number of
    distinct days, not the number of requests.
    """
    per_day = (adoptions.where(F.col("status") == "pending")
               .groupBy(F.to_date("created_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    upto = Window.partitionBy(F.col("day").isNull()).orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    return per_day.select("day", "n", F.sum("n").over(upto).cast("long").alias("n_cumulative"))


def most_requested_pets(adoptions: DataFrame, pets: DataFrame, k: int = 10) -> DataFrame:
    """The k existing pets with the most requests (ties by lower pet id)."""
    counts = (adoptions.where(F.col("pet_id").isNotNull()).groupBy("pet_id")
              .agg(F.count(F.lit(1)).alias("n")))
    named = counts.join(pets.select(F.col("id").alias("pet_id"), "name", "status"), "pet_id")
    order = [F.col("n").desc(), F.col("pet_id").asc()]
    top = named.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "pet_id", "name", "status", "n")


def requests_on_unavailable_pets(adoptions: DataFrame, pets: DataFrame) -> DataFrame:
    """Pending requests whose existing pet is no longer available."""
    closed = (pets.where(~F.col("status").eqNullSafe("available"))
              .select(F.col("id").alias("pet_id"), F.col("status").alias("pet_status")))
    return (adoptions.where(F.col("status") == "pending")
            .join(closed, "pet_id").select("id", "pet_id", "pet_status", "created_at"))


def pets_with_multiple_approvals(adoptions: DataFrame) -> DataFrame:
    """Pets with two or more approved requests, with the lowest/highest ids."""
    return (adoptions.where(F.col("pet_id").isNotNull() & (F.col("status") == "approved"))
            .groupBy("pet_id")
            .agg(F.count(F.lit(1)).alias("n_approved"), F.min("id").alias("first_approved_id"),
                 F.max("id").alias("last_approved_id"))
            .where(F.col("n_approved") >= 2))


def repeated_adopter_requests(adoptions: DataFrame) -> DataFrame:
    """The same adopter identity asking for the same pet twice or more.

    Groups are counted first (combined map-side); ids are gathered only for
    the groups that repeat, so single requests never build a list.
    """
    keyed = (adoptions.where(F.col("pet_id").isNotNull())
             .select("pet_id", email_key("adopter_email").alias("email_key"), "id"))
    repeated = (keyed.groupBy("pet_id", "email_key").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= 2))
    ids = (keyed.join(repeated.select("pet_id", "email_key"), ["pet_id", "email_key"], "left_semi")
           .groupBy("pet_id", "email_key")
           .agg(F.sort_array(F.collect_list("id")).alias("request_ids")))
    return repeated.join(ids, ["pet_id", "email_key"]).select(
        "pet_id", "email_key", "n", "request_ids")


def stale_requests(adoptions: DataFrame, pets: DataFrame, days: int, now: str) -> DataFrame:
    """Requests pending for more than ``days`` days although their pet is still available.

    ``rank`` numbers each pet's requests, the oldest first.
    """
    report_time = F.lit(now).cast("timestamp_ntz")
    old = adoptions.where((F.col("status") == "pending")
                          & (F.timestamp_diff("MICROSECOND", F.col("created_at"), report_time) > days * 86_400_000_000))
    open_pets = pets.where("status = 'available'").select(F.col("id").alias("pet_id"))
    waiting = old.join(open_pets, "pet_id", "left_semi").select("pet_id", "id", "adopter_name", "adopter_email", "created_at")
    ranked = number_within(waiting, "pet_id", [F.col("created_at"), F.col("id")], "rank")
    return ranked.select("pet_id", "rank", "id", "adopter_name", "adopter_email", "created_at",
                         F.timestamp_diff("DAY", F.col("created_at"), report_time).alias("days_pending"))


def reservations_without_approval(pets: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Reserved pets that no approved request names, with the pending request filed first."""
    pending = F.col("status") == "pending"
    filed = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id")
    requests = adoptions.groupBy("pet_id").agg(
        F.count_if(F.col("status") == "approved").alias("approved"), F.count_if(pending).alias("n_pending"),
        F.min(F.when(pending, filed)).alias("first"))
    reserved = pets.where("status = 'reserved'").select(F.col("id").alias("pet_id"), "name")
    return (reserved.join(requests, "pet_id", "left").where("coalesce(approved, 0) = 0")
            .select(F.col("pet_id").alias("id"), "name", F.coalesce("n_pending", F.lit(0)).cast("long").alias("n_pending"),
                    F.col("first.id").alias("next_request_id")))


def adoption_funnel(adoptions: DataFrame, pets: DataFrame) -> DataFrame:
    """Requests by the month they were filed in and the pet's species: filed, approved, pets adopted."""
    named = pets.select(F.col("id").alias("pet_id"), "species", F.col("status").alias("pet_status"))
    approved = F.col("status") == "approved"
    return (adoptions.join(named, "pet_id", "left")
            .groupBy(F.trunc(F.to_date("created_at"), "MM").alias("month"), "species")
            .agg(F.count(F.lit(1)).alias("n_filed"), F.count_if(approved).alias("n_approved"),
                 F.count_distinct(F.when(approved & (F.col("pet_status") == "adopted"), F.col("pet_id"))).alias("n_pets_adopted")))
