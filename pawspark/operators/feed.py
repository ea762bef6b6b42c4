"""Screening of the raw inputs: the change feed, uploads and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawspark.functions import (age_invalid, checkbox, extension, nz, parse_age,
                                stored_name, upload_verdict)
from pawspark.operators.ordering import dedup_by, prior_max
from pawspark.schema import REQUEST_STATUSES


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per seq; rows sharing a seq are redelivered copies."""
    return dedup_by(changes, "seq")


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    return dedup_by(uploads, "seq")


def screen_uploads(uploads: DataFrame) -> DataFrame:
    """(seq, ext, verdict, stored_name) per upload; stored_name only when
    the photo is accepted."""
    ext = extension("original_name")
    verdict = upload_verdict(ext, "mime_type", "size_bytes")
    return (uploads.select("seq", "ts", ext.alias("ext"), verdict.alias("verdict"))
            .select("seq", "ext", "verdict",
                    F.when(F.col("verdict") == "accepted",
                           stored_name("ts", "seq", "ext")).alias("stored_name")))


def screen_decisions(changes: DataFrame) -> DataFrame:
    """Staff decisions with valid = status is a request status (never NULL)."""
    return (changes.where(F.col("op") == "set_status")
            .select("seq", "target_id", "status",
                    F.coalesce(F.col("status").isin(*REQUEST_STATUSES), F.lit(False))
                    .alias("valid")))


_TEXT_LIMITS = {"name": 100, "species": 50, "breed": 100, "size": 20, "gender": 10,
                "description": None}


def normalize_pet_fields(changes: DataFrame, key: str = "seq", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed pet values from create ('create') and edit ('edit') form fields.

    Text keeps NULL and '' and is cut to its column length; the age is the
    leading integer (age_invalid marks non-empty text without one); the
    checkboxes are true only for 'on'; an edit's missing status is
    'available' and a create is always 'available'.  Columns named in ``keep`` stay.
    """
    mode = F.when(F.col("op") == "create_pet", "create").when(F.col("op") == "update_pet", "edit")
    text = [(F.substring(F.col(c), 1, n) if n else F.col(c)).alias(c)
            for c, n in _TEXT_LIMITS.items()]
    status = F.when(mode == "create", F.lit("available")).otherwise(
        F.coalesce(nz("status"), F.lit("available")))
    return (changes.where(mode.isNotNull())
            .select(key, *keep, mode.alias("mode"), *text[:3],
                    parse_age("age_months").alias("age_months"),
                    age_invalid("age_months").alias("age_invalid"),
                    *text[3:],
                    checkbox("vaccinated").alias("vaccinated"),
                    checkbox("neutered").alias("neutered"),
                    status.alias("status")))


def gate_requests(requests: DataFrame, pets: DataFrame) -> DataFrame:
    """(seq, target_id, admitted): admitted when the target pet exists and
    is available; every other case is one and the same refusal."""
    open_ids = (pets.where(F.col("status") == "available")
                .select(F.col("id").alias("target_id"), F.lit(True).alias("_open")))
    return (requests.select("seq", "target_id").join(open_ids, "target_id", "left")
            .select("seq", "target_id", F.coalesce("_open", F.lit(False)).alias("admitted")))


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes whose ts is earlier than that of some change with a lower seq."""
    scanned = prior_max(changes.select("seq", "ts"), "seq", "ts", "prior_max_ts")
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("prior_max_ts"))
    return (scanned.where(F.col("ts") < F.col("prior_max_ts"))
            .select("seq", "ts", "prior_max_ts", whole_seconds(micros).alias("lag_seconds")))


def orphan_uploads(uploads: DataFrame, changes: DataFrame) -> DataFrame:
    """Uploads whose seq is no create or edit: 'no_change' or 'other_op'."""
    ops = changes.select("seq", "op")
    return (uploads.join(ops, "seq", "left")
            .where(~F.coalesce(F.col("op").isin("create_pet", "update_pet"), F.lit(False)))
            .select("seq", "original_name",
                    F.when(F.col("op").isNull(), "no_change").otherwise("other_op")
                    .alias("reason")))


def decision_latency(adoptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Per stored request, its first valid decision in the feed and the whole
    seconds from filing to it (negative for a late change)."""
    decisions = (changes.where((F.col("op") == "set_status")
                               & F.col("status").isin(*REQUEST_STATUSES))
                 .select(F.col("target_id").alias("id"), "seq", "status", "ts"))
    first = decisions.groupBy("id").agg(
        F.min(F.struct("seq", "status", "ts")).alias("_first"))
    joined = first.join(adoptions.select("id", "created_at"), "id")
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("_first.ts"))
    return joined.select(
        "id", F.col("_first.seq").alias("first_decision_seq"),
        F.col("_first.status").alias("decision"),
        whole_seconds(micros).alias("seconds"))


def whole_seconds(micros):
    """Whole seconds of a microsecond count, rounded toward zero."""
    return (F.signum(micros) * F.floor(F.abs(micros) / 1000000)).cast("long")

