"""Page views as tables: cards, details, staff lists, queue and edit forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawspark.functions import (
    AGE_UNKNOWN_DETAIL, age_label, breed_label, gender_label, image_or_default,
    message_preview, next_actions, nz, pet_status_label, pet_tags, request_date,
    request_status_label, size_label, species_icon, species_label, status_banner,
    yes_no)


def pet_cards(pets: DataFrame, *keep: str) -> DataFrame:
    """Catalog cards: image, species, breed and age labels, and tags."""
    return pets.select(
        *keep, "id", "name",
        image_or_default("image_url").alias("image"),
        species_label("species").alias("species_label"),
        breed_label("breed").alias("breed_label"),
        age_label("age_months").alias("age_label"),
        pet_tags("vaccinated", "neutered", "size").alias("tags"))


def pet_details(pets: DataFrame) -> DataFrame:
    """Detail page: labels, health answers, status banner and can_request."""
    return pets.select(
        "id", "name",
        image_or_default("image_url").alias("image"),
        breed_label("breed").alias("breed_label"),
        nz("description").alias("description"),
        species_label("species").alias("species_label"),
        gender_label("gender").alias("gender_label"),
        age_label("age_months", AGE_UNKNOWN_DETAIL).alias("age_label"),
        size_label("size").alias("size_label"),
        yes_no("vaccinated").alias("vaccinated_label"),
        yes_no("neutered").alias("neutered_label"),
        status_banner("status").alias("status_banner"),
        F.col("status").eqNullSafe("available").alias("can_request"))


def pet_inventory(pets: DataFrame, *keep: str) -> DataFrame:
    """Staff list row of a pet in any status."""
    return pets.select(
        *keep, "id", "name",
        species_label("species").alias("species_label"),
        breed_label("breed").alias("breed_label"),
        size_label("size").alias("size_label"),
        pet_status_label("status").alias("status_label"))


def request_queue(requests: DataFrame, *keep: str) -> DataFrame:
    """Staff queue row of a request joined to its pet (pet_name, pet_species)."""
    return requests.select(
        *keep, "id", "pet_id", "pet_name",
        species_icon("pet_species").alias("pet_icon"),
        "adopter_name", "adopter_email",
        nz("adopter_phone").alias("adopter_phone"),
        message_preview("message").alias("message_preview"),
        request_date("created_at").alias("request_date"),
        request_status_label("status").alias("status_label"),
        next_actions("status").alias("next_actions"))


def editable_pets(pets: DataFrame) -> DataFrame:
    """Stored pets turned back into the raw fields of the edit form.

    Text NULL shows as '', age NULL or 0 as '', a true flag as 'on' and a
    missing status as 'available'; saving them back is not an identity.
    """
    text = ["name", "species", "breed", "size", "gender", "description"]
    age = F.col("age_months")
    return pets.select(
        "id",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text[:3]],
        F.when(age.isNull() | (age == 0), F.lit("")).otherwise(age.cast("string"))
        .alias("age_months"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text[3:]],
        F.when(F.col("vaccinated"), F.lit("on")).alias("vaccinated"),
        F.when(F.col("neutered"), F.lit("on")).alias("neutered"),
        F.coalesce(nz("status"), F.lit("available")).alias("status"))
