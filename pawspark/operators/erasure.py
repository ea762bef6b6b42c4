"""Erase people's personal data from stored requests, the change feed and form bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawspark.functions import email_key, nz
from pawspark.operators.forms import posts_to_changes

# The key of each table, and what an erased row holds instead of its personal data.
ERASED = {
    "adoptions": ("id", {"adopter_name": "", "adopter_email": "", "adopter_phone": None,
                         "adopter_address": None, "message": None}),
    "changes": ("seq", {"adopter_name": "", "adopter_email": "", "adopter_phone": None,
                        "adopter_address": None, "message": None}),
    "form_posts": ("post_id", {"body": ""}),
}


def address_keys(rows: DataFrame, column: str = "adopter_email") -> DataFrame:
    """(email): distinct addresses as they are compared; none for NULL or blank ones."""
    return rows.select(nz(email_key(column)).alias("email")).where("email is not null").distinct()


def turned_away(adoptions: DataFrame, changes: DataFrame, parsed_posts: DataFrame, pets: DataFrame) -> DataFrame:
    """(email) of everyone whose request was rejected, or named no available pet on arrival."""
    filed = changes.unionByName(posts_to_changes(parsed_posts)).where("op = 'submit_request'")
    open_pets = pets.where("status = 'available'").select(F.col("id").alias("target_id"))
    refused = filed.join(open_pets, "target_id", "left_anti").select("adopter_email")
    return address_keys(adoptions.where("status = 'rejected'").select("adopter_email").union(refused))


def rows_of_people(tables: dict[str, DataFrame], emails: DataFrame) -> DataFrame:
    """(table_name, row_id) of every row with a listed address, once for redelivered copies.

    Each table has its key and an adopter_email; rows without one are left out before
    the join, so they don't meet in one task.
    """
    found = None
    for name, rows in tables.items():
        keyed = rows.select(F.lit(name).alias("table_name"), F.col(ERASED[name][0]).alias("row_id"),
                            nz(email_key("adopter_email")).alias("email")).where("email is not null")
        hits = keyed.join(emails, "email", "left_semi").select("table_name", "row_id").distinct()
        found = hits if found is None else found.unionByName(hits)
    return found


def erase_rows(rows: DataFrame, name: str, found: DataFrame) -> DataFrame:
    """The table ``name`` with the personal data of its ``found`` rows gone; all rows stay."""
    key, blanks = ERASED[name]
    marks = found.where(F.col("table_name") == name).select(F.col("row_id").alias(key), F.lit(True).alias("_erase"))
    return rows.join(marks, key, "left").select(*[
        F.when(F.col("_erase"), F.lit(blanks[c])).otherwise(F.col(c)).alias(c) if c in blanks else F.col(c)
        for c in rows.columns])
