"""Data-quality audits returning one row per violation.

Write-time rules (NOT NULL, VARCHAR lengths, integer parsing) and the web
forms' rules become table audits.  Each audit builds an array of possible
violations per row and explodes it, so every table is scanned once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawspark.functions import age_invalid, nz, over_limit
from pawspark.operators.feed import normalize_pet_fields
from pawspark.operators.reports import editable_pets
from pawspark.schema import GENDERS, LIMITS, NOT_NULL, PET_STATUSES, SIZES, SPECIES

def _violation(cond: Column, column: str, rule: str) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column"), F.lit(rule).alias("rule")))


def _explode(df: DataFrame, keys: list, checks: list[Column]) -> DataFrame:
    if not checks:
        return df.select(*keys, F.lit(None).cast("string").alias("column"),
                         F.lit(None).cast("string").alias("rule")).where(F.lit(False))
    found = F.array_compact(F.array(*checks))
    return (df.select(*keys, F.explode(found).alias("_v"))
            .select(*keys, F.col("_v.column").alias("column"), F.col("_v.rule").alias("rule")))


def column_checks(table: str, not_null: list[str] | None = None,
                  limits: dict[str, int] | None = None) -> list[Column]:
    """NOT NULL and length checks of a stored table's text columns."""
    not_null = NOT_NULL[table] if not_null is None else not_null
    limits = LIMITS[table] if limits is None else limits
    return ([_violation(F.col(c).isNull(), c, "not_null") for c in not_null]
            + [_violation(over_limit(c, n), c, "too_long") for c, n in limits.items()])


def check_stored_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, column, rule) for NULLs in NOT NULL columns and text
    longer than its column allows, across the stored tables."""
    parts = [_explode(df, [F.lit(name).alias("table_name"), "id"], column_checks(name))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


_PET_OPS = ("create_pet", "update_pet")


def change_column_checks(changes: DataFrame) -> list[Column]:
    """Checks a change must pass before any write, by operation."""
    op = F.col("op")
    pet, request = op.isin(*_PET_OPS), op == "submit_request"
    pet_limits = {c: n for c, n in LIMITS["pets"].items() if c != "status"}
    checks = [_violation(pet & F.col(c).isNull(), c, "not_null") for c in NOT_NULL["pets"]]
    checks += [_violation(pet & over_limit(c, n), c, "too_long") for c, n in pet_limits.items()]
    checks.append(_violation((op == "update_pet") & over_limit("status", LIMITS["pets"]["status"]),
                             "status", "too_long"))
    checks.append(_violation(pet & age_invalid("age_months"), "age_months", "not_integer"))
    checks += [_violation(request & F.col(c).isNull(), c, "not_null")
               for c in NOT_NULL["adoptions"]]
    checks += [_violation(request & over_limit(c, n), c, "too_long")
               for c, n in LIMITS["adoptions"].items() if c != "status"]
    return checks


def check_change_columns(changes: DataFrame) -> DataFrame:
    """(seq, column, rule) for create, edit and request changes that would
    break a stored column's NOT NULL, length or integer rule."""
    relevant = changes.where(F.col("op").isin(*_PET_OPS, "submit_request"))
    return _explode(relevant, ["seq"], change_column_checks(relevant))


def quarantine_changes(changes: DataFrame) -> DataFrame:
    """The violating changes themselves, each with its list of broken rules."""
    relevant = changes.where(F.col("op").isin(*_PET_OPS, "submit_request"))
    rules = F.array_compact(F.array(*change_column_checks(relevant)))
    return relevant.withColumn("violations", rules).where(F.size("violations") > 0)


def check_unique_keys(pets: DataFrame, adoptions: DataFrame, users: DataFrame) -> DataFrame:
    """(table_name, column, value, n) for key values held by several rows."""
    def repeated(df: DataFrame, table: str, column: str) -> DataFrame:
        return (df.where(F.col(column).isNotNull()).groupBy(column).count()
                .where(F.col("count") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column"),
                        F.col(column).cast("string").alias("value"), F.col("count").alias("n")))
    return reduce(DataFrame.unionByName, [
        repeated(pets, "pets", "id"), repeated(adoptions, "adoptions", "id"),
        repeated(users, "users", "id"), repeated(users, "users", "email")])


def check_request_references(adoptions: DataFrame, pets: DataFrame) -> DataFrame:
    """Requests whose non-NULL pet_id names no pet."""
    return (adoptions.where(F.col("pet_id").isNotNull())
            .join(pets.select(F.col("id").alias("pet_id")), "pet_id", "left_anti")
            .select("id", "pet_id", "status"))


# The browser's e-mail rule: permitted local characters, '@', then
# dot-separated labels of letters, digits and inner hyphens.
EMAIL_SHAPE = (r"^[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]+@"
               r"[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
               r"(?:\.[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?)*$")


def check_form_rules(pets: DataFrame, adoptions: DataFrame) -> DataFrame:
    """(table_name, id, column, rule) for rows the web forms would refuse."""
    pet_checks = [_violation(nz("name").isNull(), "name", "required")]
    for column, domain in (("species", SPECIES), ("size", SIZES), ("gender", GENDERS)):
        pet_checks.append(_violation(nz(column).isNull(), column, "required"))
        pet_checks.append(_violation(nz(column).isNotNull() & ~F.col(column).isin(*domain),
                                     column, "domain"))
    pet_checks.append(_violation(~F.coalesce(F.col("status").isin(*PET_STATUSES), F.lit(False)),
                                 "status", "domain"))
    pet_checks.append(_violation(F.coalesce(F.col("age_months") < 0, F.lit(False)),
                                 "age_months", "min"))
    email = F.regexp_replace("adopter_email", r"^\s+|\s+$", "")
    request_checks = [
        _violation(nz("adopter_name").isNull(), "adopter_name", "required"),
        _violation(nz("adopter_email").isNull(), "adopter_email", "required"),
        _violation(nz("adopter_email").isNotNull() & ~email.rlike(EMAIL_SHAPE),
                   "adopter_email", "email"),
    ]
    return _explode(pets, [F.lit("pets").alias("table_name"), "id"], pet_checks).unionByName(
        _explode(adoptions, [F.lit("adoptions").alias("table_name"), "id"], request_checks))


def _text(c: Column) -> Column:
    return c.cast("string")


def edit_roundtrip_drift(pets: DataFrame) -> DataFrame:
    """(id, column, before, after) where saving the edit form unchanged
    would change a stored value: the edit form's fields are typed back as
    an edit would type them and compared with the stored row."""
    form = editable_pets(pets).withColumn("op", F.lit("update_pet"))
    after = normalize_pet_fields(form, key="id").select(
        "id", *[F.col(c).alias(f"after_{c}") for c in _EDITED])
    both = pets.join(after, "id")
    drift = [F.when(~F.col(c).eqNullSafe(F.col(f"after_{c}")),
                    F.struct(F.lit(c).alias("column"), _text(F.col(c)).alias("before"),
                             _text(F.col(f"after_{c}")).alias("after")))
             for c in _EDITED]
    return (both.select("id", F.explode(F.array_compact(F.array(*drift))).alias("_d"))
            .select("id", "_d.column", "_d.before", "_d.after"))


_EDITED = ["name", "species", "breed", "age_months", "size", "gender", "description",
           "vaccinated", "neutered", "status"]


def label_catch_all_warnings(pets: DataFrame, adoptions: DataFrame) -> DataFrame:
    """(table_name, id, column, value, shown_as) for values that get a label
    only through a page's catch-all last branch."""
    from pawspark.functions.labels import (GENDER_OTHER, REQUEST_OTHER, SIZE_OTHER,
                                           SPECIES_OTHER, STATUS_OTHER)

    def warn(column: str, shown_when_known: tuple, known_last: str | None, shown: str):
        c = F.col(column)
        handled = c.isin(*shown_when_known) if known_last is None else \
            c.isin(*shown_when_known, known_last)
        return F.when(~F.coalesce(handled, F.lit(False)), F.struct(
            F.lit(column).alias("column"), c.alias("value"), F.lit(shown).alias("shown_as")))

    pet_warnings = [warn("size", ("small", "medium"), "large", SIZE_OTHER),
                    warn("gender", ("male",), "female", GENDER_OTHER),
                    warn("status", ("available", "adopted"), "reserved", STATUS_OTHER),
                    warn("species", ("dog", "cat"), "other", SPECIES_OTHER)]
    request_warnings = [warn("status", ("pending", "approved"), "rejected", REQUEST_OTHER)]

    def rows(df: DataFrame, table: str, checks: list[Column]) -> DataFrame:
        return (df.select(F.lit(table).alias("table_name"), "id",
                          F.explode(F.array_compact(F.array(*checks))).alias("_w"))
                .select("table_name", "id", "_w.column", "_w.value", "_w.shown_as"))

    return rows(pets, "pets", pet_warnings).unionByName(
        rows(adoptions, "adoptions", request_warnings))

