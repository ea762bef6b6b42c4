"""Data-quality jobs over the stored tables and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawspark.operators import feed, quality
from pawspark.session import new_run_dir
from pawspark.sources.sinks import write_parquet
from pawspark.sources.tables import load_table


def check_change_columns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Violations of stored-column rules in the feed; the violating changes
    are quarantined with their rules under ``out``."""
    changes = feed.distinct_changes(load_table(spark, root, "changes"))
    out = out or new_run_dir(spark, "check_change_columns")
    write_parquet(quality.quarantine_changes(changes), f"{out}/quarantine")
    return quality.check_change_columns(changes)


def check_stored_columns(spark: SparkSession, root: str) -> DataFrame:
    tables = {n: load_table(spark, root, n) for n in ("pets", "adoptions", "users")}
    return quality.check_stored_columns(tables)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    pets, adoptions, users = (load_table(spark, root, n) for n in ("pets", "adoptions", "users"))
    return quality.check_unique_keys(pets, adoptions, users)


def check_request_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_request_references(load_table(spark, root, "adoptions"),
                                            load_table(spark, root, "pets"))


def check_form_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_form_rules(load_table(spark, root, "pets"),
                                    load_table(spark, root, "adoptions"))


def edit_roundtrip_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.edit_roundtrip_drift(load_table(spark, root, "pets"))


def label_catch_all_warnings(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_catch_all_warnings(load_table(spark, root, "pets"),
                                            load_table(spark, root, "adoptions"))


_RT = "length(rtrim({c}))"

CHECK_CHANGE_COLUMNS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM changes
           WHERE op IN ('create_pet', 'update_pet', 'submit_request')),
v AS (
  SELECT seq, 'name' AS column, 'not_null' AS rule FROM c WHERE op <> 'submit_request' AND name IS NULL
  UNION ALL SELECT seq, 'species', 'not_null' FROM c WHERE op <> 'submit_request' AND species IS NULL
  UNION ALL SELECT seq, 'name', 'too_long' FROM c WHERE op <> 'submit_request' AND length(rtrim(name)) > 100
  UNION ALL SELECT seq, 'species', 'too_long' FROM c WHERE op <> 'submit_request' AND length(rtrim(species)) > 50
  UNION ALL SELECT seq, 'breed', 'too_long' FROM c WHERE op <> 'submit_request' AND length(rtrim(breed)) > 100
  UNION ALL SELECT seq, 'size', 'too_long' FROM c WHERE op <> 'submit_request' AND length(rtrim(size)) > 20
  UNION ALL SELECT seq, 'gender', 'too_long' FROM c WHERE op <> 'submit_request' AND length(rtrim(gender)) > 10
  UNION ALL SELECT seq, 'status', 'too_long' FROM c WHERE op = 'update_pet' AND length(rtrim(status)) > 20
  UNION ALL SELECT seq, 'age_months', 'not_integer' FROM c
    WHERE op <> 'submit_request' AND nullif(age_months, '') IS NOT NULL
      AND TRY_CAST(nullif(regexp_extract(age_months, '^[ \\t\\n\\r\\f\\v]*([+-]?[0-9]+)', 1), '') AS INTEGER) IS NULL
  UNION ALL SELECT seq, 'adopter_name', 'not_null' FROM c WHERE op = 'submit_request' AND adopter_name IS NULL
  UNION ALL SELECT seq, 'adopter_email', 'not_null' FROM c WHERE op = 'submit_request' AND adopter_email IS NULL
  UNION ALL SELECT seq, 'adopter_name', 'too_long' FROM c WHERE op = 'submit_request' AND length(rtrim(adopter_name)) > 100
  UNION ALL SELECT seq, 'adopter_email', 'too_long' FROM c WHERE op = 'submit_request' AND length(rtrim(adopter_email)) > 150
  UNION ALL SELECT seq, 'adopter_phone', 'too_long' FROM c WHERE op = 'submit_request' AND length(rtrim(adopter_phone)) > 20)
SELECT seq, "column", rule FROM v
"""

CHECK_STORED_COLUMNS_SQL = """
SELECT 'pets' AS table_name, id, 'name' AS column, 'not_null' AS rule FROM pets WHERE name IS NULL
UNION ALL SELECT 'pets', id, 'species', 'not_null' FROM pets WHERE species IS NULL
UNION ALL SELECT 'pets', id, 'name', 'too_long' FROM pets WHERE length(rtrim(name)) > 100
UNION ALL SELECT 'pets', id, 'species', 'too_long' FROM pets WHERE length(rtrim(species)) > 50
UNION ALL SELECT 'pets', id, 'breed', 'too_long' FROM pets WHERE length(rtrim(breed)) > 100
UNION ALL SELECT 'pets', id, 'size', 'too_long' FROM pets WHERE length(rtrim(size)) > 20
UNION ALL SELECT 'pets', id, 'gender', 'too_long' FROM pets WHERE length(rtrim(gender)) > 10
UNION ALL SELECT 'pets', id, 'status', 'too_long' FROM pets WHERE length(rtrim(status)) > 20
UNION ALL SELECT 'adoptions', id, 'adopter_name', 'not_null' FROM adoptions WHERE adopter_name IS NULL
UNION ALL SELECT 'adoptions', id, 'adopter_email', 'not_null' FROM adoptions WHERE adopter_email IS NULL
UNION ALL SELECT 'adoptions', id, 'adopter_name', 'too_long' FROM adoptions WHERE length(rtrim(adopter_name)) > 100
UNION ALL SELECT 'adoptions', id, 'adopter_email', 'too_long' FROM adoptions WHERE length(rtrim(adopter_email)) > 150
UNION ALL SELECT 'adoptions', id, 'adopter_phone', 'too_long' FROM adoptions WHERE length(rtrim(adopter_phone)) > 20
UNION ALL SELECT 'adoptions', id, 'status', 'too_long' FROM adoptions WHERE length(rtrim(status)) > 20
UNION ALL SELECT 'users', id, 'name', 'not_null' FROM users WHERE name IS NULL
UNION ALL SELECT 'users', id, 'email', 'not_null' FROM users WHERE email IS NULL
UNION ALL SELECT 'users', id, 'password_hash', 'not_null' FROM users WHERE password_hash IS NULL
UNION ALL SELECT 'users', id, 'name', 'too_long' FROM users WHERE length(rtrim(name)) > 100
UNION ALL SELECT 'users', id, 'email', 'too_long' FROM users WHERE length(rtrim(email)) > 150
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'pets' AS table_name, 'id' AS column, CAST(id AS VARCHAR) AS value, count(*) AS n
  FROM pets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'adoptions', 'id', CAST(id AS VARCHAR), count(*) FROM adoptions
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users', 'id', CAST(id AS VARCHAR), count(*) FROM users
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users', 'email', email, count(*) FROM users
  WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

CHECK_REQUEST_REFERENCES_SQL = """
SELECT id, pet_id, status FROM adoptions a
WHERE pet_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pets p WHERE p.id = a.pet_id)
"""

CHECK_FORM_RULES_SQL = r"""
SELECT 'pets' AS table_name, id, 'name' AS column, 'required' AS rule FROM pets WHERE nullif(name, '') IS NULL
UNION ALL SELECT 'pets', id, 'species', 'required' FROM pets WHERE nullif(species, '') IS NULL
UNION ALL SELECT 'pets', id, 'species', 'domain' FROM pets
  WHERE nullif(species, '') IS NOT NULL AND species NOT IN ('dog', 'cat', 'other')
UNION ALL SELECT 'pets', id, 'size', 'required' FROM pets WHERE nullif(size, '') IS NULL
UNION ALL SELECT 'pets', id, 'size', 'domain' FROM pets
  WHERE nullif(size, '') IS NOT NULL AND size NOT IN ('small', 'medium', 'large')
UNION ALL SELECT 'pets', id, 'gender', 'required' FROM pets WHERE nullif(gender, '') IS NULL
UNION ALL SELECT 'pets', id, 'gender', 'domain' FROM pets
  WHERE nullif(gender, '') IS NOT NULL AND gender NOT IN ('male', 'female')
UNION ALL SELECT 'pets', id, 'status', 'domain' FROM pets
  WHERE status IS NULL OR status NOT IN ('available', 'reserved', 'adopted')
UNION ALL SELECT 'pets', id, 'age_months', 'min' FROM pets WHERE age_months < 0
UNION ALL SELECT 'adoptions', id, 'adopter_name', 'required' FROM adoptions WHERE nullif(adopter_name, '') IS NULL
UNION ALL SELECT 'adoptions', id, 'adopter_email', 'required' FROM adoptions WHERE nullif(adopter_email, '') IS NULL
UNION ALL SELECT 'adoptions', id, 'adopter_email', 'email' FROM adoptions
  WHERE nullif(adopter_email, '') IS NOT NULL AND NOT regexp_full_match(
    regexp_replace(adopter_email, '^\s+|\s+$', '', 'g'),
    '[A-Za-z0-9.!#$%&''*+/=?^_`{|}~-]+@[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?(\.[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?)*')
"""

EDIT_ROUNDTRIP_DRIFT_SQL = """
SELECT id, 'breed' AS column, NULL AS before, '' AS after FROM pets WHERE breed IS NULL
UNION ALL SELECT id, 'name', NULL, '' FROM pets WHERE name IS NULL
UNION ALL SELECT id, 'species', NULL, '' FROM pets WHERE species IS NULL
UNION ALL SELECT id, 'age_months', '0', NULL FROM pets WHERE age_months = 0
UNION ALL SELECT id, 'size', NULL, '' FROM pets WHERE size IS NULL
UNION ALL SELECT id, 'gender', NULL, '' FROM pets WHERE gender IS NULL
UNION ALL SELECT id, 'description', NULL, '' FROM pets WHERE description IS NULL
UNION ALL SELECT id, 'vaccinated', NULL, 'false' FROM pets WHERE vaccinated IS NULL
UNION ALL SELECT id, 'neutered', NULL, 'false' FROM pets WHERE neutered IS NULL
UNION ALL SELECT id, 'status', status, 'available' FROM pets WHERE nullif(status, '') IS NULL
"""

LABEL_CATCH_ALL_WARNINGS_SQL = """
SELECT 'pets' AS table_name, id, 'size' AS column, size AS value, 'Grande' AS shown_as FROM pets
  WHERE size IS NULL OR size NOT IN ('small', 'medium', 'large')
UNION ALL SELECT 'pets', id, 'gender', gender, '♀ Fêmea' FROM pets
  WHERE gender IS NULL OR gender NOT IN ('male', 'female')
UNION ALL SELECT 'pets', id, 'status', status, 'Reservado' FROM pets
  WHERE status IS NULL OR status NOT IN ('available', 'adopted', 'reserved')
UNION ALL SELECT 'pets', id, 'species', species, '🐾 Outro' FROM pets
  WHERE species IS NULL OR species NOT IN ('dog', 'cat', 'other')
UNION ALL SELECT 'adoptions', id, 'status', status, '❌ Rejeitada' FROM adoptions
  WHERE status IS NULL OR status NOT IN ('pending', 'approved', 'rejected')
"""
