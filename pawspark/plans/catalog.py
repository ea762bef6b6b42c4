"""Catalog and page jobs: what visitors and staff see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawspark.operators import catalog, reports
from pawspark.sources.tables import load_table


def featured_pet_cards(spark: SparkSession, root: str) -> DataFrame:
    """Home page: the six newest available pets as catalog cards."""
    pets = load_table(spark, root, "pets")
    return reports.pet_cards(catalog.featured_pets(pets, 6), "rank")


def catalog_search_cards(spark: SparkSession, root: str, species: str | None = None,
                         size: str | None = None, gender: str | None = None) -> DataFrame:
    """Public search, newest first, as numbered cards (all matches)."""
    pets = load_table(spark, root, "pets")
    found = catalog.search_pets(pets, species, size, gender)
    return reports.pet_cards(catalog.ranked_newest_first(found), "rank")


def search_result_count(spark: SparkSession, root: str, species: str | None = None,
                        size: str | None = None, gender: str | None = None) -> DataFrame:
    """How many available pets a search finds, and whether none."""
    pets = load_table(spark, root, "pets")
    return catalog.result_count(catalog.search_pets(pets, species, size, gender))


def pet_detail_views(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Detail page of each pet (or of the given ids), whatever its status."""
    pets = load_table(spark, root, "pets")
    if ids is not None:
        pets = catalog.pets_by_id(pets, spark.createDataFrame([(i,) for i in ids], "id long"))
    return reports.pet_details(pets)


def staff_pet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Staff list of every pet, newest first, with labels."""
    pets = load_table(spark, root, "pets")
    return reports.pet_inventory(catalog.ranked_newest_first(pets), "rank")


def request_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Staff queue of requests of existing pets, newest first."""
    adoptions, pets = load_table(spark, root, "adoptions"), load_table(spark, root, "pets")
    joined = catalog.requests_with_pets(adoptions, pets)
    ranked = catalog.ranked_newest_first(joined)
    return reports.request_queue(ranked, "rank")


def requests_with_pets(spark: SparkSession, root: str) -> DataFrame:
    """Every request naming an existing pet, plus the pet's name and species."""
    adoptions, pets = load_table(spark, root, "adoptions"), load_table(spark, root, "pets")
    ranked = catalog.ranked_newest_first(catalog.requests_with_pets(adoptions, pets))
    return ranked.select("rank", *adoptions.columns, "pet_name", "pet_species")


def staff_lookup_by_email(spark: SparkSession, root: str,
                          emails: list[str] | None = None) -> DataFrame:
    """Staff accounts for a list of login e-mails (default: every stored
    e-mail and its upper-cased form); hashes are never returned."""
    users = load_table(spark, root, "users")
    if emails is None:
        wanted = users.select("email").unionByName(users.select(F.upper("email").alias("email")))
    else:
        wanted = spark.createDataFrame([(e,) for e in emails], "email string")
    return catalog.users_by_email(users, wanted)


def pet_edit_forms(spark: SparkSession, root: str) -> DataFrame:
    """Stored pets as the raw form fields a bulk edit starts from."""
    return reports.editable_pets(load_table(spark, root, "pets"))


def home_status_totals(spark: SparkSession, root: str) -> DataFrame:
    """Pets available, adopted, other and total, counted."""
    return catalog.status_totals(load_table(spark, root, "pets"))


def available_pets(spark: SparkSession, root: str) -> DataFrame:
    """Every stored column of the pets open for adoption."""
    return catalog.available_pets(load_table(spark, root, "pets"))


def pets_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Pets named by any change-feed target id, whatever their status."""
    pets, changes = load_table(spark, root, "pets"), load_table(spark, root, "changes")
    return catalog.pets_by_id(pets, changes, "target_id")


def search_facet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Search counts for every combination of filter values."""
    return catalog.search_facet_counts(load_table(spark, root, "pets"))


def featured_per_species(spark: SparkSession, root: str) -> DataFrame:
    """The six newest available pets for each species filter."""
    top = catalog.featured_per_species(load_table(spark, root, "pets"), 6)
    return top.select("species", "rank", "id", "name")


# DuckDB statements of the same results, over views named after the tables.

_CARD_COLUMNS = """
  coalesce(nullif(image_url, ''), '/img/pets/default.jpg') AS image,
  CASE WHEN species = 'dog' THEN '🐶 Cachorro' WHEN species = 'cat' THEN '🐱 Gato'
       ELSE '🐾 Outro' END AS species_label,
  coalesce(nullif(breed, ''), 'SRD') AS breed_label,
  CASE WHEN age_months IS NULL OR age_months = 0 THEN 'Idade desconhecida'
       WHEN age_months >= 12 THEN CAST(age_months // 12 AS VARCHAR) || ' ano(s)'
       ELSE CAST(age_months AS VARCHAR) || ' meses' END AS age_label,
  list_filter([CASE WHEN vaccinated THEN '✓ Vacinado' END,
               CASE WHEN neutered THEN '✓ Castrado' END,
               CASE WHEN size = 'small' THEN 'Pequeno' WHEN size = 'medium' THEN 'Médio'
                    ELSE 'Grande' END], lambda x: x IS NOT NULL) AS tags"""

FEATURED_PET_CARDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank,
       id, name, {_CARD_COLUMNS}
FROM pets WHERE status = 'available'
ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 6
"""

CATALOG_SEARCH_CARDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank,
       id, name, {_CARD_COLUMNS}
FROM pets WHERE status = 'available'
"""

SEARCH_RESULT_COUNT_SQL = """
SELECT count(*) AS n, count(*) = 0 AS empty FROM pets WHERE status = 'available'
"""

PET_DETAIL_VIEWS_SQL = """
SELECT id, name,
  coalesce(nullif(image_url, ''), '/img/pets/default.jpg') AS image,
  coalesce(nullif(breed, ''), 'SRD') AS breed_label,
  nullif(description, '') AS description,
  CASE WHEN species = 'dog' THEN '🐶 Cachorro' WHEN species = 'cat' THEN '🐱 Gato'
       ELSE '🐾 Outro' END AS species_label,
  CASE WHEN gender = 'male' THEN '♂ Macho' ELSE '♀ Fêmea' END AS gender_label,
  CASE WHEN age_months IS NULL OR age_months = 0 THEN 'Desconhecida'
       WHEN age_months >= 12 THEN CAST(age_months // 12 AS VARCHAR) || ' ano(s)'
       ELSE CAST(age_months AS VARCHAR) || ' meses' END AS age_label,
  CASE WHEN size = 'small' THEN 'Pequeno' WHEN size = 'medium' THEN 'Médio'
       ELSE 'Grande' END AS size_label,
  CASE WHEN vaccinated THEN '✅ Sim' ELSE '❌ Não' END AS vaccinated_label,
  CASE WHEN neutered THEN '✅ Sim' ELSE '❌ Não' END AS neutered_label,
  CASE WHEN status = 'available' THEN NULL WHEN status = 'adopted' THEN 'Adotado!'
       ELSE 'Reservado' END AS status_banner,
  coalesce(status = 'available', false) AS can_request
FROM pets
"""

STAFF_PET_INVENTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank,
  id, name,
  CASE WHEN species = 'dog' THEN '🐶 Cachorro' WHEN species = 'cat' THEN '🐱 Gato'
       ELSE '🐾 Outro' END AS species_label,
  coalesce(nullif(breed, ''), 'SRD') AS breed_label,
  CASE WHEN size = 'small' THEN 'Pequeno' WHEN size = 'medium' THEN 'Médio'
       ELSE 'Grande' END AS size_label,
  CASE WHEN status = 'available' THEN 'Disponível' WHEN status = 'adopted' THEN 'Adotado'
       ELSE 'Reservado' END AS status_label
FROM pets
"""

REQUEST_REVIEW_QUEUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY a.created_at DESC NULLS FIRST, a.id DESC) AS INTEGER) AS rank,
  a.id, a.pet_id, p.name AS pet_name,
  CASE WHEN p.species = 'dog' THEN '🐶' ELSE '🐱' END AS pet_icon,
  a.adopter_name, a.adopter_email, nullif(a.adopter_phone, '') AS adopter_phone,
  CASE WHEN nullif(a.message, '') IS NULL THEN NULL
       ELSE substring(a.message, 1, 50) || CASE WHEN length(a.message) > 50 THEN '...' ELSE '' END
  END AS message_preview,
  strftime(a.created_at, '%d/%m/%Y') AS request_date,
  CASE WHEN a.status = 'pending' THEN '⏳ Pendente' WHEN a.status = 'approved' THEN '✅ Aprovada'
       ELSE '❌ Rejeitada' END AS status_label,
  CASE WHEN a.status = 'pending' THEN ['approved', 'rejected'] ELSE ['pending'] END AS next_actions
FROM adoptions a JOIN pets p ON p.id = a.pet_id
"""

REQUESTS_WITH_PETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY a.created_at DESC NULLS FIRST, a.id DESC) AS INTEGER) AS rank,
  a.*, p.name AS pet_name, p.species AS pet_species
FROM adoptions a JOIN pets p ON p.id = a.pet_id
"""

STAFF_LOOKUP_BY_EMAIL_SQL = """
SELECT id, name, email FROM users
WHERE email IN (SELECT email FROM users UNION SELECT upper(email) FROM users)
"""

PET_EDIT_FORMS_SQL = """
SELECT id, coalesce(name, '') AS name, coalesce(species, '') AS species,
  coalesce(breed, '') AS breed,
  CASE WHEN age_months IS NULL OR age_months = 0 THEN '' ELSE CAST(age_months AS VARCHAR) END AS age_months,
  coalesce(size, '') AS size, coalesce(gender, '') AS gender,
  coalesce(description, '') AS description,
  CASE WHEN vaccinated THEN 'on' END AS vaccinated,
  CASE WHEN neutered THEN 'on' END AS neutered,
  coalesce(nullif(status, ''), 'available') AS status
FROM pets
"""

HOME_STATUS_TOTALS_SQL = """
SELECT count(*) FILTER (WHERE status = 'available') AS available,
       count(*) FILTER (WHERE status = 'adopted') AS adopted,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'available'
                          AND status IS DISTINCT FROM 'adopted') AS other,
       count(*) AS total
FROM pets
"""

AVAILABLE_PETS_SQL = "SELECT * FROM pets WHERE status = 'available'"

PETS_BY_ID_SQL = """
SELECT * FROM pets WHERE id IN (SELECT target_id FROM changes WHERE target_id IS NOT NULL)
"""

SEARCH_FACET_COUNTS_SQL = """
WITH a AS (
  SELECT nullif(species, '') AS species, nullif(size, '') AS size, nullif(gender, '') AS gender
  FROM pets WHERE status = 'available')
SELECT species, size, gender, n FROM (
  SELECT species, size, gender, count(*) AS n,
         grouping(species) AS gs, grouping(size) AS gz, grouping(gender) AS gg
  FROM a GROUP BY CUBE (species, size, gender))
WHERE (gs = 1 OR species IS NOT NULL) AND (gz = 1 OR size IS NOT NULL)
  AND (gg = 1 OR gender IS NOT NULL)
"""

FEATURED_PER_SPECIES_SQL = """
SELECT species, rank, id, name FROM (
  SELECT species, CAST(row_number() OVER (PARTITION BY species
           ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank, id, name
  FROM pets WHERE status = 'available' AND species IN ('dog', 'cat', 'other'))
WHERE rank <= 6
"""
