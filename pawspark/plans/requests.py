"""Jobs that help staff and adopters with requests that are stuck."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawspark.operators import analytics, catalog
from pawspark.sources.tables import load_tables

# When the stored tables were taken.
REPORT_TIME = "2025-10-01 00:00:00"


def alternative_pets_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """The newest similar pets for each adopter waiting for a pet that is no longer available."""
    return catalog.alternatives_for_requests(*load_tables(spark, root, "adoptions", "pets"))


def stale_pending_requests(spark: SparkSession, root: str, days: int = 30, now: str = REPORT_TIME) -> DataFrame:
    """Requests nobody decided for over ``days`` days although their pet is still available."""
    return analytics.stale_requests(*load_tables(spark, root, "adoptions", "pets"), days, now)


def reservations_without_approval(spark: SparkSession, root: str) -> DataFrame:
    """Pets to release, or to give to the next in line."""
    return analytics.reservations_without_approval(*load_tables(spark, root, "pets", "adoptions"))


def adoption_funnel_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How far the requests of each month got."""
    return analytics.adoption_funnel(*load_tables(spark, root, "adoptions", "pets"))


ALTERNATIVE_PETS_FOR_REQUESTS_SQL = """
WITH r AS (SELECT a.id AS request_id, p.* EXCLUDE (id, name) FROM adoptions a JOIN pets p ON p.id = a.pet_id
           WHERE a.status = 'pending' AND p.status IS DISTINCT FROM 'available'),
j AS (SELECT r.request_id, p.id AS pet_id, p.name,
        row_number() OVER (PARTITION BY r.request_id ORDER BY p.created_at DESC NULLS FIRST, p.id DESC) AS rank
      FROM r JOIN pets p ON p.status = 'available'
        AND (coalesce(r.species, '') = '' OR r.species = p.species)
        AND (coalesce(r.size, '') = '' OR r.size = p.size)
        AND (coalesce(r.gender, '') = '' OR r.gender = p.gender))
SELECT request_id, CAST(rank AS INTEGER) AS rank, pet_id, name FROM j WHERE rank <= 6
"""

STALE_PENDING_REQUESTS_SQL = f"""
SELECT pet_id, row_number() OVER (PARTITION BY pet_id ORDER BY created_at, id) AS rank, id, adopter_name,
  adopter_email, created_at, datesub('day', created_at, TIMESTAMP '{REPORT_TIME}') AS days_pending
FROM adoptions WHERE status = 'pending' AND created_at < TIMESTAMP '{REPORT_TIME}' - INTERVAL 30 DAY
  AND pet_id IN (SELECT id FROM pets WHERE status = 'available')
"""

RESERVATIONS_WITHOUT_APPROVAL_SQL = """
SELECT p.id, p.name, count(a.id) AS n_pending, arg_min(a.id, (a.created_at IS NULL, a.created_at, a.id)) AS next_request_id
FROM pets p LEFT JOIN adoptions a ON a.pet_id = p.id AND a.status = 'pending'
WHERE p.status = 'reserved' AND NOT EXISTS (SELECT 1 FROM adoptions b WHERE b.pet_id = p.id AND b.status = 'approved')
GROUP BY p.id, p.name
"""

ADOPTION_FUNNEL_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', a.created_at) AS DATE) AS month, p.species, count(*) AS n_filed,
  count(*) FILTER (WHERE a.status = 'approved') AS n_approved,
  count(DISTINCT p.id) FILTER (WHERE a.status = 'approved' AND p.status = 'adopted') AS n_pets_adopted
FROM adoptions a LEFT JOIN pets p ON p.id = a.pet_id GROUP BY 1, 2
"""
