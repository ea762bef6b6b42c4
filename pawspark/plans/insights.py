"""Reporting jobs over requests and pets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawspark.operators import analytics
from pawspark.sources.tables import load_table


def request_counts_per_pet(spark: SparkSession, root: str) -> DataFrame:
    return analytics.request_counts_per_pet(load_table(spark, root, "pets"),
                                            load_table(spark, root, "adoptions"))


def adopter_request_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.adopter_request_history(load_table(spark, root, "adoptions"))


def pending_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.pending_backlog_by_day(load_table(spark, root, "adoptions"))


def most_requested_pets(spark: SparkSession, root: str) -> DataFrame:
    return analytics.most_requested_pets(load_table(spark, root, "adoptions"),
                                         load_table(spark, root, "pets"), 10)


def requests_on_unavailable_pets(spark: SparkSession, root: str) -> DataFrame:
    return analytics.requests_on_unavailable_pets(load_table(spark, root, "adoptions"),
                                                  load_table(spark, root, "pets"))


def pets_with_multiple_approvals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.pets_with_multiple_approvals(load_table(spark, root, "adoptions"))


def repeated_adopter_requests(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeated_adopter_requests(load_table(spark, root, "adoptions"))


_EMAIL_KEY = "lower(regexp_replace(adopter_email, '^\\s+|\\s+$', '', 'g'))"

REQUEST_COUNTS_PER_PET_SQL = """
SELECT p.id AS pet_id, count(a.id) AS n_requests,
  count(a.id) FILTER (WHERE a.status = 'pending') AS n_pending,
  count(a.id) FILTER (WHERE a.status = 'approved') AS n_approved,
  count(a.id) FILTER (WHERE a.status = 'rejected') AS n_rejected,
  count(a.id) FILTER (WHERE a.status IS NULL OR a.status NOT IN ('pending', 'approved', 'rejected')) AS n_other
FROM pets p LEFT JOIN adoptions a ON a.pet_id = p.id GROUP BY p.id
"""

ADOPTER_REQUEST_HISTORY_SQL = f"""
SELECT {_EMAIL_KEY} AS email_key, count(*) AS n_requests, count(DISTINCT pet_id) AS n_pets,
  count(*) FILTER (WHERE status = 'approved') AS n_approved,
  min(created_at) AS first_request_at, max(created_at) AS last_request_at
FROM adoptions GROUP BY 1
"""

PENDING_BACKLOG_BY_DAY_SQL = """
WITH d AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM adoptions
           WHERE status = 'pending' GROUP BY 1)
SELECT day, n, CAST(CASE WHEN day IS NULL THEN n
  ELSE sum(n) OVER (PARTITION BY day IS NULL ORDER BY day) END AS BIGINT) AS n_cumulative
FROM d
"""

MOST_REQUESTED_PETS_SQL = """
WITH c AS (SELECT pet_id, count(*) AS n FROM adoptions WHERE pet_id IS NOT NULL GROUP BY pet_id)
SELECT CAST(row_number() OVER (ORDER BY c.n DESC, c.pet_id) AS INTEGER) AS rank,
       c.pet_id, p.name, p.status, c.n
FROM c JOIN pets p ON p.id = c.pet_id ORDER BY c.n DESC, c.pet_id LIMIT 10
"""

REQUESTS_ON_UNAVAILABLE_PETS_SQL = """
SELECT a.id, a.pet_id, p.status AS pet_status, a.created_at
FROM adoptions a JOIN pets p ON p.id = a.pet_id
WHERE a.status = 'pending' AND p.status IS DISTINCT FROM 'available'
"""

PETS_WITH_MULTIPLE_APPROVALS_SQL = """
SELECT pet_id, count(*) AS n_approved, min(id) AS first_approved_id, max(id) AS last_approved_id
FROM adoptions WHERE pet_id IS NOT NULL AND status = 'approved'
GROUP BY pet_id HAVING count(*) >= 2
"""

REPEATED_ADOPTER_REQUESTS_SQL = f"""
SELECT pet_id, {_EMAIL_KEY} AS email_key, count(*) AS n, list_sort(list(id)) AS request_ids
FROM adoptions WHERE pet_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""


def approx_distinct_adopters_per_pet(spark: SparkSession, root: str) -> DataFrame:
    from pawspark.operators import sketches
    return sketches.distinct_adopters_per_pet(load_table(spark, root, "adoptions"))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from pawspark.operators import sketches
    return sketches.age_quantiles(load_table(spark, root, "pets"))


def approx_top_requested_pets(spark: SparkSession, root: str) -> DataFrame:
    """Pets drawing at least 1% of all requests that name a pet."""
    from pawspark.operators import sketches
    return sketches.heavy_hitters(load_table(spark, root, "adoptions"), "pet_id", 0.01)


def adopter_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    from pawspark.operators import identity
    return identity.adopter_clusters(load_table(spark, root, "adoptions"))


def request_approval_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train on decided requests, report held-out ROC AUC, save the model,
    and return approval scores of the pending requests."""
    from pawspark.operators import model
    from pawspark.session import new_run_dir
    out = out or new_run_dir(spark, "request_approval_model")
    trained = model.train_and_score(load_table(spark, root, "adoptions"))
    trained.model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame([("held_out_roc_auc", float(trained.auc))],
                          "metric string, value double").write.parquet(f"{out}/metrics")
    return trained.scores
