"""Jobs that tell what happened to pets over the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawspark.operators import feed, history, replay
from pawspark.plans.requests import REPORT_TIME
from pawspark.session import new_run_dir
from pawspark.sources.sinks import write_parquet
from pawspark.sources.tables import load_tables


def _tables(spark: SparkSession, root: str) -> list[DataFrame]:
    """Pets, adoptions, and the distinct changes and uploads."""
    pets, adoptions, changes, uploads = load_tables(spark, root, "pets", "adoptions", "changes", "uploads")
    return [pets, adoptions, feed.distinct_changes(changes), feed.distinct_uploads(uploads)]


def pet_version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every version of every pet's row to ``out``, to read the catalog as of any change.

    The catalog as of change n is the rows with from_seq NULL or up to n, and to_seq NULL or above n.
    """
    tables = _tables(spark, root)
    return write_parquet(history.pet_versions(tables[0], replay.apply_changes(*tables)),
                         out or new_run_dir(spark, "pet_version_history"))


def returned_pet_notices(spark: SparkSession, root: str) -> DataFrame:
    """Adopters to tell that a pet they were refused is back in the catalog."""
    return history.return_notices(replay.apply_changes(*_tables(spark, root)))


def pet_time_to_reservation(spark: SparkSession, root: str, out: str | None = None,
                            snapshot_time: str = REPORT_TIME) -> DataFrame:
    """How long each pet waited for its first reservation; ``out/by_species`` sums that up."""
    out = out or new_run_dir(spark, "pet_time_to_reservation")
    found = write_parquet(history.first_reservations(*_tables(spark, root), snapshot_time), f"{out}/pets")
    write_parquet(history.waiting_by_species(found), f"{out}/by_species")
    return found


PET_TIME_TO_RESERVATION_SQL = f"""
WITH c AS (SELECT DISTINCT ON (seq) * FROM changes),
u AS (SELECT DISTINCT seq FROM uploads WHERE size_bytes > 5242880 AND regexp_matches(mime_type, 'jpeg|jpg|png|webp')
        AND regexp_matches(lower(regexp_extract(original_name, '^.+(\\.[^.]*)$', 1)), 'jpeg|jpg|png|webp')),
r AS (SELECT a.pet_id AS id, c.seq, c.ts FROM c JOIN adoptions a ON a.id = c.target_id
      WHERE c.op = 'set_status' AND c.status = 'approved'
      UNION ALL
      SELECT target_id, seq, ts FROM c WHERE op = 'update_pet' AND status = 'reserved'
        AND name IS NOT NULL AND species IS NOT NULL AND seq NOT IN (SELECT seq FROM u)
        AND length(rtrim(name)) <= 100 AND length(rtrim(species)) <= 50 AND length(rtrim(coalesce(breed, ''))) <= 100
        AND length(rtrim(coalesce(size, ''))) <= 20 AND length(rtrim(coalesce(gender, ''))) <= 10
        AND (coalesce(age_months, '') = '' OR TRY_CAST(nullif(regexp_extract(age_months,
             '^[ \\t\\n\\r\\f\\v]*([+-]?[0-9]+)', 1), '') AS INTEGER) IS NOT NULL)),
d AS (SELECT target_id AS id, min(seq) AS gone FROM c WHERE op = 'delete_pet' GROUP BY ALL),
f AS (SELECT r.id, min(r.seq) AS reserved_seq, arg_min(r.ts, r.seq) AS reserved_at
      FROM r LEFT JOIN d ON d.id = r.id WHERE gone IS NULL OR r.seq < gone GROUP BY r.id)
SELECT p.id, p.species, reserved_seq, reserved_at,
  (epoch_us(reserved_at) - epoch_us(p.created_at)) // 1000000 AS seconds_from_creation,
  (epoch_us(reserved_at) - epoch_us(TIMESTAMP '{REPORT_TIME}')) // 1000000 AS seconds_from_snapshot
FROM f JOIN pets p ON p.id = f.id
"""
