"""Jobs that change the stored tables from the change feed.

Each job reads the starting tables and a feed, computes new table versions
and one outcome per change, and writes them under a fresh folder in the
shared work area (``out``), publishing table pairs as one snapshot.  It
returns the outcomes (or the table the job is about) read back from what
was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawspark.operators import changes as ch
from pawspark.operators import feed, replay
from pawspark.session import new_run_dir
from pawspark.sources import snapshots
from pawspark.sources.bootstrap import bootstrap
from pawspark.sources.json_export import read_json_lines, write_json_lines
from pawspark.sources.sinks import write_parquet
from pawspark.sources.tables import load_table


def _feed(spark: SparkSession, root: str, op: str | None = None) -> DataFrame:
    # Copies are identical, so the filter can come first and reach the scan.
    changes = load_table(spark, root, "changes")
    return feed.distinct_changes(changes if op is None else changes.where(F.col("op") == op))


def _uploads(spark: SparkSession, root: str) -> DataFrame:
    return feed.distinct_uploads(load_table(spark, root, "uploads"))


def _last_ids(**tables: DataFrame) -> dict[str, int]:
    """The highest id of each table, taken before rows are deleted."""
    return {name: ch.last_id(table) for name, table in tables.items()}


def submit_adoption_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Admit, validate, number and append public requests as pending."""
    out = out or new_run_dir(spark, "submit_adoption_requests")
    adoptions, pets = load_table(spark, root, "adoptions"), load_table(spark, root, "pets")
    new_adoptions, outcomes = ch.submit_requests(adoptions, pets, _feed(spark, root, "submit_request"))
    written = write_parquet(outcomes, f"{out}/outcomes")
    snapshots.publish(spark, f"{out}/tables", 1, {"adoptions": new_adoptions},
                      {"adoptions": max(ch.last_id(adoptions), written.agg(F.max("id")).first()[0] or 0)})
    return written


def decide_adoption_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply staff decisions and reserve approved requests' pets; both
    tables are published together."""
    out = out or new_run_dir(spark, "decide_adoption_requests")
    adoptions, pets = load_table(spark, root, "adoptions"), load_table(spark, root, "pets")
    new_adoptions, new_pets, outcomes = ch.decide_requests(adoptions, pets,
                                                           _feed(spark, root, "set_status"))
    written = write_parquet(outcomes, f"{out}/outcomes")
    snapshots.publish(spark, f"{out}/tables", 1, {"pets": new_pets, "adoptions": new_adoptions},
                      _last_ids(pets=pets, adoptions=adoptions))
    return written


def create_pets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add pets from create forms with their photos, numbering new ids; the
    last issued id is recorded with the new table."""
    out = out or new_run_dir(spark, "create_pets")
    pets = load_table(spark, root, "pets")
    new_pets, outcomes = ch.create_pets(pets, _feed(spark, root, "create_pet"),
                                        _uploads(spark, root))
    written = write_parquet(outcomes, f"{out}/outcomes")
    top = max(ch.last_id(pets), written.agg(F.max("id")).first()[0] or 0)
    snapshots.publish(spark, f"{out}/tables", 1, {"pets": new_pets}, {"pets": top})
    return written


def edit_pets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply edit forms as full overwrites; returns the whole new pets table."""
    out = out or new_run_dir(spark, "edit_pets")
    pets = load_table(spark, root, "pets")
    new_pets, outcomes = ch.edit_pets(pets, _feed(spark, root, "update_pet"), _uploads(spark, root))
    write_parquet(outcomes, f"{out}/outcomes")
    snapshots.publish(spark, f"{out}/tables", 1, {"pets": new_pets}, _last_ids(pets=pets))
    return snapshots.read_snapshot(spark, f"{out}/tables", "pets")


def delete_pets_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete pets with all their requests; both tables published together."""
    out = out or new_run_dir(spark, "delete_pets_cascade")
    pets, adoptions = load_table(spark, root, "pets"), load_table(spark, root, "adoptions")
    new_pets, new_adoptions, outcomes = ch.delete_pets(pets, adoptions, _feed(spark, root, "delete_pet"))
    written = write_parquet(outcomes, f"{out}/outcomes")
    snapshots.publish(spark, f"{out}/tables", 1, {"pets": new_pets, "adoptions": new_adoptions},
                      _last_ids(pets=pets, adoptions=adoptions))
    return written


def _replay(spark: SparkSession, root: str) -> replay.FeedResult:
    return replay.apply_changes(load_table(spark, root, "pets"),
                                load_table(spark, root, "adoptions"),
                                _feed(spark, root), _uploads(spark, root))


def apply_change_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the whole feed in seq order; publish pets and adoptions with
    their last issued ids and return one outcome per change."""
    out = out or new_run_dir(spark, "apply_change_feed")
    result = _replay(spark, root)
    written = write_parquet(result.outcomes, f"{out}/outcomes")
    snapshots.publish(spark, f"{out}/tables", 1,
                      {"pets": result.pets, "adoptions": result.adoptions},
                      {"pets": result.last_pet_id, "adoptions": result.last_request_id})
    return written


def change_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts per operation for the feed applied as one batch."""
    return replay.outcome_summary(_replay(spark, root).outcomes)


def pet_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every status each pet passes through over the feed, by seq."""
    return replay.status_timeline(_replay(spark, root))


def admission_status_at_request(spark: SparkSession, root: str) -> DataFrame:
    """The status each feed request saw on arrival, and its admission."""
    return replay.admission_at_request(_replay(spark, root))


def bootstrap_shelter_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Create the shelter tables under ``target``, seeded with the given
    users and pets (no seed requests) where missing."""
    target = target or new_run_dir(spark, "bootstrap_shelter_tables")
    seeds = {"users": load_table(spark, root, "users"), "pets": load_table(spark, root, "pets"),
             "adoptions": None}
    return bootstrap(spark, target, seeds)


def load_new_rows(spark: SparkSession, rows: dict[str, DataFrame], issued: dict[str, int], load_time: str,
                  out: str | None = None) -> DataFrame:
    """Bulk-load each named table, empty so far, from rows that may leave columns out.

    Rows load in order of their source_id, with ids after the last one ``issued``;
    the tables are published together with their last issued ids.
    """
    out = out or new_run_dir(spark, "load_new_rows")
    loaded = {name: write_parquet(ch.load_rows(df, name, "source_id", issued[name], F.lit(load_time)), f"{out}/loaded/{name}")
              for name, df in rows.items()}
    last = {name: df.agg(F.max("id")).first()[0] or issued[name] for name, df in loaded.items()}
    snapshots.publish(spark, f"{out}/tables", 1, {n: df.drop("source_id") for n, df in loaded.items()}, last)
    pet_columns = [("vaccinated", "boolean"), ("neutered", "boolean"), ("status", "string")]
    parts = [df.select(F.lit(name).alias("table_name"), "source_id", "id",
                       *[F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c) for c, kind in pet_columns],
                       "created_at") for name, df in loaded.items()]
    return reduce(DataFrame.unionByName, parts)


def publish_table_snapshots(spark: SparkSession, root: str, target: str | None = None,
                            batch_id: int = 1) -> DataFrame:
    """Publish pets and adoptions as one batch; report what readers see."""
    target = target or new_run_dir(spark, "publish_table_snapshots")
    tables = {name: load_table(spark, root, name) for name in ("pets", "adoptions")}
    snapshots.publish(spark, target, batch_id, tables, _last_ids(**tables))
    seen = snapshots.latest_batch(spark, target)
    meta = snapshots.read_meta(spark, target, seen)
    return spark.createDataFrame([(n, seen, meta[n][0]) for n in ("pets", "adoptions")],
                                 "table_name string, batch_id long, row_count long")


def pet_json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every pet as a JSON line; return (id, json) read back."""
    out = out or new_run_dir(spark, "pet_json_export")
    write_json_lines(load_table(spark, root, "pets"), out)
    return read_json_lines(spark, out)


SUBMIT_ADOPTION_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM changes WHERE op = 'submit_request'),
j AS (SELECT r.seq, r.target_id,
        CASE WHEN NOT EXISTS (SELECT 1 FROM pets p WHERE p.id = r.target_id AND p.status = 'available')
               THEN 'unavailable'
             WHEN r.adopter_name IS NULL OR r.adopter_email IS NULL
               OR length(rtrim(r.adopter_name)) > 100 OR length(rtrim(r.adopter_email)) > 150
               OR coalesce(length(rtrim(r.adopter_phone)) > 20, false) THEN 'invalid'
             ELSE 'applied' END AS outcome FROM r)
SELECT seq, outcome,
  CASE WHEN outcome = 'applied' THEN (SELECT max(id) FROM adoptions)
       + row_number() OVER (PARTITION BY outcome = 'applied' ORDER BY seq) END AS id,
  CASE WHEN outcome = 'applied' THEN target_id END AS pet_id
FROM j
"""

DECIDE_ADOPTION_REQUESTS_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM changes WHERE op = 'set_status')
SELECT d.seq,
  CASE WHEN d.status IS NULL OR d.status NOT IN ('approved', 'rejected', 'pending') THEN 'invalid'
       WHEN a.id IS NULL THEN 'not_found' ELSE 'applied' END AS outcome,
  CASE WHEN d.status IN ('approved', 'rejected', 'pending') AND a.id IS NOT NULL THEN a.pet_id END AS pet_id
FROM d LEFT JOIN adoptions a ON a.id = d.target_id
"""

DELETE_PETS_CASCADE_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM changes WHERE op = 'delete_pet')
SELECT seq, CASE WHEN EXISTS (SELECT 1 FROM pets p WHERE p.id = d.target_id)
                 THEN 'applied' ELSE 'not_found' END AS outcome
FROM d
"""

_PET_INVALID = """(c.name IS NULL OR c.species IS NULL
  OR coalesce(length(rtrim(c.name)) > 100, false) OR coalesce(length(rtrim(c.species)) > 50, false)
  OR coalesce(length(rtrim(c.breed)) > 100, false) OR coalesce(length(rtrim(c.size)) > 20, false)
  OR coalesce(length(rtrim(c.gender)) > 10, false)
  OR (nullif(c.age_months, '') IS NOT NULL AND TRY_CAST(nullif(regexp_extract(c.age_months,
        '^[ \\t\\n\\r\\f\\v]*([+-]?[0-9]+)', 1), '') AS INTEGER) IS NULL)
  OR coalesce(u.verdict = 'too_large', false))"""

_UPLOAD_VERDICTS = """
u AS (SELECT seq, CASE
        WHEN NOT coalesce(regexp_matches(lower(coalesce(regexp_extract(original_name, '^.+(\\.[^.]*)$', 1), '')),
                          'jpeg|jpg|png|webp') AND regexp_matches(mime_type, 'jpeg|jpg|png|webp'), false)
          THEN 'ignored'
        WHEN size_bytes > 5242880 THEN 'too_large' ELSE 'accepted' END AS verdict
      FROM (SELECT DISTINCT * FROM uploads))"""

CREATE_PETS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (seq) * FROM changes WHERE op = 'create_pet'),
{_UPLOAD_VERDICTS},
j AS (SELECT c.seq, CASE WHEN {_PET_INVALID} THEN 'invalid' ELSE 'applied' END AS outcome
      FROM c LEFT JOIN u ON u.seq = c.seq)
SELECT seq, outcome,
  CASE WHEN outcome = 'applied' THEN (SELECT max(id) FROM pets)
       + row_number() OVER (PARTITION BY outcome = 'applied' ORDER BY seq) END AS id
FROM j
"""

EDIT_PETS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (seq) * FROM changes WHERE op = 'update_pet'),
{_UPLOAD_VERDICTS},
s AS (SELECT DISTINCT seq, ts, original_name FROM uploads),
j AS (SELECT c.*, u.verdict,
        CASE WHEN u.verdict = 'accepted' THEN '/uploads/' || CAST(epoch_us(s.ts) // 1000 AS VARCHAR)
             || '-' || CAST(c.seq AS VARCHAR) || coalesce(regexp_extract(s.original_name, '^.+(\\.[^.]*)$', 1), '')
        END AS path,
        CASE WHEN {_PET_INVALID} OR coalesce(length(rtrim(c.status)) > 20, false) THEN 'invalid'
             WHEN NOT EXISTS (SELECT 1 FROM pets p WHERE p.id = c.target_id) THEN 'not_found'
             ELSE 'applied' END AS outcome
      FROM c LEFT JOIN u ON u.seq = c.seq LEFT JOIN s ON s.seq = c.seq),
a AS (SELECT * FROM j WHERE outcome = 'applied'),
l AS (SELECT DISTINCT ON (target_id) * FROM a ORDER BY target_id, seq DESC),
i AS (SELECT DISTINCT ON (target_id) target_id, path FROM a WHERE path IS NOT NULL
      ORDER BY target_id, seq DESC)
SELECT p.id,
  CASE WHEN l.seq IS NULL THEN p.name ELSE substring(l.name, 1, 100) END AS name,
  CASE WHEN l.seq IS NULL THEN p.species ELSE substring(l.species, 1, 50) END AS species,
  CASE WHEN l.seq IS NULL THEN p.breed ELSE substring(l.breed, 1, 100) END AS breed,
  CASE WHEN l.seq IS NULL THEN p.age_months ELSE TRY_CAST(nullif(regexp_extract(nullif(l.age_months, ''),
        '^[ \\t\\n\\r\\f\\v]*([+-]?[0-9]+)', 1), '') AS INTEGER) END AS age_months,
  CASE WHEN l.seq IS NULL THEN p.size ELSE substring(l.size, 1, 20) END AS size,
  CASE WHEN l.seq IS NULL THEN p.gender ELSE substring(l.gender, 1, 10) END AS gender,
  CASE WHEN l.seq IS NULL THEN p.description ELSE l.description END AS description,
  coalesce(i.path, p.image_url) AS image_url,
  CASE WHEN l.seq IS NULL THEN p.vaccinated ELSE coalesce(l.vaccinated = 'on', false) END AS vaccinated,
  CASE WHEN l.seq IS NULL THEN p.neutered ELSE coalesce(l.neutered = 'on', false) END AS neutered,
  CASE WHEN l.seq IS NULL THEN p.status ELSE coalesce(nullif(l.status, ''), 'available') END AS status,
  p.created_at
FROM pets p LEFT JOIN l ON l.target_id = p.id LEFT JOIN i ON i.target_id = p.id
"""

PET_JSON_EXPORT_SQL = """
SELECT id, to_json(struct_pack(id, name, species, breed, age_months, size, gender, description,
  image_url, vaccinated, neutered, status,
  created_at := strftime(created_at, '%Y-%m-%dT%H:%M:%S.%g') || 'Z'))::VARCHAR AS json
FROM pets
"""
