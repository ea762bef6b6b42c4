"""Jobs that rebuild, compare and clean up stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawspark.operators import changes as ch
from pawspark.operators import erasure, feed, forms, replay
from pawspark.operators.differences import version_differences
from pawspark.operators.ordering import dedup_by
from pawspark.schema import FORM_POSTS, UPLOADS
from pawspark.session import new_run_dir, staged
from pawspark.sources import snapshots
from pawspark.sources.sinks import write_parquet
from pawspark.sources.tables import load_table, load_tables


def _replay_posts(spark: SparkSession, root: str, out: str) -> replay.FeedResult:
    """Apply all captured posts; those that can't be read or routed go to ``out/quarantine``."""
    posts = dedup_by(load_table(spark, root, "form_posts"), "post_id")
    parsed = staged(forms.parse_bodies(posts), "parsed-posts")
    write_parquet(parsed.where(~F.col("parsed")).select(*posts.columns), f"{out}/quarantine/unreadable")
    write_parquet(forms.unknown_routes(parsed).select(*posts.columns), f"{out}/quarantine/unknown_routes")
    return replay.apply_changes(*load_tables(spark, root, "pets", "adoptions"), forms.posts_to_changes(parsed),
                                spark.createDataFrame([], UPLOADS))


def replay_form_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recover the tables from captured web traffic; returns each post's outcome.

    Posts act one at a time by post_id on the stored tables.  The new pets and
    adoptions are published together under ``out/tables``.
    """
    out = out or new_run_dir(spark, "replay_form_posts")
    result = _replay_posts(spark, root, out)
    written = write_parquet(result.outcomes.select(F.col("seq").alias("post_id"), "op", "target_id", "outcome"),
                            f"{out}/outcomes")
    snapshots.publish(spark, f"{out}/tables", 1, {"pets": result.pets, "adoptions": result.adoptions},
                      {"pets": result.last_pet_id, "adoptions": result.last_request_id})
    return written


def table_version_differences(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What replaying the captured posts adds, removes and changes, for systems that keep a copy.

    ``out`` also gets each table's added and changed rows in full and its removed ids.
    """
    out = out or new_run_dir(spark, "table_version_differences")
    replay_form_posts(spark, root, f"{out}/replay")
    found = None
    for name in ("pets", "adoptions"):
        new = snapshots.read_snapshot(spark, f"{out}/replay/tables", name)
        differing = write_parquet(version_differences(load_table(spark, root, name), new, name), f"{out}/differences/{name}")
        removed = F.col("change") == "removed"
        write_parquet(new.join(differing.where(~removed), "id", "left_semi"), f"{out}/{name}/upserts")
        write_parquet(differing.where(removed).select("id"), f"{out}/{name}/removed")
        found = differing if found is None else found.unionByName(differing)
    return found


def unused_photo_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored photo files that no pet shows any more after the change feed."""
    pets = load_table(spark, root, "pets")
    changes = feed.distinct_changes(load_table(spark, root, "changes"))
    uploads = feed.distinct_uploads(load_table(spark, root, "uploads"))
    of = lambda op: changes.where(F.col("op") == op)
    in_use = ch.photos_in_use(pets, of("create_pet"), of("update_pet"), of("delete_pet"), uploads)
    return ch.unused_photos(pets, uploads, in_use)


def erase_adopter_data(spark: SparkSession, root: str, emails: DataFrame | None = None,
                       out: str | None = None) -> DataFrame:
    """Write adoptions, changes and form_posts without the personal data of the people in ``emails``.

    ``emails`` has a column email; without it, everyone whose request was turned
    away is erased.  Returns the rows found.  Posts that couldn't be read, and so not
    searched, are listed in ``out/unreadable_posts``.  Other tables stay as they are, and
    a second run over the written ones finds nothing.
    """
    out = out or new_run_dir(spark, "erase_adopter_data")
    tables = {name: load_table(spark, root, name) for name in erasure.ERASED}
    parsed = staged(forms.parse_bodies(tables["form_posts"]), "parsed-posts")
    if emails is None:
        people = erasure.turned_away(tables["adoptions"], tables["changes"], parsed, load_table(spark, root, "pets"))
    else:
        people = erasure.address_keys(emails, "email")
    found = write_parquet(erasure.rows_of_people(tables | {"form_posts": parsed}, staged(people, "people")), f"{out}/found")
    for name, rows in tables.items():
        write_parquet(erasure.erase_rows(rows, name, found), f"{out}/{name}.parquet")
    unreadable = parsed.where(~F.col("parsed") & (F.col("body") != ""))
    write_parquet(unreadable.select(*FORM_POSTS.names).dropDuplicates(["post_id"]), f"{out}/unreadable_posts")
    return found


UNUSED_PHOTO_FILES_SQL = """
WITH s AS (SELECT DISTINCT seq, ts, original_name, mime_type, size_bytes FROM uploads),
e AS (SELECT *, coalesce(regexp_extract(original_name, '^.+(\\.[^.]*)$', 1), '') AS ext FROM s),
u AS (SELECT *, coalesce(regexp_matches(lower(ext), 'jpeg|jpg|png|webp') AND regexp_matches(mime_type, 'jpeg|jpg|png|webp'),
        false) AS image, '/uploads/' || CAST(epoch_us(ts) // 1000 AS VARCHAR) || '-' || CAST(seq AS VARCHAR) || ext AS path FROM e),
c AS (SELECT DISTINCT ON (seq) * FROM changes WHERE op IN ('create_pet', 'update_pet')),
v AS (SELECT c.seq, c.op, c.target_id, CASE WHEN u.size_bytes <= 5242880 THEN u.path END AS path
      FROM c JOIN u ON u.seq = c.seq AND u.image
      WHERE u.size_bytes <= 5242880 AND c.name IS NOT NULL AND c.species IS NOT NULL
        AND length(rtrim(c.name)) <= 100 AND length(rtrim(c.species)) <= 50
        AND length(rtrim(coalesce(c.breed, ''))) <= 100 AND length(rtrim(coalesce(c.size, ''))) <= 20
        AND length(rtrim(coalesce(c.gender, ''))) <= 10
        AND (c.op = 'create_pet' OR length(rtrim(coalesce(c.status, ''))) <= 20)
        AND (coalesce(c.age_months, '') = '' OR TRY_CAST(nullif(regexp_extract(c.age_months,
             '^[ \\t\\n\\r\\f\\v]*([+-]?[0-9]+)', 1), '') AS INTEGER) IS NOT NULL)),
l AS (SELECT target_id, arg_max(path, seq) AS path FROM v WHERE op = 'update_pet' GROUP BY target_id),
shown AS (SELECT coalesce(l.path, p.image_url) AS path FROM pets p LEFT JOIN l ON l.target_id = p.id
          WHERE p.id NOT IN (SELECT target_id FROM changes WHERE op = 'delete_pet' AND target_id IS NOT NULL)
          UNION ALL SELECT path FROM v WHERE op = 'create_pet'),
known AS (SELECT path, size_bytes FROM u WHERE image AND size_bytes <= 5242880
          UNION ALL SELECT image_url, NULL FROM pets WHERE starts_with(image_url, '/uploads/'))
SELECT path, max(size_bytes) AS size_bytes FROM known
WHERE path NOT IN (SELECT path FROM shown WHERE path IS NOT NULL) GROUP BY path
"""
