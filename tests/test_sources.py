"""Sources and sinks: JSON export, bootstrap, snapshots, JDBC ranges, forms."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pawspark.operators import feed
from pawspark.plans import writes
from pawspark.schema import PETS, UPLOADS
from pawspark.session import SHUFFLE_CLEANUP, staged
from pawspark.sources import jdbc, snapshots
from pawspark.sources.bootstrap import bootstrap
from pawspark.sources.json_export import read_json_lines, write_json_lines
from pawspark.sources.tables import load_table


def test_json_export_keeps_nulls_and_millisecond_utc(spark, scratch):
    t = dt.datetime(2024, 3, 5, 1, 2, 3, 456789)
    pets = spark.createDataFrame([(1, "Té 🐶", "dog", None, 0, None, None, "", None, True, None,
                                   "available", t)], PETS)
    write_json_lines(pets, f"{scratch}/json")
    doc = json.loads(read_json_lines(spark, f"{scratch}/json").first().json)
    assert len(doc) == 13 and doc["breed"] is None and doc["neutered"] is None
    assert doc["created_at"] == "2024-03-05T01:02:03.456Z"
    assert doc["name"] == "Té 🐶" and doc["age_months"] == 0 and doc["vaccinated"] is True


def test_json_export_job_matches_rows(spark, tiny):
    got = writes.pet_json_export(spark, tiny)
    assert got.count() == load_table(spark, tiny, "pets").count()


def test_bootstrap_twice_is_a_no_op(spark, tiny, scratch):
    seeds = {"users": load_table(spark, tiny, "users"), "pets": load_table(spark, tiny, "pets"),
             "adoptions": None}
    first = {r.table_name: r.row_count for r in bootstrap(spark, scratch, seeds).collect()}
    second = {r.table_name: r.row_count for r in bootstrap(spark, scratch, seeds).collect()}
    assert first == second
    assert first["adoptions"] == 0 and first["pets"] == seeds["pets"].count()


def test_snapshot_reader_never_sees_uncommitted_batch(spark, tiny, scratch):
    pets, adoptions = load_table(spark, tiny, "pets"), load_table(spark, tiny, "adoptions")
    ids = {"pets": 10**6, "adoptions": 10**6}
    assert snapshots.publish(spark, scratch, 1, {"pets": pets, "adoptions": adoptions}, ids)
    # A batch that stopped before its commit marker: tables written, no marker.
    pets.limit(3).write.parquet(f"{snapshots.batch_dir(scratch, 2)}/pets.parquet")
    assert snapshots.latest_batch(spark, scratch) == 1
    assert snapshots.read_snapshot(spark, scratch, "pets").count() == pets.count()
    # Its retry completes it; repeating a completed batch does nothing.
    assert snapshots.publish(spark, scratch, 2, {"pets": pets.limit(5), "adoptions": adoptions}, ids)
    assert not snapshots.publish(spark, scratch, 2, {"pets": pets, "adoptions": adoptions}, ids)
    assert snapshots.read_snapshot(spark, scratch, "pets").count() == 5


def test_jdbc_ranges_cover_every_id_once(spark, small):
    adoptions = load_table(spark, small, "adoptions")
    ids = adoptions.select("id").unionByName(
        spark.createDataFrame([(None,), (-5,), (10**12,)], "id long"))
    preds = jdbc.range_predicates(jdbc.id_cuts(adoptions, 8))
    assert len(preds) >= 2
    total = sum(ids.where(p).count() for p in preds)
    assert total == ids.count()
    sizes = [adoptions.where(p).count() for p in preds]
    assert max(sizes) <= 2.5 * adoptions.count() / len(preds)


def test_upload_screening_rules(spark):
    t = dt.datetime(2023, 11, 14, 22, 13, 20, 123456)
    rows = [(1, t, "a.JPG", "image/png", 10), (2, t, "a.jpgx", "image/png", 10),
            (3, t, "a.png.exe", "image/png", 10), (4, t, ".png", "image/png", 10),
            (5, t, "a.png", "image/png", 5242881), (6, t, "a.gif", "image/png", 5242881),
            (7, t, "a.png", "image/png", 5242880), (8, t, "a.webp", None, 1)]
    got = {r.seq: r for r in feed.screen_uploads(spark.createDataFrame(rows, UPLOADS)).collect()}
    assert [got[i].verdict for i in range(1, 9)] == [
        "accepted", "accepted", "ignored", "ignored", "too_large", "ignored", "accepted",
        "ignored"]
    assert got[1].stored_name == "1700000000123-1.JPG" and got[4].ext == ""
    assert got[5].stored_name is None


def test_age_parsing_rules(spark):
    from pawspark.functions import age_invalid, parse_age
    vals = ["24", "0", "", None, "12abc", "1.9", "1e2", "-3", "abc", " ", "2147483648", "٣"]
    df = spark.createDataFrame([(v,) for v in vals], "a string")
    got = [(r[0], r[1]) for r in df.select(parse_age("a"), age_invalid("a")).collect()]
    assert got == [(24, False), (0, False), (None, False), (None, False), (12, False),
                   (1, False), (1, False), (-3, False), (None, True), (None, True),
                   (None, True), (None, True)]


def test_staging_leaves_no_shuffle_files(spark):
    held = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(
        "\n").count("shuffle_")
    before, setting = held(), spark.conf.get(SHUFFLE_CLEANUP)
    counts = staged(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "counts")
    assert held() <= before and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert counts.count() == 7
