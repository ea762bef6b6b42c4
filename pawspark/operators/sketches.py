"""Approximate summaries with bounded memory and bounded shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawspark.functions import email_key


def distinct_adopters_per_pet(adoptions: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per pet: exact request count and an HLL estimate of distinct adopters.

    Each map task builds one mergeable sketch per pet, so the hot pet costs
    one small sketch per task in the shuffle.  Sketches skip empty strings, so
    every e-mail gets a first character.  The estimate is capped by the
    exact request count.
    """
    keyed = (adoptions.where(F.col("pet_id").isNotNull())
             .select("pet_id", F.concat(F.lit("="), email_key("adopter_email")).alias("_who")))
    agg = keyed.groupBy("pet_id").agg(F.count(F.lit(1)).alias("n_requests"),
                                      F.hll_sketch_agg("_who", lg_k).alias("_sketch"))
    return agg.select("pet_id", "n_requests",
                      F.least(F.hll_sketch_estimate("_sketch"), F.col("n_requests"))
                      .alias("n_adopters"))


def age_quantiles(pets: DataFrame, species=("dog", "cat", "other"),
                  accuracy: int = 10000) -> DataFrame:
    """Per species of available pets with an age: count, median and p90."""
    rows = pets.where((F.col("status") == "available") & F.col("species").isin(*species)
                      & F.col("age_months").isNotNull())
    agg = rows.groupBy("species").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age_months", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("species", "n", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01,
                  count_name: str = "est_n") -> DataFrame:
    """Keys holding at least ``share`` of all non-NULL rows, with their counts.

    A grouped count combines inside each map task, so a hot key costs one row
    per task.  Counts are exact.
    """
    rows = df.where(F.col(key).isNotNull())
    least = rows.count() * share
    return (rows.groupBy(F.col(key).cast("long").alias(key)).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) >= least))
