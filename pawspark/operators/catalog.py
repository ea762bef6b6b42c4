"""Catalog reads: availability, search, top-k, lookups, counts and facets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawspark.functions import nz
from pawspark.operators.ordering import (NEWEST_FIRST, global_rank, newest_first_order,
                                         top_k_per_group)
from pawspark.schema import SPECIES

AVAILABLE = "available"


def available_pets(pets: DataFrame) -> DataFrame:
    """Pets open for adoption: status exactly 'available' (NULL is not)."""
    return pets.where(F.col("status") == AVAILABLE)


def search_pets(pets: DataFrame, species: str | None = None, size: str | None = None,
                gender: str | None = None) -> DataFrame:
    """Available pets matching each given filter exactly (case-sensitive).

    A missing or empty filter adds no predicate; the rest reach the Parquet
    scan as pushed filters.
    """
    df = available_pets(pets)
    for column, value in (("species", species), ("size", size), ("gender", gender)):
        if value:
            df = df.where(F.col(column) == value)
    return df


def ranked_newest_first(df: DataFrame, name: str = "rank") -> DataFrame:
    """All rows numbered newest first (created_at desc, NULL first; id desc).

    Pages show the rank as a 32-bit number.
    """
    return global_rank(df, NEWEST_FIRST, name).withColumn(name, F.col(name).cast("int"))


def featured_pets(pets: DataFrame, k: int = 6) -> DataFrame:
    """The k newest available pets with their rank (a top-k, not a full sort)."""
    top = available_pets(pets).orderBy(*newest_first_order()).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first_order())))


def featured_per_species(pets: DataFrame, k: int = 6,
                         species: tuple[str, ...] = SPECIES) -> DataFrame:
    """The k newest available pets of each species filter value."""
    df = available_pets(pets).where(F.col("species").isin(*species))
    return top_k_per_group(df, ["species"], newest_first_order(), k)


def pets_by_id(pets: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Pets whose id is listed, whatever their status, once each."""
    wanted = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return pets.join(wanted, "id", "left_semi")


def users_by_email(users: DataFrame, emails: DataFrame, email_col: str = "email") -> DataFrame:
    """Staff accounts whose e-mail equals a listed string exactly; no hashes."""
    wanted = emails.select(F.col(email_col).alias("email"))
    return users.join(wanted, "email", "left_semi").select("id", "name", "email")


def result_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows and whether there are none."""
    return df.agg(F.count(F.lit(1)).alias("n")).withColumn("empty", F.col("n") == 0)


def status_totals(pets: DataFrame) -> DataFrame:
    """Pets available, adopted, in any other status, and in total."""
    status = F.col("status")
    return (pets.agg(F.count_if(status == "available").alias("available"),
                     F.count_if(status == "adopted").alias("adopted"),
                     F.count(F.lit(1)).alias("total"))
            .select("available", "adopted",
                    (F.col("total") - F.col("available") - F.col("adopted")).alias("other"),
                    "total"))


def search_facet_counts(pets: DataFrame) -> DataFrame:
    """Search result counts for every combination of filter values.

    A cube over the three filter columns; a pet whose value is NULL or ''
    only counts where that filter is unset, so grouping sets that would key
    on such a value are dropped.
    """
    cols = ["species", "size", "gender"]
    keyed = available_pets(pets).select(*[nz(c).alias(c) for c in cols])
    cube = keyed.cube(*cols).agg(F.count(F.lit(1)).alias("n"),
                                 *[F.grouping(c).alias(f"_g_{c}") for c in cols])
    keep = None
    for c in cols:
        cond = (F.col(f"_g_{c}") == 1) | F.col(c).isNotNull()
        keep = cond if keep is None else keep & cond
    return cube.where(keep).select(*cols, "n")


FILTERS = ["species", "size", "gender"]


def _filter_values(table: DataFrame) -> list[Column]:
    """The search filters that a pet's own values make; '' stands for no filter."""
    return [F.coalesce(table[c], F.lit("")) for c in FILTERS]


def search_offers(pets: DataFrame, k: int = 6) -> DataFrame:
    """The first k results of every catalog search that has any, keyed by its filters.

    Each available pet stands under the up to eight searches that find it; every
    search is cut to k rows before the shuffle.
    """
    choices = [F.array_distinct(F.array(v, F.lit(""))) for v in _filter_values(pets)]
    keyed = available_pets(pets).select("id", "name", "created_at", *[v.alias(c) for c, v in zip(FILTERS, choices)])
    for c in FILTERS:
        keyed = keyed.withColumn(c, F.explode(c))
    return top_k_per_group(keyed, FILTERS, newest_first_order(), k)


def alternatives_for_requests(adoptions: DataFrame, pets: DataFrame, k: int = 6) -> DataFrame:
    """(request_id, rank, pet_id, name): similar available pets for each request that
    waits for a pet no longer available."""
    offers = search_offers(pets, k).select(*FILTERS, F.struct("rank", F.col("id").alias("pet_id"), "name").alias("offer"))
    lists = offers.groupBy(*FILTERS).agg(F.collect_list("offer").alias("offers"))   # k at most
    taken = pets.where(~F.col("status").eqNullSafe(AVAILABLE))
    per_pet = (taken.select("id", *[v.alias(c) for c, v in zip(FILTERS, _filter_values(taken))])
               .join(lists, FILTERS).select(F.col("id").alias("pet_id"), "offers"))
    waiting = adoptions.where("status = 'pending'").select(F.col("id").alias("request_id"), "pet_id")
    return waiting.join(per_pet, "pet_id").select("request_id", F.inline("offers"))


def requests_with_pets(adoptions: DataFrame, pets: DataFrame) -> DataFrame:
    """Requests that name an existing pet, with its name and species.

    An inner equi-join; adaptive execution broadcasts the pet side when it is
    small at runtime and otherwise splits the hot pet's partition.
    """
    pet_side = pets.select(F.col("id").alias("_pid"), F.col("name").alias("pet_name"),
                           F.col("species").alias("pet_species"))
    return (adoptions.join(pet_side, adoptions["pet_id"] == pet_side["_pid"], "inner")
            .drop("_pid"))
