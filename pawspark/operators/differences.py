"""Compare two versions of a table by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_differences(old: DataFrame, new: DataFrame, table_name: str) -> DataFrame:
    """One row for each id that differs: table_name, id, change, changed_columns.

    ``change`` is added, removed or changed.  NULL equals only NULL.
    """
    others = [c for c in old.columns if c != "id"]
    side = lambda df, name: df.select("id", F.struct(*others).alias(name))
    both = side(old, "old").join(side(new, "new"), "id", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others]))
    return (both.select(F.lit(table_name).alias("table_name"), "id", change.alias("change"), differing.alias("names"))
            .where("change != 'changed' or size(names) > 0")
            .select("table_name", "id", "change", F.when(F.col("change") == "changed", F.col("names")).alias("changed_columns")))
