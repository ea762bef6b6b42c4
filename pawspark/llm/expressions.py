"""Column helpers shared by the text operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; Spark's lower would change other letters too."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separator: str) -> Column:
    """What lies between the separators (a pattern for one character); none for NULL."""
    pieces = F.array_remove(F.split(text, f"{separator}+"), "")
    return F.coalesce(pieces, F.array().cast("array<string>"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or that with underscores added until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row, however often it is used.

    The optimizer copies a plain column's expression to every place that uses
    it, the inside of an array function included; it doesn't do so with a
    generator's output.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
