"""Helpers for comma-separated list columns and keyword search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.cells import WHITESPACE


def explode_list(df: DataFrame, name: str, output_col: str) -> DataFrame:
    """Explode a comma-separated column, trimming spaces and keeping empty and duplicate elements.

    Nulls and empty strings produce no rows.
    """
    exploded_df = df.withColumn(
        output_col, F.expr(f"explode(split(IF({name} <> '', {name}, NULL), ','))")
    )
    return exploded_df.withColumn(output_col, F.trim(output_col))


def list_contains(name: str, value: str) -> Column:
    """Check whether any element of a list column equals ``value``, ignoring case and surrounding whitespace."""
    trim_chars = F.lit(WHITESPACE)
    target = F.lower(F.lit(value.strip(WHITESPACE)))
    return F.exists(
        F.split(F.lower(name), ","),
        lambda element: F.btrim(element, trim_chars) == target,
    )


def contains_all_words(name: str, query: str) -> Column:
    """Check whether a string column contains every word in the query, ignoring order and case."""

    def tokenize(column: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(column, F.lit(r"[\p{L}\p{N}]+"), 0), F.lower
        )

    missing_words = F.array_except(tokenize(F.lit(query)), tokenize(F.col(name)))
    return F.array_size(missing_words) == 0


def is_non_empty(name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return F.col(name) != ""


def or_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(name, F.lit("")).alias(name)
