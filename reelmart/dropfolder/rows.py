"""Derive the target, document id and JSON document for TSV rows with an unknown schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.cells import identifier
from reelmart.functions.json_cells import json_object, json_string
from reelmart.sources.tsv import TsvFiles, header_position

TOO_MANY_CELLS = "too_many_cells"

_MAX_TARGET_LENGTH = 255


def target_name(prefix: str) -> Column:
    """Return a file's target search index: the prefix and file stem, sanitised into a valid index name."""
    stem = F.regexp_replace("file_name", r"\.[^.]*\z", "")
    sanitised = F.regexp_replace(
        F.lower(F.concat(F.lit(f"{prefix}-"), stem)), r"[^a-z0-9._-]+", "-"
    )
    name = F.substring(F.btrim(sanitised, F.lit("-._")), 1, _MAX_TARGET_LENGTH)
    return F.when(name != "", name).otherwise("dataset")


def rows_with_doc_id(
    files: TsvFiles, id_column: str | None, **file_cols: Column
) -> DataFrame:
    """Return all rows with ``doc_id`` (null if missing) and ``fits`` (false if a row has more cells than its header)."""
    id_position = header_position(F.lit(id_column).cast("string"))
    df = files.rows(width=F.size("header"), id_position=id_position, **file_cols)
    return df.withColumn("cells", F.split("line_text", "\t")).selectExpr(
        "line_no",
        "file_name",
        *file_cols,
        f"{identifier('get(cells, id_position)')} AS doc_id",
        "size(cells) <= width AS fits",
        "line_text",
    )


def with_parsed_cells(
    df: DataFrame, files: TsvFiles, quoted: bool = False
) -> DataFrame:
    """Split line_text into a ``cells`` array and add the matching header ``names``.

    For duplicate header names, only the last occurrence is kept; earlier ones are set to null.
    """
    name = json_string("name") if quoted else "name"
    is_last = "place = size(header) - array_position(reverse(header), name)"
    names = F.expr(f"transform(header, (name, place) -> IF({is_last}, {name}, NULL))")
    return (
        files.with_file_columns(df, names=names)
        .withColumn("cells", F.split("line_text", "\t"))
        .drop("line_text")
    )


def with_json(df: DataFrame, files: TsvFiles, name: str) -> DataFrame:
    """Convert line_text to a JSON object with one typed field per header name."""
    parsed_df = with_parsed_cells(df, files, quoted=True)
    return parsed_df.withColumn(name, F.expr(json_object("names", "cells"))).drop(
        "names", "cells"
    )
