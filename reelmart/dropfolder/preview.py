"""Inspect a drop folder without loading it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.dropfolder.rows import rows_with_doc_id, target_name, with_parsed_cells
from reelmart.functions.cells import strip_whitespace
from reelmart.functions.json_cells import cell_type
from reelmart.operators.joins import union_by_name
from reelmart.sources.layouts import DUMP_LAYOUTS
from reelmart.sources.tsv import (
    FileListing,
    TsvFiles,
    missing_columns,
    file_name_matches,
)


def build_load_plan(listing: FileListing, prefix: str) -> DataFrame:
    """Return each file's target and row count. All lines after the header count; unreadable files get a null count."""
    files_df = union_by_name([listing.files, listing.failed()])
    row_count = F.col("line_count") - 1
    return files_df.select(
        "file_name", target_name(prefix).alias("target"), row_count.alias("row_count")
    )


def check_headers(listing: FileListing) -> DataFrame:
    """Report missing required columns for each file matching a dump's name pattern. Unreadable files lack them all."""
    files_df = union_by_name(
        [
            listing.files,
            listing.failed().withColumn("header", F.array().cast("ARRAY<STRING>")),
        ]
    )
    header_checks = [
        F.when(
            file_name_matches(layout.file_patterns),
            F.struct(
                F.lit(layout.file_stem).alias("dump"),
                missing_columns(layout).alias("missing"),
            ),
        )
        for layout in DUMP_LAYOUTS
    ]
    checked_df = files_df.withColumn("verdict", F.coalesce(*header_checks)).filter(
        "verdict IS NOT NULL"
    )
    return checked_df.selectExpr(
        "file_name",
        "verdict.dump",
        "nullif(array_join(verdict.missing, ','), '') AS missing_columns",
        "size(verdict.missing) = 0 AS passed",
    )


def profile_cell_types(files: TsvFiles) -> DataFrame:
    """Return the cell count and numeric range per file, column and inferred type."""
    parsed_df = with_parsed_cells(rows_with_doc_id(files, None).filter("fits"), files)
    cells_df = parsed_df.selectExpr(
        "file_name", "inline(arrays_zip(names, cells)) AS (column_name, cell)"
    )
    values_df = cells_df.filter("column_name IS NOT NULL").withColumn(
        "value", F.expr(strip_whitespace("cell"))
    )
    typed_df = values_df.withColumn("cell_type", F.expr(cell_type("value")))
    numeric_value = F.when(
        F.col("cell_type").isin("integer", "decimal"), F.col("value").cast("double")
    )
    return typed_df.groupBy("file_name", "column_name", "cell_type").agg(
        F.count("*").alias("cells"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )
