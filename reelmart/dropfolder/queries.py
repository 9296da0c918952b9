"""Entry points for a drop folder containing TSV files or their ``tsv_lines`` archive.

Loads write to the warehouse at ``warehouse``, by default a new one in the shared scratch folder. ``targets`` is
'append' (existing targets only), 'create' or 'recreate'. Up to ``shown_errors`` rejected rows are logged per file.
A file that is empty, truncated or unreadable under its file name does not block the other files. It is reported in
a ``DataProblem`` warning.
"""

import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.dropfolder.load import (
    MAX_ERRORS_SHOWN_PER_FILE,
    FolderLoadResult,
    load_documents,
    publish_messages,
)
from reelmart.dropfolder.preview import (
    profile_cell_types,
    check_headers,
    build_load_plan,
)
from reelmart.dropfolder.targets import STORE_NAME, TargetStore
from reelmart.errors import DataProblem, UnreadableFilesError
from reelmart.exports.messages import Topic
from reelmart.operators.joins import union_by_name
from reelmart.session import run_concurrently
from reelmart.sources.inputs import LINES_TABLE, Inputs
from reelmart.sources.tsv import FileListing, TsvFiles
from reelmart.storage.warehouse import Warehouse

PATTERN = "*.tsv"
PREFIX = "movies"
ID_COLUMN = "tconst"

# Maps search engine write modes to the options for loading into non-empty targets.
WRITE_MODES = {
    "append": {},
    "create": {"replace": False},
    "recreate": {"targets": "recreate"},
}

_DOCUMENT_COLUMNS = ("line_no", "file_name", "target", "doc_id", "document")


def _warn_unreadable_files(listing: FileListing) -> None:
    if listing.unreadable:
        warnings.warn(
            str(UnreadableFilesError(listing.unreadable)), DataProblem, stacklevel=3
        )


def _run_load(
    files: TsvFiles, warehouse: Warehouse, shown_errors: int, *args, **kwargs
) -> FolderLoadResult:
    if shown_errors < 0:
        raise ValueError(f"shown_errors must not be negative, but is {shown_errors}")
    result = load_documents(files, warehouse, *args, **kwargs)
    result.log_summary(shown_errors)
    return result


def folder_dry_run(
    spark: SparkSession, folder: str, pattern: str = PATTERN, prefix: str = PREFIX
) -> DataFrame:
    """Show each file's target and row count without loading anything."""
    listing = Inputs(spark, folder).tsv_listing(pattern, counted=True)
    _warn_unreadable_files(listing)
    return build_load_plan(listing, prefix)


def folder_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that each dump file's header has the required columns before loading."""
    listing = Inputs(spark, folder).tsv_listing(PATTERN)
    _warn_unreadable_files(listing)
    checks_df = check_headers(listing)
    if failed_count := checks_df.filter("NOT passed").count():
        warnings.warn(
            f"{failed_count} files lack required columns", DataProblem, stacklevel=2
        )
    return checks_df


def folder_cell_types(
    spark: SparkSession, folder: str, pattern: str = PATTERN
) -> DataFrame:
    """Profile each column's inferred types to find columns that a search index cannot map."""
    files = Inputs(spark, folder).tsv_files(pattern)
    _warn_unreadable_files(files)
    return profile_cell_types(files)


def folder_to_documents(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    pattern: str = PATTERN,
    prefix: str = PREFIX,
    id_column: str | None = ID_COLUMN,
    targets: str = "create",
    never_replace: bool = False,
    shown_errors: int = MAX_ERRORS_SHOWN_PER_FILE,
) -> DataFrame:
    """Load the rows as documents and return all stored documents.

    Rows are deduplicated by id, keeping the last row, or the first if ``never_replace`` is set.
    """
    target_warehouse = Warehouse.at(spark, warehouse)
    files = Inputs(spark, folder).tsv_files(pattern)
    _run_load(
        files,
        target_warehouse,
        shown_errors,
        id_column,
        prefix,
        not never_replace,
        targets,
    )
    return TargetStore(target_warehouse).documents().select(*_DOCUMENT_COLUMNS)


def folder_dead_letters(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    pattern: str = PATTERN,
    prefix: str = PREFIX,
    id_column: str | None = ID_COLUMN,
    targets: str = "create",
    shown_errors: int = MAX_ERRORS_SHOWN_PER_FILE,
) -> DataFrame:
    """Load the rows as documents (insert-only) and return the rejected rows with their reasons."""
    target_warehouse = Warehouse.at(spark, warehouse)
    files = Inputs(spark, folder).tsv_files(pattern)
    return _run_load(
        files,
        target_warehouse,
        shown_errors,
        id_column,
        prefix,
        replace=False,
        targets=targets,
    ).refused


def folder_load_report(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    pattern: str = PATTERN,
    prefix: str = PREFIX,
    id_column: str | None = ID_COLUMN,
    targets: str = "create",
    shown_errors: int = MAX_ERRORS_SHOWN_PER_FILE,
    with_status: bool = False,
) -> DataFrame:
    """Load the rows as documents (insert-only) and return per-file and total counts.

    A failed file is reported with zero rows and one error; ``with_status`` adds a status column that identifies it.
    """
    target_warehouse = Warehouse.at(spark, warehouse)
    files = Inputs(spark, folder).tsv_files(pattern)
    df = _run_load(
        files,
        target_warehouse,
        shown_errors,
        id_column,
        prefix,
        replace=False,
        targets=targets,
    ).report()
    return df if with_status else df.drop("status")


def folder_second_load(
    spark: SparkSession,
    folder: str,
    later_folder: str | None = None,
    pattern: str = PATTERN,
    prefix: str = PREFIX,
    id_column: str | None = ID_COLUMN,
    shown_errors: int = MAX_ERRORS_SHOWN_PER_FILE,
) -> DataFrame:
    """Simulate loading a second batch after the first and return the resulting documents for each write mode.

    'append' upserts documents by id, 'create' rejects existing ids, and 'recreate' truncates each file's
    target first. Each mode runs in its own scratch warehouse. If ``later_folder`` is not set, the second batch is
    read from the ``tsv_lines_later`` archive in ``folder``.
    """
    later_inputs = (
        Inputs(spark, later_folder)
        if later_folder
        else Inputs(spark, folder, f"{LINES_TABLE}_later")
    )
    batches = Inputs(spark, folder).tsv_files(pattern), later_inputs.tsv_files(pattern)

    def simulate_loads(mode: str) -> DataFrame:
        warehouse = Warehouse.at(spark, None)
        for files, options in zip(batches, ({}, WRITE_MODES[mode]), strict=True):
            _run_load(files, warehouse, shown_errors, id_column, prefix, **options)
        return (
            TargetStore(warehouse)
            .documents()
            .select(F.lit(mode).alias("write_mode"), "load_no", *_DOCUMENT_COLUMNS)
        )

    return union_by_name(
        run_concurrently(spark, [partial(simulate_loads, mode) for mode in WRITE_MODES])
    )


def folder_to_messages(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    pattern: str = PATTERN,
    topic: str | None = None,
    key_column: str | None = None,
    id_column: str | None = ID_COLUMN,
    shown_errors: int = MAX_ERRORS_SHOWN_PER_FILE,
) -> DataFrame:
    """Publish the rows to ``topic`` and return the topic's messages.

    The topic is a folder or a Kafka URL with optional producer settings, e.g. kafka://host:9092/name?linger.ms=50.
    """
    target_warehouse = Warehouse.at(spark, warehouse)
    target_topic = Topic.at(topic or target_warehouse.path("topics", STORE_NAME))
    files = Inputs(spark, folder).tsv_files(pattern)
    publish_messages(
        files, target_topic, target_warehouse, key_column, id_column
    ).log_summary(shown_errors)
    return target_topic.read(spark)
