"""Streaming ingestion of dumps that arrive in a drop folder as TSV files, each with its own header."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.joins import union_by_name
from reelmart.session import run_concurrently
from reelmart.sources.inputs import LINES_TABLE
from reelmart.sources.text_files import find_files, read_first_lines, filter_files
from reelmart.sources.tsv import TsvFileSource, TsvFiles
from reelmart.staging.loads import log_rejected_files
from reelmart.staging.rules import StagingSpec
from reelmart.storage.files import FileInfo, Folder
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming.jobs import load_batch
from reelmart.streaming.landing import LandingZone
from reelmart.streaming.upkeep import compact_old_batches

# Name of the warehouse log table that records files rejected by these streams.
REJECTED_FILES = "refused_files"

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def file_patterns(dumps: Sequence[StagingSpec]) -> list[str]:
    return [pattern for dump in dumps for pattern in dump.layout.file_patterns]


def _record_rejected_files(
    refused: DataFrame, warehouse: Warehouse, label: str
) -> None:
    if log_rejected_files(refused):
        compact_old_batches(warehouse.log(REJECTED_FILES), label)
        warehouse.log(REJECTED_FILES).append(refused, label)


def _load_files(
    files: TsvFiles, dumps: Sequence[StagingSpec], warehouse: Warehouse, label: str
) -> None:
    """Load only the staging tables that received a valid file, so that only their marts become stale."""
    validation_df = union_by_name(
        files.named_like(dump.layout).withColumn("table", F.lit(dump.table))
        for dump in dumps
    )
    tables_to_load = {
        row.table
        for row in validation_df.filter("size(missing) = 0")
        .select("table")
        .distinct()
        .collect()
    }
    dumps_to_load = [dump for dump in dumps if dump.table in tables_to_load]
    tasks = [
        partial(load_batch, files.raw_rows(dump.layout), warehouse, label, dump)
        for dump in dumps_to_load
    ]
    tasks.append(
        partial(
            _record_rejected_files,
            union_by_name(files.refused_by(dump.layout) for dump in dumps),
            warehouse,
            label,
        )
    )
    run_concurrently(warehouse.spark, tasks)


def start_dump_file_streams(
    landing: LandingZone, name: str, dumps: Sequence[StagingSpec]
) -> list[StreamingQuery]:
    """Load each incoming file into its dump's staging table, in file name order within a micro-batch.

    The stream carries only file metadata. Each micro-batch reads the files as a batch load would, so large files
    are split and invalid files are rejected in full. Files must arrive atomically and under a new name.
    """

    def process_batch(batch_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        new_files = [
            FileInfo(path.rpartition("/")[2], path, size, 0)
            for path, size in batch_df.toLocalIterator()
        ]
        if matched_files := filter_files(new_files, file_patterns(dumps)):
            _load_files(
                TsvFileSource(warehouse.spark, matched_files).read(),
                dumps,
                warehouse,
                label,
            )

    files_df = (
        landing.reader(_FILE_SCHEMA)
        .format("binaryFile")
        .load(landing.folder)
        .select("path", "length")
    )
    return [landing.for_each_batch(name, files_df.coalesce(1), process_batch)]


def follow_dump_lines(
    landing: LandingZone, name: str, dumps: Sequence[StagingSpec]
) -> list[StreamingQuery]:
    """Like ``start_dump_file_streams``, but for complete files that arrive as rows of the lines table."""

    def process_batch(batch_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        if not batch_df.isEmpty():
            _load_files(TsvFiles.of_lines(batch_df), dumps, warehouse, label)

    return [landing.for_each_batch(name, landing.stream(LINES_TABLE), process_batch)]


def find_ignored_files(
    landing: LandingZone, dumps: Sequence[StagingSpec]
) -> Mapping[str, str]:
    """Return the empty or hidden dump files that the streaming source skips, mapped to their rejection reasons."""
    spark = landing.warehouse.spark
    matched_files = find_files(Folder(spark, landing.folder), file_patterns(dumps))
    return read_first_lines(
        spark,
        {
            name: file
            for name, file in matched_files.items()
            if file.hidden or not file.size
        },
    )[1]
