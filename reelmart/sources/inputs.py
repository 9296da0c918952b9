"""Read raw inputs from a folder."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.errors import MissingInputError, UnreadableFilesError
from reelmart.sources.diary_csv import read_diary_csv
from reelmart.sources.layouts import DIARY_LAYOUT, LAYOUTS, require_columns
from reelmart.sources.text_files import find_files
from reelmart.sources.tsv import (
    LINES_SCHEMA,
    TsvFileSource,
    FileListing,
    TsvFiles,
    file_name_matches,
)
from reelmart.storage.files import FileInfo, Folder

LINES_TABLE = "tsv_lines"


class Inputs:
    """Reader for the inputs in a folder, each stored as either source files or an archive.

    Source files have names such as ``title.basics.tsv`` or ``diary.csv``, and an input may span several.
    An archive is a Parquet table such as ``raw_basics.parquet`` with the same columns as strings and the
    arrival order in ``line_no``. An input present in both forms is rejected because its order is ambiguous.
    """

    def __init__(self, spark: SparkSession, path: str, lines_table: str = LINES_TABLE):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._lines_table = lines_table

    def __contains__(self, table: str) -> bool:
        layout = LAYOUTS[table]
        return self.is_archived(layout.raw_table) or bool(
            find_files(self._folder, layout.file_patterns)
        )

    def is_archived(self, name: str) -> bool:
        return self._folder.has(f"{name}.parquet")

    def raw(self, table: str, verify: bool = False) -> DataFrame:
        """Read the untyped rows for a staging table.

        Headers of source dump files are always validated before the rest of any file is read. An archive is
        read with its declared schema, and its columns are validated up front only if ``verify`` is set.
        """
        layout = LAYOUTS[table]
        if self.is_archived(layout.raw_table):
            return self.archive(table, verify)
        if layout is DIARY_LAYOUT:
            return read_diary_csv(self.spark, self._required(layout.file_patterns))
        source = TsvFileSource(self.spark, self._required(layout.file_patterns))
        for name, header in source.headers.items():
            require_columns(name, header, layout.header)
        dump_files = source.checked() if source.unreadable else source.read()
        if dump_files.unreadable:
            raise UnreadableFilesError(dump_files.unreadable)
        return dump_files.raw_rows(layout)

    def archive(self, table: str, verify: bool = False) -> DataFrame:
        """Read raw rows from the archive, for jobs that need delivery dates or a global arrival order."""
        layout = LAYOUTS[table]
        path = self._sole_archive(layout.raw_table, layout.file_patterns)
        raw_df = self.spark.read.schema(layout.raw_schema).parquet(path)
        if verify:
            require_columns(
                layout.raw_table, self.spark.read.parquet(path).columns, raw_df.columns
            )
        return raw_df

    def fingerprint(self, table: str) -> str:
        """Return a hash of the input's file metadata for change detection."""
        layout = LAYOUTS[table]
        archive_files = Folder(
            self.spark, f"{self._folder.path}/{layout.raw_table}.parquet"
        ).files(recursive=True)
        files = [
            *archive_files,
            *find_files(self._folder, layout.file_patterns).values(),
        ]
        return hashlib.sha256(repr(files).encode()).hexdigest()[:24]

    def archived_lines(self, *patterns: str) -> DataFrame:
        """Read the lines of files matching any pattern from the folder's TSV archive."""
        path = self._sole_archive(self._lines_table, patterns)
        return (
            self.spark.read.schema(LINES_SCHEMA)
            .parquet(path)
            .filter(file_name_matches(patterns))
        )

    def tsv_files(self, *patterns: str) -> TsvFiles:
        """Read the TSV files matching any pattern, from either the source files or the archive."""
        if self.is_archived(self._lines_table):
            return TsvFiles.of_lines(self.archived_lines(*patterns))
        return TsvFileSource(self.spark, self._required(patterns)).read()

    def tsv_listing(self, *patterns: str, counted: bool = False) -> FileListing:
        """List the headers of ``tsv_files``, plus line and row counts if ``counted``, without materializing lines."""
        if self.is_archived(self._lines_table):
            return self.tsv_files(*patterns)
        source = TsvFileSource(self.spark, self._required(patterns))
        return source.counted() if counted else source.checked()

    def refuse_files_beside(self, source: str, patterns: Sequence[str]) -> None:
        """Raise an error listing any matching files that would be ignored by reading ``source`` instead."""
        if conflicting_files := find_files(self._folder, patterns):
            reason = f"it lies beside {source}; load it from a folder of its own"
            raise UnreadableFilesError(dict.fromkeys(conflicting_files, reason))

    def _sole_archive(self, name: str, patterns: Sequence[str]) -> str:
        if not self.is_archived(name):
            raise MissingInputError(
                f"{self._folder.path} holds no archive {name}.parquet"
            )
        self.refuse_files_beside(f"the archive {name}.parquet", patterns)
        return f"{self._folder.path}/{name}.parquet"

    def _required(self, patterns: Sequence[str]) -> dict[str, FileInfo]:
        if matched_files := find_files(self._folder, patterns):
            return matched_files
        raise MissingInputError(
            f"no file in {self._folder.path} matches {' or '.join(patterns)}"
        )
