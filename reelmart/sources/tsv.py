"""Read tab-separated files that each have their own header.

Spark's CSV reader is unsuitable: it uses one header for all files, converts empty fields to nulls
and skips blank lines. Instead, files are read as numbered lines and split on tabs. Quotes are literal,
fields have no length limit, and missing trailing fields are null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.errors import MissingInputError
from reelmart.operators.joins import union_by_name
from reelmart.session import create_small_dataframe
from reelmart.sources import text_files
from reelmart.sources.layouts import Layout
from reelmart.storage.files import FileInfo
from reelmart.storage.scratch import materialize, materialize_with_count

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"


@dataclass(frozen=True)
class FileListing:
    """File metadata. ``files`` has each readable file's file_name and header; ``unreadable`` maps the rest to errors."""

    files: DataFrame
    unreadable: Mapping[str, str]

    def failed(self) -> DataFrame:
        """Return the file_name and ``reason`` of each unreadable file."""
        return create_small_dataframe(
            self.files.sparkSession,
            self.unreadable.items(),
            "file_name STRING, reason STRING",
        )


@dataclass(frozen=True)
class TsvFiles(FileListing):
    """A file listing with contents in ``lines``. ``files`` also includes header_line_no, line_count and row_count."""

    lines: DataFrame = field(kw_only=True)

    @classmethod
    def of_lines(cls, lines_df: DataFrame) -> "TsvFiles":
        """Build from a table of lines, using each file's lowest line_no as its header. Raise if there are no files."""
        first_line = F.min_by("line_text", "line_no")
        non_empty_count = F.count_if(F.col("line_text") != "")
        files_df, file_count = materialize_with_count(
            lines_df.groupBy("file_name").agg(
                F.split(first_line, "\t").alias("header"),
                F.min("line_no").alias("header_line_no"),
                F.count("*").alias("line_count"),
                (non_empty_count - (first_line != "").cast("int")).alias("row_count"),
            )
        )
        if file_count == 0:
            raise MissingInputError("no file matches")
        return cls(files_df, {}, lines=lines_df)

    @cached_property
    def _files_bytes(self) -> int:
        return text_files.size_in_bytes(self.files)

    def with_file_columns(self, df: DataFrame, **file_columns: Column) -> DataFrame:
        """Compute columns once per row of ``files`` and join them to ``df`` on file_name."""
        metadata_df = self.files.select(
            "file_name", *[column.alias(name) for name, column in file_columns.items()]
        )
        return text_files.join_file_metadata(
            df, metadata_df, ["file_name"], self._files_bytes
        )

    def rows(self, **file_columns: Column) -> DataFrame:
        """Return the non-empty lines after each header, with columns added by ``with_file_columns``."""
        non_empty_df = self.lines.filter(F.col("line_text") != "")
        lines_df = self.with_file_columns(
            non_empty_df, header_line_no=F.col("header_line_no"), **file_columns
        )
        return lines_df.filter(F.col("line_no") > F.col("header_line_no")).drop(
            "header_line_no"
        )

    def named_like(self, layout: Layout) -> DataFrame:
        """Return the files matching the layout's patterns, with the columns ``missing`` from their headers."""
        matched_df = self.files.filter(file_name_matches(layout.file_patterns))
        return matched_df.select("file_name", missing_columns(layout).alias("missing"))

    def refused_by(self, layout: Layout) -> DataFrame:
        """Return the file_name and ``reason`` of the layout's files that are unreadable or lack required columns."""
        incomplete_df = self.named_like(layout).filter("size(missing) > 0")
        rejected_df = incomplete_df.selectExpr(
            "file_name", "'its header lacks ' || array_join(missing, ', ') AS reason"
        )
        return rejected_df.union(
            self.failed().filter(file_name_matches(layout.file_patterns))
        )

    def raw_rows(self, layout: Layout) -> DataFrame:
        """Extract the layout's columns by header name from each matching file that has all of them."""
        positions = F.array(*[header_position(F.lit(name)) for name in layout.header])
        df = self.rows(
            positions=positions, complete=F.size(missing_columns(layout)) == 0
        )
        df = df.filter(F.col("complete") & file_name_matches(layout.file_patterns))
        column_exprs = [
            f"get(cells, positions[{index}]) AS {name}"
            for index, name in enumerate(layout.cells)
        ]
        return df.withColumn("cells", F.split("line_text", "\t")).selectExpr(
            "file_name", "line_no", *column_exprs
        )


class TsvFileSource:
    """Reader for UTF-8 source files. Only headers are read up front, and unreadable files are skipped entirely."""

    def __init__(self, spark: SparkSession, files: Mapping[str, FileInfo]):
        self._spark = spark
        first_lines, self.unreadable = text_files.read_first_lines(spark, files)
        self.headers = {
            name: line.rstrip("\r\n").split("\t") for name, line in first_lines.items()
        }
        self._files = {name: files[name] for name in self.headers}

    def checked(self) -> FileListing:
        """List the headers. Only compressed files are fully scanned, since only they can fail partway through."""
        compressed = {
            name: file for name, file in self._files.items() if file.name != name
        }
        _, corrupt_files = text_files.run_on_intact_files(
            self._spark, compressed, lambda files: self._scan(files).count()
        )
        return FileListing(
            self._header_rows(corrupt_files), self.unreadable | corrupt_files
        )

    def counted(self) -> FileListing:
        """Return the same file metadata as ``read`` without materializing the lines."""
        split_dfs, corrupt_files = text_files.run_on_intact_files(
            self._spark,
            self._files,
            lambda files: text_files.count_lines(self._scan(files)),
        )
        return FileListing(
            self._summed_up(split_dfs, corrupt_files), self.unreadable | corrupt_files
        )

    def read(self) -> TsvFiles:
        results, corrupt_files = text_files.run_on_intact_files(
            self._spark,
            self._files,
            lambda files: text_files.number_lines(self._scan(files)),
        )
        lines_df = union_by_name(
            [df for df, _ in results]
            or [create_small_dataframe(self._spark, [], LINES_SCHEMA)]
        )
        files_df = materialize(
            self._summed_up([splits_df for _, splits_df in results], corrupt_files)
        )
        return TsvFiles(files_df, self.unreadable | corrupt_files, lines=lines_df)

    def _scan(self, files: Sequence[FileInfo]) -> DataFrame:
        return text_files.scan_lines(self._spark, files)

    def _header_rows(self, corrupt_files: Mapping[str, str]) -> DataFrame:
        rows = [
            (name, header, 1)
            for name, header in self.headers.items()
            if name not in corrupt_files
        ]
        return create_small_dataframe(
            self._spark,
            rows,
            "file_name STRING, header ARRAY<STRING>, header_line_no BIGINT",
        )

    def _summed_up(
        self, split_dfs: list[DataFrame], corrupt_files: Mapping[str, str]
    ) -> DataFrame:
        empty_df = create_small_dataframe(
            self._spark, [], "file_name STRING, line_count BIGINT, filled_count BIGINT"
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "filled_count")]
        counts_df = (
            union_by_name(split_dfs or [empty_df]).groupBy("file_name").agg(*sum_exprs)
        )
        files_df = counts_df.join(self._header_rows(corrupt_files), "file_name")
        return files_df.withColumn(
            "row_count", F.expr("filled_count - int(header <> array(''))")
        ).drop("filled_count")


def header_position(name: Column) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in a file's header, or null if absent."""
    position_from_end = F.array_position(F.reverse("header"), name)
    return F.when(position_from_end > 0, F.size("header") - position_from_end).cast(
        "int"
    )


def missing_columns(layout: Layout) -> Column:
    """Return a sorted array of the layout's columns that are missing from a file's header."""
    return F.sort_array(F.array_except(F.lit(list(layout.header)), "header"))


def file_name_matches(patterns: Sequence[str]) -> Column:
    """Return whether file_name matches any glob pattern, where '*' matches any text and '?' any single character."""
    glob_to_like = str.maketrans(
        {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
    )
    return reduce(
        or_,
        [
            F.col("file_name").like(pattern.translate(glob_to_like))
            for pattern in patterns
        ],
    )
