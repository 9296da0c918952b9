"""Utilities for finding source text files, reading their headers and numbering their lines."""

import logging
import re
from codecs import BOM_UTF8
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from os.path import commonprefix
from typing import TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import total
from reelmart.operators.joins import lookup
from reelmart.session import run_concurrently
from reelmart.storage.files import FileInfo, Folder, read_blocks
from reelmart.storage.scratch import materialize

log = logging.getLogger(__name__)

Result = TypeVar("Result")

GZIP_SUFFIX = ".gz"
MAX_HEADER_BYTES = 4 * 2**20
MAX_BROADCAST_BYTES = 128 * 2**20

_TRUNCATED_FILE_REASON = "the file cannot be read to its end"
_FIRST_LINE = re.compile(rb"[^\r\n]*(?:\r\n?|\n)")
_MAX_OPEN_FILES = 32
_COMPRESSED_GROUPS = 16


def find_files(folder: Folder, patterns: Sequence[str]) -> dict[str, FileInfo]:
    """Return the folder's files that match any glob pattern, keyed by name."""
    common_prefix = re.match(r"[\w.-]*", commonprefix(list(patterns)))[0]
    return filter_files(folder.files_starting_with(common_prefix), patterns)


def filter_files(
    files: Sequence[FileInfo], patterns: Sequence[str]
) -> dict[str, FileInfo]:
    """Filter files by glob, matching and keying on the name without ``.gz``. Uncompressed files take precedence."""
    regexes = [
        re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
        for pattern in patterns
    ]
    matched = {}
    for file in sorted(files):
        name = file.name.removesuffix(GZIP_SUFFIX)
        if (
            any(re.fullmatch(regex, name, re.DOTALL) for regex in regexes)
            and matched.setdefault(name, file) != file
        ):
            log.warning("%s is read in place of %s", name, file.name)
    return matched


def read_first_lines(
    spark: SparkSession, files: Mapping[str, FileInfo]
) -> tuple[dict[str, str], dict[str, str]]:
    """Read only the start of each file. Return the first lines (with terminators) and errors, keyed by file name."""
    first_lines, unreadable = {}, {}

    def read_first_line(name: str, file: FileInfo) -> None:
        buffer = b""
        try:
            for block in read_blocks(spark, file.path):
                buffer += block
                if _FIRST_LINE.match(block) or len(buffer) > MAX_HEADER_BYTES:
                    break
        except Py4JJavaError:
            unreadable[name] = _TRUNCATED_FILE_REASON
            return
        if file.hidden:
            unreadable[name] = (
                "Spark does not read a file whose name starts with _ or a dot; rename it"
            )
        elif buffer in (b"", BOM_UTF8) or len(buffer) > MAX_HEADER_BYTES:
            unreadable[name] = "the file has no header"
        else:
            first_lines[name] = _FIRST_LINE.match(buffer + b"\n")[0][
                : len(buffer)
            ].decode("utf-8-sig", "replace")

    run_concurrently(
        spark,
        [partial(read_first_line, *item) for item in files.items()],
        _MAX_OPEN_FILES,
    )
    return dict(sorted(first_lines.items())), dict(sorted(unreadable.items()))


def run_on_intact_files(
    spark: SparkSession,
    files: Mapping[str, FileInfo],
    job: Callable[[list[FileInfo]], Result],
) -> tuple[list[Result], dict[str, str]]:
    """Run a job on groups of files, skipping corrupt files entirely. Return the results and the errors by file name.

    Only compressed files are expected to fail mid-read. They are grouped so that a failure retries only one group.
    """
    corrupt_files = {}

    def run_group(names: list[str]) -> list[Result]:
        while remaining_names := [name for name in names if name not in corrupt_files]:
            try:
                return [job([files[name] for name in remaining_names])]
            except (Py4JJavaError, PySparkException) as error:
                file_match = re.search(
                    r"FAILED_READ_FILE.*? reading file \S*/([^/\s]+)\. ", str(error)
                )
                name = (
                    unquote(file_match[1]).removesuffix(GZIP_SUFFIX)
                    if file_match
                    else None
                )
                if name not in remaining_names:
                    raise
                corrupt_files[name] = _TRUNCATED_FILE_REASON
        return []

    uncompressed = [name for name, file in files.items() if file.name == name]
    compressed = [name for name, file in files.items() if file.name != name]
    groups = [
        uncompressed,
        *(
            compressed[offset::_COMPRESSED_GROUPS]
            for offset in range(_COMPRESSED_GROUPS)
        ),
    ]
    results = run_concurrently(
        spark, [partial(run_group, group) for group in groups if group]
    )
    return [
        result for group_results in results for result in group_results
    ], corrupt_files


def scan_lines(
    spark: SparkSession, files: Sequence[FileInfo], separator: str | None = None
) -> DataFrame:
    """Read each line as ``line_text`` along with its file split. By default LF, CRLF and CR all end a line."""
    escaped_paths = [re.sub(r"([][{}*?\\])", r"\\\1", file.path) for file in files]
    return spark.read.text(escaped_paths, lineSep=separator).selectExpr(
        "_metadata.file_name AS encoded_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def _aggregate_per_split(lines: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return each split's file_name, total and non-empty line counts, and any extra SQL aggregates."""
    agg_exprs = (
        "count(*) AS line_count",
        "count_if(line_text <> '') AS filled_count",
        *extra_aggs,
    )
    decoded_name = F.url_decode(F.replace("encoded_name", F.lit("+"), F.lit("%2B")))
    splits_df = lines.groupBy("encoded_name", "split_start").agg(
        *map(F.expr, agg_exprs)
    )
    return splits_df.withColumn(
        "file_name", F.regexp_replace(decoded_name, re.escape(GZIP_SUFFIX) + r"\z", "")
    )


def count_lines(scanned_df: DataFrame) -> DataFrame:
    """Return each split's file_name, line_count and filled_count directly from the output of ``scan_lines``."""
    return materialize(_aggregate_per_split(scanned_df))


def number_lines(scanned_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number each file's lines from 1 without shuffling them. Also return per-split counts, as in ``count_lines``.

    The lines are materialized once with their position in the split. Counts from a second scan would be
    wrong if Spark split the files differently, which can happen after losing an executor.
    """
    lines_df = materialize(scanned_df.withColumn("id", F.monotonically_increasing_id()))
    cumulative_count = F.sum("line_count").over(
        Window.partitionBy("encoded_name").orderBy("split_start")
    )
    offset = cumulative_count - F.col("line_count") - F.col("first_id") + 1
    splits_df = materialize(
        _aggregate_per_split(lines_df, "min(id) AS first_id").withColumn(
            "shift", offset
        )
    )
    joined_df = join_file_metadata(
        lines_df, splits_df, ["encoded_name", "split_start"], size_in_bytes(splits_df)
    )
    return (
        joined_df.selectExpr("file_name", "id + shift AS line_no", "line_text"),
        splits_df,
    )


def size_in_bytes(df: DataFrame) -> int:
    return df.agg(total(F.octet_length(F.to_json(F.struct("*"))))).first()[0]


def join_file_metadata(
    lines: DataFrame, metadata_df: DataFrame, join_keys: list[str], metadata_bytes: int
) -> DataFrame:
    """Join file metadata to lines, broadcasting it to avoid a shuffle unless it is too large."""
    if metadata_bytes <= MAX_BROADCAST_BYTES:
        return lines.join(F.broadcast(metadata_df), join_keys)
    return lookup(lines, metadata_df, join_keys, "inner")
