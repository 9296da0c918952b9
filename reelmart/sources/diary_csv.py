"""Reader for the watch diary's CSV export.

Quoted fields may contain line breaks. Spark's multiline CSV reader assigns each file to a single task and drops
rows when line endings are mixed. Instead, all files are read as lines regardless of size, grouped into records
with window functions, and parsed with ``from_csv``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.errors import PipelineError, UnreadableFilesError
from reelmart.operators.dedupe import top_n_per_key
from reelmart.operators.joins import union_by_name
from reelmart.operators.ranking import sort_order, add_row_numbers
from reelmart.sources.layouts import DIARY_LAYOUT, require_columns
from reelmart.sources.text_files import (
    read_first_lines,
    number_lines,
    run_on_intact_files,
    scan_lines,
)
from reelmart.storage.files import FileInfo
from reelmart.storage.scratch import materialize

LINES_PER_CHUNK = 100_000

# A quoted field that is still open after this many lines is treated as unclosed.
MAX_RECORD_LINES = 100_000

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_OPEN_QUOTE_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_CSV_OPTIONS = {"escape": '"', "unescapedQuoteHandling": "BACK_TO_DELIMITER"}


def read_diary_csv(spark: SparkSession, files: Mapping[str, FileInfo]) -> DataFrame:
    """Read export files with a common header into raw rows, numbered by file name and then line order.

    LF, CRLF and CR line endings may be mixed and are preserved inside fields. Blank lines are skipped, so a file's
    header is its first non-blank line. A service name prefix on the 'URI' column is ignored. An empty or truncated
    file, or an unclosed quote, fails the entire read.
    """
    records = materialize(
        _assemble_records(_read_lines_with_endings(spark, files)).filter("text <> ''")
    )
    if (
        unclosed := records.filter("unclosed")
        .select("file_name", "first_line")
        .sort("file_name", "first_line")
        .first()
    ):
        raise UnreadableFilesError(
            {
                unclosed.file_name: f"a quote in line {unclosed.first_line} is never closed"
            }
        )

    headers = materialize(top_n_per_key(records, ["file_name"], ["first_line"]))
    column_names = _get_common_header(headers)
    column_indices = {
        "URI" if name.endswith(" URI") else name: index
        for index, name in enumerate(column_names)
    }
    require_columns("the diary export", column_indices, DIARY_LAYOUT.header)

    data_rows = records.join(headers, ["file_name", "first_line"], "left_anti")
    parsed = add_row_numbers(
        data_rows, sort_order("file_name", "first_line"), "line_no"
    ).withColumn("cells", _parse_cells(len(column_names)))
    selected_columns = [
        f"cells.cell_{column_indices[name]}" for name in DIARY_LAYOUT.header
    ]
    return parsed.select("line_no", *selected_columns).toDF(
        "line_no", *DIARY_LAYOUT.cells
    )


def _parse_cells(count: int) -> Column:
    return F.from_csv(
        "text",
        ", ".join(f"cell_{index} STRING" for index in range(count)),
        _CSV_OPTIONS,
    )


def _get_common_header(headers: DataFrame) -> list[str]:
    max_columns = headers.agg(F.max(F.size(F.split("text", ",")))).first()[0] or 1
    distinct_headers = headers.select(_parse_cells(max_columns)).distinct().head(2)
    if len(distinct_headers) > 1:
        raise PipelineError("the files of the diary export have different headers")
    return [name or "" for (header,) in distinct_headers for name in header]


def _read_lines_with_endings(
    spark: SparkSession, files: Mapping[str, FileInfo]
) -> DataFrame:
    """Read the files as numbered lines, preserving line endings.

    Spark strips the separator it splits on, so each file is read with a single separator, detected from its first
    line. That separator is appended again before the text is split on any remaining line endings.
    """
    first_lines, unreadable_files = read_first_lines(spark, files)
    if unreadable_files:
        raise UnreadableFilesError(unreadable_files)
    separators = {
        files[name]: "\r" if line.endswith("\r") else "\n"
        for name, line in first_lines.items()
    }

    def scan_with_separator(batch: list[FileInfo], separator: str) -> DataFrame:
        raw_lines = scan_lines(
            spark, [file for file in batch if separators[file] == separator], separator
        )
        split_lines = F.regexp_extract_all(
            F.concat("line_text", F.lit(separator)), F.lit(r"[^\r\n]*(?:\r\n?|\n)"), 0
        )
        return raw_lines.withColumn("line_text", F.explode(split_lines))

    def read_batch(batch: list[FileInfo]) -> DataFrame:
        return number_lines(
            union_by_name(
                scan_with_separator(batch, separator)
                for separator in {separators[file] for file in batch}
            )
        )[0]

    batch_results, corrupt_files = run_on_intact_files(spark, files, read_batch)
    if corrupt_files:
        raise UnreadableFilesError(corrupt_files)
    return union_by_name(batch_results)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Group lines into CSV records and return each record's ``text`` and ``first_line``.

    A record ends at the first line that ends outside a quoted field, which depends on all preceding lines. Each chunk
    is therefore evaluated for both initial quote states, and a pass over one summary row per chunk resolves the actual
    state. An unterminated record is flagged as ``unclosed`` and aggregated in pieces of bounded size.
    """
    chunk_keys = ["file_name", "chunk"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("chunk")
    lines = lines.withColumns(
        {
            "chunk": F.expr(f"line_no DIV {LINES_PER_CHUNK}"),
            "opens": F.col("line_text").rlike(_ENDS_IN_OPEN_QUOTE_PATTERN),
            "stays_open": F.concat(F.lit('"'), "line_text").rlike(
                _ENDS_IN_OPEN_QUOTE_PATTERN
            ),
        }
    )
    lines = _accumulate_quote_state(lines, chunk_window)

    chunks = lines.groupBy(*chunk_keys).agg(
        F.max(F.when(~F.col("opens"), F.col("line_no"))).alias("last_end"),
        F.max(F.when(~F.col("stays_open"), F.col("line_no"))).alias("last_end_if_open"),
        *[F.max_by(name, "line_no").alias(name) for name in ("opens", "stays_open")],
    )
    chunks = _accumulate_quote_state(chunks, file_window).withColumn(
        "begins_open", F.lag("opens", default=False).over(file_window)
    )
    last_end_before_chunk = _max_preceding(
        F.expr("IF(begins_open, last_end_if_open, last_end)"), file_window
    )
    lines = lines.join(
        chunks.select(
            *chunk_keys, "begins_open", last_end_before_chunk.alias("earlier_end")
        ),
        chunk_keys,
    )
    lines = lines.withColumn("ends_open", F.expr("IF(begins_open, stays_open, opens)"))

    previous_end = _max_preceding(F.expr("IF(ends_open, NULL, line_no)"), chunk_window)
    record_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    text = F.regexp_replace(F.array_join(record_lines, ""), r"(?:\r\n?|\n)\z", "")
    return (
        lines.withColumn(
            "first_line", F.coalesce(previous_end, "earlier_end", F.lit(0)) + 1
        )
        .groupBy(
            "file_name",
            "first_line",
            F.expr(f"(line_no - first_line) DIV {MAX_RECORD_LINES} AS piece"),
        )
        .agg(text.alias("text"), F.max_by("ends_open", "line_no").alias("unclosed"))
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``opens`` and ``stays_open`` from per-row quote state transitions to cumulative ones over the window.

    The columns indicate whether a row ends inside a quoted field when it starts outside one (``opens``) or inside one
    (``stays_open``). Each row preserves, toggles or resets the state, so only toggles since the last reset matter.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggle_parity = F.col("reversed")
    transitions = transitions.withColumn(
        "reversed", F.count_if(opens & ~stays_open).over(window) % 2 == 1
    )
    base_state = F.last(
        F.when(opens == stays_open, opens != toggle_parity), ignorenulls=True
    ).over(window)
    return transitions.withColumns(
        {
            "opens": F.coalesce(base_state, F.lit(False)) != toggle_parity,
            "stays_open": F.coalesce(base_state, F.lit(True)) != toggle_parity,
        }
    ).drop("reversed")


def _max_preceding(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
