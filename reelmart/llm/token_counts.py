"""Compute document lengths in flat token files, which contain only token ids with a separator after each document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.frames import adaptive_join, repartition_evenly
from reelmart.llm.shared_files import open_file
from reelmart.storage.scratch import materialize

# The prefix scan has two levels, so that no single task has to process all the blocks of a very large file.
BLOCKS_PER_STRETCH = 10_000

_BLOCKS_PER_TASK = 4


def _separators_by_block(
    files: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return one row per block with its separator offsets in ``ends``, found with one vectorised comparison."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, block in zip(*batch.to_pydict().values(), strict=True):
                if size % dtype.itemsize:
                    raise ValueError(f"{path} ends within a token of type {dtype}")
                offset = block * block_tokens
                total = size // dtype.itemsize
                count = min(block_tokens, total - offset)
                with open_file(path) as file:
                    tokens = np.frombuffer(
                        file.read_at(count * dtype.itemsize, offset * dtype.itemsize),
                        dtype,
                        count,
                    )
                ends = offset + np.flatnonzero(tokens == separator)
                if offset + count == total and tokens[-1] != separator:
                    ends = np.append(ends, total)
                yield pa.record_batch(
                    [[path], [total], [block], [ends]],
                    ["path", "total", "block", "ends"],
                )

    last_block = F.expr(f"(size - 1) DIV {block_tokens * dtype.itemsize}")
    non_empty = (
        files.select("path", F.col("size").cast("long"))
        .filter("path IS NOT NULL AND size > 0")
        .distinct()
    )
    blocks = repartition_evenly(
        non_empty.withColumn("block", F.explode(F.sequence(F.lit(0), last_block))),
        _BLOCKS_PER_TASK,
    )
    scanned = blocks.mapInArrow(
        scan_blocks, "path STRING, total BIGINT, block BIGINT, ends ARRAY<BIGINT>"
    )
    return materialize(
        scanned.withColumn(
            "block_key", F.unhex(F.md5(F.concat_ws(" ", "block", "path")))
        )
    )


def _block_carryover(blocks: DataFrame) -> DataFrame:
    """For each block, return the number of documents that end before it in its file and the last one's end offset."""

    def prefix_scan(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = {
            f"docs_before_{order_col}": F.sum("docs").over(window),
            f"end_before_{order_col}": F.max("last_end").over(window),
        }
        return df.withColumns(totals)

    summaries = blocks.selectExpr(
        "block_key",
        "path",
        "block",
        "size(ends) AS docs",
        "array_max(ends) AS last_end",
    )
    summaries = summaries.withColumn(
        "stretch", F.expr(f"block DIV {BLOCKS_PER_STRETCH}")
    )
    aggs = F.sum("docs").alias("docs"), F.max("last_end").alias("last_end")
    outer_scan = prefix_scan(
        summaries.groupBy("path", "stretch").agg(*aggs), ["path"], "stretch"
    ).drop("docs", "last_end")
    return (
        prefix_scan(summaries, ["path", "stretch"], "block")
        .join(outer_scan, ["path", "stretch"])
        .selectExpr(
            "block_key",
            "coalesce(docs_before_stretch, 0) + coalesce(docs_before_block, 0) AS docs_before",
            "coalesce(end_before_block, end_before_stretch, -1) AS end_before",
        )
    )


def document_lengths(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 4 << 20
) -> DataFrame:
    """Return one row per document: ``path``, 0-based ``doc_no``, ``start``, ``n_tokens`` and ``terminated``.

    ``files`` has a ``path`` and a ``size`` in bytes, as returned by ``shared_files.list_files``; other columns are
    ignored, as are rows with a null, duplicate rows and empty files. Blocks are scanned independently, and a
    prefix scan over their summaries resolves documents that span multiple blocks. The separator is not counted,
    so consecutive separators produce a zero-length document. Tokens after the last separator form an
    unterminated document. A file truncated mid-token fails the job. Empty input produces no rows.
    """
    limits = np.iinfo(dtype)
    if not limits.min <= separator <= limits.max:
        raise ValueError(f"the separator {separator} does not fit the type {dtype}")
    blocks = _separators_by_block(files, separator, np.dtype(dtype), block_tokens)
    doc_spans_expr = """transform(ends, (stop, place) -> named_struct(
        'doc_no', docs_before + place, 'start', coalesce(get(ends, place - 1), end_before) + 1, 'stop', stop))"""
    return (
        adaptive_join(blocks, _block_carryover(blocks), "block_key")
        .selectExpr("path", "total", f"inline({doc_spans_expr})")
        .selectExpr(
            "path",
            "doc_no",
            "start",
            "stop - start AS n_tokens",
            "stop < total AS terminated",
        )
    )
