"""Detection of exact and near-duplicate benchmark items in documents."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import HashSequences, hash_words, map_texts, counts_to_offsets
from reelmart.llm.edit_search import EditIndex
from reelmart.operators.joins import lookup, union_by_name
from reelmart.storage.scratch import materialize

# Approximate index overhead per item, in characters, however short the item is.
_CHARS_PER_ENTRY = 200

# Matches one character of a script that is written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class EditSearchConfig:
    """Fuzzy match settings. An item matches if editing at most ``max_edit_share`` of its words gives a span of the text.

    An edit inserts, deletes or replaces a word; case and punctuation are ignored. See ``EditIndex`` for
    ``target_recall``. The benchmark is split by size and indexed in blocks of about ``block_chars`` characters.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.95
    block_chars: int = 20_000_000

    def __post_init__(self):
        if not 0 <= self.max_edit_share < 0.5 or not 0 < self.target_recall < 1:
            raise ValueError(
                "max_edit_share must be from 0 to below 0.5, and target_recall between 0 and 1"
            )


def hash_normalized_words(texts: pa.Array) -> HashSequences:
    """Split on whitespace, then hash each word after lowercasing it and removing non-alphanumeric characters.

    In scripts that are written without spaces, such as Chinese, Japanese and Thai, each character is a word.
    """

    def normalize(words: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_lower(words), r"[^\p{L}\p{M}\p{N}]+", ""
        )

    return hash_words(
        pc.utf8_split_whitespace(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        ),
        normalize,
    )


def _match_block(block_df: DataFrame, config: EditSearchConfig) -> Column:
    """Find the block's items in the ``text`` column. The block's index is shipped in the task closure."""
    item_ids, texts = (
        column.combine_chunks() for column in block_df.distinct().toArrow().columns
    )
    index = EditIndex(
        hash_normalized_words(texts), config.max_edit_share, config.target_recall
    )

    def search_slice(batch: pa.Array) -> pa.Array:
        row_idx, item_idx, edits = (
            np.array(index.search(hash_normalized_words(batch)), np.int32)
            .reshape(-1, 3)
            .T
        )
        matches = pa.StructArray.from_arrays(
            [item_ids.take(item_idx), edits], ["item_id", "edits"]
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(row_idx, minlength=len(batch))), matches
        )

    return map_texts(
        "text",
        search_slice,
        f"ARRAY<STRUCT<item_id: {block_df.dtypes[0][1]}, edits: INT>>",
    )


def _split_benchmark(benchmark_df: DataFrame, block_chars: int) -> list[DataFrame]:
    items_df = benchmark_df.select("item_id", "text").filter("text IS NOT NULL")
    total_chars = (
        items_df.agg(F.sum(F.length("text") + _CHARS_PER_ENTRY)).first()[0] or 1
    )
    num_blocks = math.ceil(total_chars / block_chars)
    return [
        items_df.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == i)
        for i in range(num_blocks)
    ]


def _rows_with_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: EditSearchConfig, text_col: str
) -> DataFrame:
    """Return each document as a ``row`` struct together with its ``matches``.

    A single-block benchmark needs no shuffle. Otherwise each block gets its own pass, so a task never holds more
    than one index; only the hits are materialized, then joined back to the rows on a digest of the text.
    """
    rows_df = docs_df.select(F.col(text_col).alias("text"), F.struct("*").alias("row"))
    blocks = _split_benchmark(benchmark_df, config.block_chars)
    if len(blocks) == 1:
        return rows_df.select("row", _match_block(blocks[0], config).alias("matches"))
    rows_df = rows_df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    hits_df = union_by_name(
        materialize(rows_df.select("digest", F.explode(_match_block(block, config))))
        for block in blocks
    )
    matches_df = (
        hits_df.toDF("digest", "match")
        .groupBy("digest")
        .agg(F.collect_set("match").alias("matches"))
    )
    return lookup(rows_df, matches_df, "digest").select(
        "row", F.coalesce("matches", F.array()).alias("matches")
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: EditSearchConfig = EditSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``matches``: the items of ``benchmark_df`` (item_id, text) found in each text, as (item_id, edits) structs.

    Texts are searched in full, whatever their length. Texts and items that are null or have no words match nothing,
    and duplicate items are reported once. An empty benchmark produces no matches.
    Duplicate rows are preserved, empty input gives empty output, and an existing ``matches`` column is replaced.
    """
    with_matches_df = _rows_with_matches(docs_df, benchmark_df, config, text_col)
    row = F.col("row").withField("matches", F.sort_array(F.array_distinct("matches")))
    return with_matches_df.select(row.alias("row")).select("row.*")


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: EditSearchConfig = EditSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, unchanged. Rows with null or empty text are kept."""
    return (
        _rows_with_matches(docs_df, benchmark_df, config, text_col)
        .filter("size(matches) = 0")
        .select("row.*")
    )
