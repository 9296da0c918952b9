import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.llm import token_counts
from reelmart.llm.shared_files import list_files
from reelmart.llm.token_counts import document_lengths
from reelmart.session import create_small_dataframe
from tests.support import assert_rows

SEPARATOR_TOKEN_ID = 2


def reference_document_spans(name: str, tokens: list[int]) -> list[tuple]:
    spans, start = [], 0
    for position, token in enumerate(tokens):
        if token == SEPARATOR_TOKEN_ID:
            spans.append((name, len(spans), start, position - start, True))
            start = position + 1
    return spans + [(name, len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 8), (">i4", 50), ("<u2", 10**6)]
)
def test_document_lengths_are_independent_of_block_size(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(token_counts, "BLOCKS_PER_STRETCH", 3)
    tokens_by_file = {
        "mixed 100%.bin": np.random.default_rng(0).integers(0, 8, 150).tolist(),
        "long.bin": [2] + [512] * 126 + [2, 9, 9],
        "separators.bin": [2] * 16,
        "endless.bin": [7] * 30,
        "empty.bin": [],
    }
    for name, tokens in tokens_by_file.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    lengths_df = document_lengths(
        list_files(spark, str(tmp_path), "*.bin"),
        SEPARATOR_TOKEN_ID,
        dtype,
        block_tokens,
    )
    actual_df = lengths_df.withColumn("path", F.substring_index("path", "/", -1))
    assert_rows(
        actual_df,
        [
            span
            for name, tokens in tokens_by_file.items()
            for span in reference_document_spans(name, tokens)
        ],
    )


def test_document_lengths_edge_cases(spark, tmp_path):
    path = str(tmp_path / "tokens.bin")
    np.array([5, 2], "<u2").tofile(path)
    rows = [(path, 4, "a"), (path, 4, "b"), (None, 4, "c"), (path, None, "d")]
    files_df = create_small_dataframe(
        spark, rows, "path STRING, size INT, block STRING"
    )
    assert_rows(document_lengths(files_df, SEPARATOR_TOKEN_ID), [(path, 0, 0, 1, True)])
    assert document_lengths(files_df.limit(0), SEPARATOR_TOKEN_ID).collect() == []
    with pytest.raises(Exception, match="ends within a token"):
        document_lengths(files_df, SEPARATOR_TOKEN_ID, "<u8")
    with pytest.raises(ValueError, match="does not fit"):
        document_lengths(files_df, 100_000)
