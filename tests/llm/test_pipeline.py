import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmart.llm.frames import read_table
from reelmart.llm.pieces import PieceTokenizer
from reelmart.session import create_small_dataframe
from reelmart.storage.scratch import materialize
from tests.llm.support import read_fixture_rows
from tests.support import get_fixture_dir

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_every_stage_takes_effect_and_retains_clean_documents(spark):
    input_dir = get_fixture_dir("sf0.01")
    stage_outputs = {}
    docs_df = read_table(spark, input_dir, "documents")
    input_rows = {row.doc_id: row for row in docs_df.collect()}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, input_dir))
        stage_outputs[name] = {row.doc_id: row for row in docs_df.collect()}
    identified, deduplicated, decontaminated, masked, encoded = stage_outputs.values()

    assert all(
        row.n_chars < 200
        for doc_id, row in input_rows.items()
        if doc_id not in identified
    )
    assert (
        0.85 * len(input_rows)
        < len(deduplicated)
        == len({row.text for row in deduplicated.values()})
        < len(identified)
    )
    items = [item["text"] for item in read_fixture_rows("benchmark")]
    assert (
        deduplicated
        != decontaminated
        == {
            doc_id: row
            for doc_id, row in deduplicated.items()
            if not any(item in row.text for item in items)
        }
    )
    has_secret = re.compile("(?i)[0-9a-f]{40}").search
    assert masked != decontaminated and all(
        (masked[doc_id] != row) == bool(has_secret(row.text))
        for doc_id, row in decontaminated.items()
    )
    assert all(
        not has_secret(row.text) and row.n_chars == len(row.text)
        for row in masked.values()
    )
    decode = PieceTokenizer().original.decode
    assert {doc_id: decode(row.token_ids) for doc_id, row in encoded.items()} == {
        doc_id: row.text for doc_id, row in masked.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    expected_count = {"language_id": 4, "near_dedup": 5}.get(name, 6)
    texts = [
        row["text"][:300]
        for row in read_fixture_rows("documents", "sf0.001")
        if row["lang"] == "de"
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, texts[0]),
        (3, texts[0]),
        (None, texts[0]),
        (4, f"{texts[-1]} " * 1000),
    ]
    docs_df = create_small_dataframe(
        spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    )
    conflicting_columns = [
        "kept",
        "score",
        "matches",
        "secrets",
        "node",
        "row",
        "count",
    ]
    docs_df = docs_df.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine")))
    result_df = stage(spark, docs_df, get_fixture_dir("sf0.001"))
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert [row[5:12] for row in result_df.collect()] == [
        ("mine",) * 7
    ] * expected_count


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_reads_invalid_utf8_as_replacement_characters(spark, stage):
    prose = next(
        row["text"][:300]
        for row in read_fixture_rows("documents", "sf0.001")
        if row["lang"] == "de"
    ).encode()
    # The invalid bytes and the password are synthetic test data.
    malformed_texts = [
        b"\xff\xf0 " + prose + b" \xe2\x82 password=abcdef \xc3",
        prose[:150] + b"\xed\xa0\x80\x00",
    ]

    def run_stage(texts: list[bytes]) -> list:
        docs_df = create_small_dataframe(
            spark, enumerate(texts), "doc_id BIGINT, text BINARY"
        )
        result_df = stage(
            spark,
            docs_df.withColumn("text", F.col("text").cast("string")),
            get_fixture_dir("sf0.001"),
        )
        return sorted(result_df.withColumn("text", F.make_valid_utf8("text")).collect())

    assert (
        []
        != run_stage(malformed_texts)
        == run_stage(
            [text.decode(errors="replace").encode() for text in malformed_texts]
        )
    )


def test_handles_empty_tables(spark, tmp_path):
    for table_name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{get_fixture_dir('sf0.001')}/{table_name}.parquet")[:0],
            tmp_path / f"{table_name}.parquet",
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
