import zlib

import pytest
from pyspark.sql import functions as F

from reelmart.llm import language, queries
from reelmart.llm.frames import read_table
from reelmart.session import create_small_dataframe
from tests.llm.support import DOCS_SCHEMA, get_executed_plan, read_fixture_rows
from tests.support import assert_rows, get_fixture_dir


@pytest.fixture(scope="module")
def docs(spark):
    return read_table(spark, get_fixture_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(docs):
    return queries.train_language_model(docs)


def test_held_out_documents_are_identified_and_kept(spark):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in read_fixture_rows("documents")
    }
    result_df = queries.document_languages(spark, get_fixture_dir("sf0.01"))
    rows = result_df.collect()
    assert len(rows) == len(expected_langs) and "Exchange" not in get_executed_plan(
        result_df
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == expected_langs[row.doc_id] and row.kept for row in held_out
    ) > 0.98 * len(held_out)


def test_model_is_independent_of_held_out_rows_and_partitioning(docs, model):
    corrupted_columns = {
        name: F.expr(f"if(crc32(string(doc_id)) % 4 = 2, 'spoilt', {name})")
        for name in ("text", "lang")
    }
    assert (
        queries.train_language_model(docs.withColumns(corrupted_columns).repartition(5))
        == model
    )


def test_handles_edge_case_rows(spark, model):
    german = " ".join(
        row["text"] for row in read_fixture_rows("documents") if row["lang"] == "de"
    )
    french = next(
        row["text"] for row in read_fixture_rows("documents") if row["lang"] == "fr"
    )
    cases = [
        (None, "und", False),
        ("", "und", False),
        ("12 + 3 \u0301", "und", False),
        (french, "fr", True),
    ]
    cases += [
        (french, "fr", True),
        (french.upper(), "fr", True),
        (french + german, "de", True),
        ("東", "en", False),
    ]
    edge_cases_df = create_small_dataframe(
        spark,
        [(None, text, "stale") for text, *_ in cases],
        f"{DOCS_SCHEMA}, kept STRING",
    )
    assert_rows(
        language.identify_languages(edge_cases_df, model).select(
            "text", "lang_pred", "kept"
        ),
        cases,
    )
    assert_rows(
        language.filter_identified(edge_cases_df, model),
        [(None, text, "stale") for text, _, is_kept in cases if is_kept],
    )
    assert (
        language.filter_identified(edge_cases_df, model, min_margin=0.9).collect() == []
    )
    assert language.identify_languages(edge_cases_df.limit(0), model).collect() == []


def test_trains_on_minimal_and_empty_input(spark):
    sentence = "little boats leave the quiet harbour before sunrise"
    labelled_rows = [(sentence, "en"), (sentence, "en"), (None, "de"), ("mots", None)]
    train_df = create_small_dataframe(spark, labelled_rows, "text STRING, lang STRING")
    single_language_model = language.train(train_df)
    empty_model = language.train(train_df.limit(0))
    assert_rows(
        language.identify_languages(train_df.limit(1), single_language_model).select(
            "lang_pred", "kept"
        ),
        [("en", True)],
    )
    assert_rows(
        language.identify_languages(train_df.limit(1), empty_model).select(
            "lang_pred", "score", "kept"
        ),
        [("und", 0.0, False)],
    )
