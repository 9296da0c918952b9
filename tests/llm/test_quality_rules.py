import random
from functools import reduce
from operator import and_, or_

from pyspark.sql import functions as F

from reelmart.llm import quality_rules, queries
from reelmart.llm.quality_rules import (
    RULES,
    Policy,
    compute_ablations,
    apply_policy,
    write_quality_metrics,
)
from reelmart.session import create_small_dataframe
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_matches_reference_sql,
    generate_words,
    get_executed_plan,
    read_fixture_rows,
    write_with_edge_cases,
)
from tests.support import assert_rows, get_fixture_dir

PROSE = "Some plain words on a quiet harbour town, where boats leave at dawn and return with fish for the big market."


def test_metrics_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    edge_cases = [
        None,
        "",
        " \n\t\x0b\x0c\r",
        "a " * 8,
        "a " * 9,
        "a\xa0b\u2003c 🙂",
        "x\n\nx\n x\nx\r\n \n ",
        "#*$%&|<> @",
    ]
    edge_cases += [" ".join(generate_words(30_000, 1) * 2 + ["end"]), "y" * 200_000]
    edge_cases += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(50)]
    write_with_edge_cases(tmp_path, "documents", "text", edge_cases)
    result_df = assert_matches_reference_sql(
        queries.document_quality, spark, tmp_path, "documents"
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_policy_agrees_with_quality_labels(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.document_quality(spark, get_fixture_dir("sf0.01")).collect()
    }
    labelled_results = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in read_fixture_rows("labels")
    ]
    high_quality_kept = [
        row.kept for quality, row in labelled_results if quality and not row.base_failed
    ]
    low_quality_kept = [row.kept for quality, row in labelled_results if not quality]
    assert sum(high_quality_kept) > 0.98 * len(high_quality_kept) and sum(
        low_quality_kept
    ) < 0.4 * len(low_quality_kept)


def test_handles_edge_case_rows(spark, tmp_path):
    texts = [None, "", PROSE, PROSE, PROSE.upper(), PROSE.replace(" ", " | ")]
    docs_df = create_small_dataframe(
        spark,
        [(None, text, "stale") for text in texts],
        f"{DOCS_SCHEMA}, n_words STRING",
    )
    metrics_df = write_quality_metrics(
        docs_df, str(tmp_path / "ledger"), keep=docs_df.columns
    )
    too_short_row = (0, False, "too_few_words")
    passing_row = (21, True, "")
    expected = [
        too_short_row,
        too_short_row,
        passing_row,
        passing_row,
        (21, False, "shouting"),
        (41, False, "symbol_heavy"),
    ]
    assert_rows(
        apply_policy(metrics_df).select("n_words", "kept", "failed_rules"), expected
    )

    empty_df = write_quality_metrics(docs_df.limit(0), str(tmp_path / "empty"))
    assert (
        apply_policy(empty_df).collect() == compute_ablations(empty_df).collect() == []
    )


def test_ablations_match_dropping_each_rule_in_turn(spark):
    rng, rule_names = random.Random(1), list(RULES)
    rows = [
        (rng.getrandbits(8) & rng.getrandbits(8), rng.randrange(100))
        for _ in range(300)
    ]
    policy = Policy(7, fatal=tuple(rule_names[:2]), minor=tuple(rule_names[3:]))

    def get_retained_word_counts(ablated_bit: int | None) -> list[int]:
        failures = [
            ({bit for bit in range(8) if bitmask >> bit & 1} - {ablated_bit}, n_words)
            for bitmask, n_words in rows
        ]
        return [
            n_words
            for failed_bits, n_words in failures
            if not failed_bits & {0, 1} and len(failed_bits - {2}) <= 1
        ]

    expected = []
    for bit, rule_name in enumerate(rule_names):
        failing_masks = [bitmask for bitmask, _ in rows if bitmask >> bit & 1]
        baseline = get_retained_word_counts(None)
        ablated = get_retained_word_counts(bit)
        counts = (
            len(failing_masks),
            len(baseline),
            len(ablated) - len(baseline),
            sum(ablated) - sum(baseline),
        )
        expected.append(
            (
                7,
                rule_name,
                *counts,
                reduce(and_, failing_masks),
                reduce(or_, failing_masks),
            )
        )
    assert_rows(
        compute_ablations(
            create_small_dataframe(spark, rows, "failure_bits BIGINT, n_words BIGINT"),
            [policy],
        ),
        expected,
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = spark.read.parquet(f"{get_fixture_dir('sf0.001')}/documents.parquet")
    plan = get_executed_plan(
        docs_df.select(quality_rules._quality_metrics(F.col("text")))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_metrics_count_invalid_utf8_as_replacement_characters(spark, tmp_path):
    # The invalid bytes are synthetic test data.
    docs_df = create_small_dataframe(
        spark, [(1, b"\xf0 ab\xff c")], "doc_id BIGINT, text BINARY"
    )
    metrics_df = write_quality_metrics(
        docs_df.selectExpr("doc_id", "string(text) AS text"), str(tmp_path / "ledger")
    )
    assert metrics_df.select("n_words", "word_chars", "n_letters").collect() == [
        (3, 5, 3)
    ]
