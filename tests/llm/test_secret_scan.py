"""Tests for secret scanning. All keys, passwords and tokens here are fake."""

import hashlib
import random
import re
import string

import pytest

from reelmart.llm import queries, string_models
from reelmart.llm.frames import read_table
from reelmart.llm.secret_scan import SECRET_KINDS, find_secrets, mask_secrets
from reelmart.session import create_small_dataframe
from tests.llm.support import DOCS_SCHEMA, get_executed_plan, write_with_edge_cases
from tests.support import assert_rows, column, get_fixture_dir

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FAKE_SECRET = "q7Zk2XvB9wJr4TnY0pLm8CsD"


@pytest.fixture(scope="module")
def model(spark):
    return queries.train_randomness_model(
        read_table(spark, get_fixture_dir("sf0.001"), "documents")
    )


def find_regex_spans(text: str) -> list[str]:
    matches = [
        (
            match.start(),
            SECRET_KINDS.index(kind),
            f"{kind}:{match.start()}:{match.end()}",
        )
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_pattern_spans_match_python_regex(spark, tmp_path):
    rng = random.Random(0)
    fragments = 'token,API_KEY,Passwd,ſecret,=,: ,",abc,0123456789ab,AKIA,MADEUP00,🙂, ,\n'.split(
        ","
    )
    edge_cases = [
        None,
        "",
        "token=token = abcdefgh",
        "é token=abcdef " * 5000,
        "f" * 100_000,
    ]
    edge_cases += ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
    rows = write_with_edge_cases(tmp_path, "documents", "text", edge_cases)
    results_by_id = {
        row.doc_id: row
        for row in queries.document_secrets(spark, str(tmp_path)).collect()
    }
    assert len(results_by_id) == len(rows) and all(
        any(row[f"n_{kind}"] for row in results_by_id.values()) for kind in PATTERNS
    )
    for row in rows:
        expected_spans, result = (
            find_regex_spans(row["text"] or ""),
            results_by_id[row["doc_id"]],
        )
        assert result[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans) for kind in PATTERNS
        )
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in result.spans.split(",")
            if span and not span.startswith("random")
        ] == expected_spans


def test_distinguishes_unseen_keys_from_real_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 48)))
        for _ in range(600)
    ]
    conf_rows = spark.sql("SET -v").collect()
    identifiers = {
        part for row in conf_rows for part in row.key.split(".") if len(part) >= 20
    }
    identifiers |= {re.sub("(?=[A-Z])", "_", name).upper() for name in identifiers}

    def compute_flagged_rate(samples) -> float:
        secrets = column(
            find_secrets(
                create_small_dataframe(spark, enumerate(samples), DOCS_SCHEMA), model
            ),
            "secrets",
        )
        return sum(
            any(span.kind == "random" for span in spans) for spans in secrets
        ) / len(samples)

    assert (
        len(identifiers) > 50
        and compute_flagged_rate(identifiers) < 0.02
        and compute_flagged_rate(keys) > 0.97
    )


def test_flags_only_documents_containing_secrets(spark, model):
    docs_df = read_table(spark, get_fixture_dir("sf0.01"), "documents")
    scanned_df = find_secrets(docs_df, model)
    assert all(
        bool(row.secrets) == bool(re.search("(?i)[0-9a-f]{40}", row.text))
        for row in scanned_df.collect()
    )
    for plan in (
        get_executed_plan(scanned_df),
        get_executed_plan(mask_secrets(docs_df, model)),
    ):
        assert "Python" not in plan and "Exchange" not in plan


def test_masking_handles_edge_case_rows(spark, model):
    cases = [
        (None, None),
        ("", ""),
        ("no secret here", "no secret here"),
        (FAKE_SECRET, "#"),
        (FAKE_SECRET, "#"),
        (f"\ufeff🙂 {FAKE_SECRET}\ufeff and {FAKE_SECRET}.", "\ufeff🙂 #\ufeff and #."),
        (f'a token = "{"0a" * 20}" b', 'a #" b'),
        ("f" * 24 + "token: abcdef", "#"),
        ("é passwd=abcdef " * 5000, "é # " * 5000),
    ]
    docs_df = create_small_dataframe(
        spark,
        [(None, text, "mine") for text, _ in cases],
        f"{DOCS_SCHEMA}, secrets STRING",
    )
    assert_rows(
        mask_secrets(docs_df, model, mask="#"),
        [(None, masked, "mine") for _, masked in cases],
    )
    assert [len(spans) for spans in column(find_secrets(docs_df, model), "secrets")][
        :5
    ] == [0, 0, 0, 1, 1]
    assert (
        find_secrets(
            docs_df.limit(0), queries.train_randomness_model(docs_df.limit(0))
        ).collect()
        == []
    )


def test_training_ignores_rows_with_null_or_empty_values(spark):
    samples = [("ab", True), ("aa", False), (None, True), ("", False), ("zz", None)]
    train_dfs = (
        create_small_dataframe(
            spark, samples[:count], "sample STRING, is_random BOOLEAN"
        )
        for count in (0, 2, 5)
    )
    models = list(map(string_models.train, train_dfs))
    assert not any(models[0].log_ratios) and models[1] == models[2] != models[0]
