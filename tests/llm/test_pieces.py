import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer
from sentencepiece import sentencepiece_model_pb2 as schema

from reelmart.llm import pieces, queries
from reelmart.session import create_small_dataframe
from tests.llm.support import DOCS_SCHEMA, get_executed_plan, read_fixture_rows
from tests.support import assert_rows, get_fixture_dir

EDGE_CASE_TOKENS = [
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<sep>",
    "▁",
    " ",
    "   ",
    "\n",
    "\t",
    "the",
    "ing",
    "ﬁ",
    "é",
    "東",
    "🙂",
    "7",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_TOKENS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return pieces.PieceTokenizer()


def build_tokenizer_variant(output_dir: Path, name: str) -> pieces.PieceTokenizer:
    """Build a tokenizer from the default vocabulary with the settings selected by ``name``."""
    model = schema.ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()
    )
    if "unigram" in name:
        model.trainer_spec.model_type = schema.TrainerSpec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            # Penalize runs of spaces, which could otherwise have several segmentations with the same score.
            piece.score = (
                -40 - len(piece.piece) * 20
                if piece.piece.startswith("▁▁")
                else -3 - piece_id**0.25
            )
    if "normalised" in name:
        normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
        model.normalizer_spec.ParseFromString(normalizer.serialized_normalizer_spec())
        for setting in (
            "add_dummy_prefix",
            "remove_extra_whitespaces",
            "escape_whitespaces",
        ):
            setattr(model.normalizer_spec, setting, True)
    if "no bytes" in name:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    if "own symbol" in name:
        model.pieces.add(
            piece="<sep>", type=schema.ModelProto.SentencePiece.USER_DEFINED
        )
        model.normalizer_spec.add_dummy_prefix = False
    if "word" in name:
        model.trainer_spec.model_type = schema.TrainerSpec.WORD
    (output_dir / "variant.model").write_bytes(model.SerializeToString())
    return pieces.PieceTokenizer(str(output_dir / "variant.model"))


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(text=TEXTS | st.text())
def test_encode_and_decode_match_sentencepiece(tokenizer, text):
    expected_ids = tokenizer.original.encode(text)
    assert tokenizer.encode([text]).to_pylist() == [expected_ids]
    assert tokenizer.decode([expected_ids]) == [text.replace("▁", " ")]


@pytest.mark.parametrize(
    "name",
    [
        "unigram",
        "unigram, normalised, no bytes",
        "normalised",
        "no bytes",
        "own symbol",
    ],
)
def test_model_variants_match_sentencepiece(tmp_path, name):
    variant = build_tokenizer_variant(tmp_path, name)
    short_texts = [
        f"{first}{second} x{first}"
        for first in EDGE_CASE_TOKENS
        for second in EDGE_CASE_TOKENS
    ]
    for batch in (
        short_texts,
        ["a \ufdfa is one letter, but several words once it is normalised"],
        [""],
    ):
        assert variant.encode(batch).to_pylist() == variant.original.encode(batch)

    texts = short_texts + [
        row["text"] for row in read_fixture_rows("documents", "sf0.001")
    ]
    actual_ids = variant.encode(texts).to_pylist()
    expected_ids = variant.original.encode(texts)
    assert variant.decode(actual_ids) == variant.original.decode(expected_ids)
    mismatches = [
        pair
        for pair in zip(actual_ids, expected_ids, strict=True)
        if pair[0] != pair[1]
    ]
    # Unigram segmentations may differ only when their scores tie in SentencePiece's single-precision arithmetic.
    assert len(mismatches) <= (0.01 * len(texts) if "unigram" in name else 0)
    for actual, expected in mismatches:
        assert sum(variant.original.get_score(actual)) == pytest.approx(
            sum(variant.original.get_score(expected)), rel=2e-7
        )


def test_rejects_unsupported_and_truncated_model_files(tmp_path):
    with pytest.raises(ValueError, match="only unigram and BPE"):
        build_tokenizer_variant(tmp_path, "word")
    (tmp_path / "cut.model").write_bytes(
        (tmp_path / "variant.model").read_bytes()[:1001]
    )
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        pieces.PieceTokenizer(str(tmp_path / "cut.model"))


def test_all_documents_pass_parity_and_round_trip_checks(spark, tokenizer):
    expected_ids = {
        row["doc_id"]: tokenizer.original.encode(row["text"])
        for row in read_fixture_rows("documents", "sf0.001")
    }
    result_df = queries.document_pieces(spark, get_fixture_dir("sf0.001"))
    assert_rows(
        result_df,
        [
            (doc_id, len(token_ids), True, True, token_ids)
            for doc_id, token_ids in expected_ids.items()
        ],
    )
    assert get_executed_plan(result_df).count(
        "in_slices("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_rows(spark, tokenizer):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "many  words, é " * 20_000,
        "x" * 120_000,
        "a▁b",
    ]
    rows = [(None, text, "stale", "mine") for text in texts]
    encoded_df = pieces.encode(
        create_small_dataframe(
            spark, rows, f"{DOCS_SCHEMA}, n_tokens STRING, ids STRING"
        ),
        tokenizer,
        verify=True,
    )
    decoded_df = pieces.decode(encoded_df, tokenizer).select(
        "n_tokens", "round_trip", "parity", "ids", "decoded"
    )
    token_counts = [
        (len(tokenizer.original.encode(text or "")), text or "") for text in texts
    ]
    assert_rows(
        decoded_df,
        [
            (count, text != "a▁b", True, "mine", text.replace("▁", " "))
            for count, text in token_counts
        ],
    )
    assert (
        pieces.decode(
            pieces.encode(create_small_dataframe(spark, [], DOCS_SCHEMA), tokenizer),
            tokenizer,
        ).collect()
        == []
    )


def test_decode_skips_control_tokens_and_invalid_ids(spark, tokenizer):
    hello_ids = tokenizer.original.encode("hello")
    rows = [(None,), ([],), ([1, *hello_ids, None, -1, 10**6, 2],), ([*hello_ids, 0],)]
    decoded_df = pieces.decode(
        create_small_dataframe(spark, rows, "token_ids ARRAY<INT>"), tokenizer
    )
    assert_rows(
        decoded_df.select("decoded"), [(None,), ("",), ("hello",), ("hello ⁇ ",)]
    )
