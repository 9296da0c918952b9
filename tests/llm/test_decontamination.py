import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.decontamination import (
    EditSearchConfig,
    hash_normalized_words,
    decontaminate,
    find_contamination,
)
from reelmart.llm.edit_search import EditIndex, substring_distance
from reelmart.session import create_small_dataframe
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_words,
    get_executed_plan,
    read_fixture_rows,
)
from tests.support import assert_rows, sort_rows, get_fixture_dir

ITEMS_SCHEMA = "item_id STRING, text STRING"


def reference_edit_distance(item: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    """Return a synthetically corrupted copy with random deletions, substitutions and insertions."""
    words = list(words)
    for i in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[i : i + 1] = rng.choice([[], ["other"], ["other", words[i]]])
    return words


@settings(deadline=None, derandomize=True, database=None)
@given(
    item=st.lists(st.integers(0, 3), min_size=1, max_size=90),
    text=st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_vector_distance_matches_dynamic_programming(item, text):
    assert substring_distance(item, text) == reference_edit_distance(item, text)


@pytest.mark.parametrize(
    ("share", "least_recall"), [(0, 1), (0.1, 0.98), (0.2, 0.92), (0.3, 0.85)]
)
def test_recall_against_brute_force(share, least_recall):
    rng = random.Random(0)
    lengths = rng.choices([1, 4, 7, 13, 20, 35, 60, 74, 160], k=300)
    items = [
        [f"{seed}{word}" for word in generate_words(length, seed)]
        for seed, length in enumerate(lengths)
    ]
    copies = [apply_random_edits(item, int(share * len(item)), rng) for item in items]
    texts = [
        ["lead"] * rng.choice([0, 1, 50]) + copy + ["tail"] * rng.choice([0, 9])
        for copy in copies
    ]
    distances = [
        reference_edit_distance(item, text)
        for item, text in zip(items, texts, strict=True)
    ]
    expected = {
        (i, i, distance)
        for i, distance in enumerate(distances)
        if 5 * distance <= len(items[i])
    }
    item_words, text_words = (
        hash_normalized_words(pa.array(map(" ".join, word_lists)))
        for word_lists in (items, texts)
    )
    actual = set(EditIndex(item_words, 0.2, 0.95).search(text_words))
    assert actual <= expected and len(actual) >= least_recall * len(expected)


def test_flags_exactly_the_documents_containing_benchmark_items(spark):
    items = read_fixture_rows("benchmark")
    expected = []
    for doc in read_fixture_rows("documents"):
        matches = [
            f"{item['item_id']}:0" for item in items if item["text"] in doc["text"]
        ]
        expected.append((doc["doc_id"], bool(matches), len(matches), ",".join(matches)))
    result_df = queries.benchmark_leaks(spark, get_fixture_dir("sf0.01"))
    assert any(row[1] for row in expected)
    assert get_executed_plan(result_df).count(
        "in_slices("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    assert_rows(result_df, expected)


@pytest.mark.parametrize("block_chars", [300, 10**7])
def test_handles_edge_case_rows(spark, block_chars):
    question = "Which river flows through the old town of Évora in spring?"
    other_item = " ".join(generate_words(20, 1))
    items = [
        ("q", question),
        ("q", question),
        (None, other_item),
        ("null", None),
        ("empty", " ?! "),
    ]
    benchmark_df = create_small_dataframe(spark, items, ITEMS_SCHEMA)
    cases = [
        (None, []),
        ("", []),
        (question[:28], []),
        (question[28:], []),
        (question, [("q", 0)]),
        (question, [("q", 0)]),
        (question.upper().replace(" ", "!! | "), [("q", 0)]),
        (
            "the " * 300_000 + question.replace("old", "new") + f" {other_item}",
            [(None, 0), ("q", 1)],
        ),
    ]
    docs_df = create_small_dataframe(
        spark,
        [(None, text, "mine") for text, _ in cases],
        f"{DOCS_SCHEMA}, matches STRING",
    ).coalesce(1)
    actual = find_contamination(
        docs_df, benchmark_df, EditSearchConfig(block_chars=block_chars)
    ).collect()
    assert sort_rows(
        (row.text, list(map(tuple, row.matches))) for row in actual
    ) == sort_rows(cases)
    clean_df = decontaminate(
        docs_df, benchmark_df, EditSearchConfig(block_chars=block_chars)
    )
    assert_rows(
        clean_df, [(None, text, "mine") for text, matches in cases if not matches]
    )


def test_matches_items_in_scripts_without_spaces(spark):
    items = {
        "zh": "哪一条河流在春天流经这座古老的城市？",
        "ja": "春にこの古い町を流れる川はどれですか",
        "th": "แม่น้ำสายใดไหลผ่านเมืองเก่า",
    }
    cases = [
        (f"老师问{items['zh']}没有人回答。", [("zh", 0)]),
        (f"老师问{items['zh'].replace('春', '秋')}没有人回答。", [("zh", 1)]),
        (f"Q1{items['ja']}と聞いた{items['th']}ครับ", [("ja", 0), ("th", 0)]),
        ("这座城市的河流很古老，春天有一条路。", []),
    ]
    docs_df = create_small_dataframe(
        spark, [(None, text) for text, _ in cases], DOCS_SCHEMA
    )
    actual = find_contamination(
        docs_df, create_small_dataframe(spark, items.items(), ITEMS_SCHEMA)
    ).collect()
    assert sort_rows(
        (row.text, list(map(tuple, row.matches))) for row in actual
    ) == sort_rows(cases)


def test_handles_empty_tables(spark):
    docs_df = create_small_dataframe(spark, [(1, "a b"), (2, None)], DOCS_SCHEMA)
    benchmark_df = create_small_dataframe(spark, [("q", "a b")], ITEMS_SCHEMA)
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == 2
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
