import random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import components, frames, near_duplicates, queries
from reelmart.llm.minhash import shingle_sets, compute_signatures
from reelmart.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from reelmart.session import create_small_dataframe
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_matches_reference_sql,
    generate_words,
    write_with_edge_cases,
)
from tests.support import assert_rows


def generate_near_duplicates(count: int, seed: int) -> list[str]:
    """Repeatedly mutate copies of one text so that many pairs fall just above or below the similarity threshold."""
    rng = random.Random(seed)
    copies = [generate_words(90, seed)]
    while len(copies) < count:
        words = list(rng.choice(copies))
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = f"typo{rng.random()}"
        copies.append(words)
    return [" ".join(words) for words in rng.sample(copies, count)]


def brute_force_clusters(texts: list[str], shingle_size: int) -> list[tuple]:
    shingles = [
        set(
            zip(
                *[text.split()[offset:] for offset in range(shingle_size)], strict=False
            )
        )
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for i, doc_shingles in enumerate(shingles):
        linked_ids = {
            cluster_ids[j]
            for j in range(i + 1)
            if 5 * len(doc_shingles & shingles[j])
            >= 4 * len(doc_shingles | shingles[j])
        }
        cluster_ids = [
            min(linked_ids) if cluster_id in linked_ids else cluster_id
            for cluster_id in cluster_ids
        ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def test_clusters_match_reference_sql(spark, tmp_path):
    edge_cases = [
        None,
        None,
        "",
        " \t",
        "a",
        "A ",
        "É",
        "é",
        "a b c",
        "a\x0bb\nC",
        "a\xa0b c",
        "a a a a",
        "a a a a a a",
    ]
    edge_cases += [
        "k l m n o p q",
        "k l m n o p q r",
        "j k l m n o p q s",
        " ".join(generate_words(40_000, 1)),
    ]
    edge_cases += [edge_cases[-1] + " end", *generate_near_duplicates(60, 2)]
    write_with_edge_cases(tmp_path, "documents", "text", edge_cases, "sf0.01")
    assert_matches_reference_sql(
        queries.near_duplicate_components, spark, tmp_path, "documents"
    )


def test_large_cluster_matches_brute_force_with_tiling_and_shuffle_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    texts = generate_near_duplicates(300, 3)
    clusters_df = near_duplicate_groups(
        create_small_dataframe(spark, enumerate(texts), DOCS_SCHEMA),
        MinHashConfig(tile_docs=40),
    )
    assert_rows(clusters_df, brute_force_clusters(texts, 5))


def test_skips_pairwise_comparison_for_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    tile_inputs = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: tile_inputs.append(args[0]) or original_tiles(*args),
    )
    texts = [
        " ".join(generate_words(70, 0) + generate_words(25, seed))
        for seed in range(1, 400)
    ]
    clusters_df = near_duplicate_groups(
        create_small_dataframe(spark, enumerate(texts), DOCS_SCHEMA)
    )
    assert clusters_df.filter("kept").count() == len(texts) and tile_inputs[0].isEmpty()


@pytest.mark.parametrize("length", [6, 30, 3000])
def test_signature_match_rate_estimates_jaccard_similarity(length):
    match_rates = []
    for seed in range(30):
        words = generate_words(length, seed)
        full_signature, half_signature = compute_signatures(
            shingle_sets(
                pa.array([" ".join(words), " ".join(words[: length // 2])]), 1
            ),
            240,
        )
        match_rates.append(np.mean(full_signature == half_signature))
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.03)


def test_densification_fills_all_bins_independently_of_other_documents():
    texts = [" ".join(generate_words(length, length)) for length in (1, 3, 200, 20_000)]
    batch_signatures = compute_signatures(
        shingle_sets(pa.array([*texts, None]), 1), 240
    )
    assert [len(set(signature)) for signature in batch_signatures[[0, 1, 3]]] == [
        1,
        3,
        240,
    ]
    assert not np.isin(batch_signatures[:-1], batch_signatures[-1]).any()
    for text, signature in zip(texts, batch_signatures, strict=False):
        assert (
            compute_signatures(shingle_sets(pa.array([text]), 1), 240)[0] == signature
        ).all()


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    edges = [(node, node + 1) for node in range(100)] + [
        (500, leaf) for leaf in range(200, 300)
    ]
    expected = [(node, 0) for node in range(101)] + [
        (node, 200) for node in [*range(200, 300), 500]
    ]
    assert_rows(
        components.components_of(
            create_small_dataframe(spark, edges, "a BIGINT, b BIGINT")
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    text = " ".join(generate_words(50, 4))
    retained_rows = [
        (None, text),
        (None, text),
        (-1, text),
        (2, None),
        (3, None),
        (4, ""),
        (5, "first"),
    ]
    duplicate_rows = [
        (-1, text),
        (1, text.upper()),
        (1, text),
        (5, "second"),
        (6, text + " more"),
    ]
    schema = f"{DOCS_SCHEMA}, node STRING, row STRING, kept STRING"
    tied_rows = [(5, "first", "z", "b", "c")]
    docs_df = create_small_dataframe(
        spark,
        tied_rows
        + [(*row, "a", "b", "c") for row in duplicate_rows + retained_rows]
        + tied_rows,
        schema,
    )
    assert_rows(
        drop_near_duplicates(docs_df), [(*row, "a", "b", "c") for row in retained_rows]
    )
    assert near_duplicate_groups(docs_df.limit(0)).collect() == []
