import pytest

from reelmart.operators import sieve
from tests.support import column


@pytest.mark.parametrize(
    ("words", "most_strays"), [(sieve.WORDS, 5), (16, 2500)], ids=["roomy", "crowded"]
)
def test_prefilter_keeps_each_matching_row_exactly_once(
    spark, monkeypatch, words, most_strays
):
    monkeypatch.setattr(sieve, "WORDS", words)
    keys_df = spark.range(1000).selectExpr("int(id % 500 * 10) AS other_name")
    candidate_ids = column(
        sieve.prefilter_by_keys(spark.range(5000), ["id"], keys_df), "id"
    )
    assert sorted(n for n in candidate_ids if n % 10 == 0) == list(range(0, 5000, 10))
    assert len(candidate_ids) - 500 <= most_strays
    assert sieve.prefilter_by_keys(spark.range(10), ["id"], keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize("words", [sieve.WORDS, 2], ids=["roomy", "crowded"])
def test_split_preserves_all_rows_and_routes_duplicates_to_candidates(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(1000).selectExpr(
        "id", "CASE WHEN id < 2 THEN NULL WHEN id < 60 THEN id DIV 2 ELSE id END AS k"
    )
    unique_ids, candidate_ids = (
        column(split_df, "id")
        for split_df in sieve.split_duplicate_candidates(df, ["k"])
    )
    assert sorted(unique_ids + candidate_ids) == list(range(1000))
    assert min(unique_ids) >= 60 and len(unique_ids) > 600
