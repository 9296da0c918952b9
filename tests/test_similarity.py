import random

import pytest

from reelmart.operators.similarity import find_nearest_texts
from reelmart.reports.queries import fuzzy_title_matches
from reelmart.session import create_small_dataframe
from tests.support import assert_rows, select


def edit_distance(a: str, b: str, max_edits: int) -> int:
    """Return the Levenshtein distance between two strings, capped at ``max_edits`` + 1."""
    if abs(len(a) - len(b)) > max_edits:
        return max_edits + 1
    first_mismatch = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    if first_mismatch is None:
        return abs(len(a) - len(b))
    a, b = a[first_mismatch:], b[first_mismatch:]
    return 1 + min(
        edit_distance(x, y, max_edits - 1)
        for x, y in [(a[1:], b[1:]), (a[1:], b), (a, b[1:])]
    )


@pytest.mark.parametrize(
    ("max_edits", "block_size"), [(2, 1000), (2, 2), (1, 3), (3, 20), (0, 5)]
)
def test_finds_all_nearest_texts_regardless_of_block_size(spark, max_edits, block_size):
    rng = random.Random(block_size)

    def generate_texts(count: int) -> set[tuple[int, str]]:
        prefixes = ["", "", "the same start "]
        suffixes = (rng.choices("abcé𝔘", k=rng.randrange(8)) for _ in range(count))
        return {
            (rng.randrange(3), rng.choice(prefixes) + "".join(suffix))
            for suffix in suffixes
        }

    probes = generate_texts(500)
    targets = generate_texts(250)
    input_dfs = [
        create_small_dataframe(spark, rows, "year INT, text STRING")
        for rows in (probes, targets)
    ]
    matches = find_nearest_texts(*input_dfs, "year", max_edits, block_size).collect()

    min_distances = {
        (year, text): min(
            edit_distance(text, target_text, max_edits)
            for target_year, target_text in targets
            if target_year == year
        )
        for year, text in probes
    }
    assert {row[:2]: row.edits for row in matches} == {
        key: distance
        for key, distance in min_distances.items()
        if distance <= max_edits
    }
    for row in matches:
        assert (row.year, row.nearest) in targets and edit_distance(
            row.text, row.nearest, max_edits
        ) == row.edits


def test_long_texts_are_compared_without_truncation(spark):
    prefix = "a long title " * 400
    probes_df = create_small_dataframe(
        spark, [(1, prefix + "xy"), (1, prefix + "uvwxyz")], "year INT, text STRING"
    )
    targets_df = create_small_dataframe(
        spark, [(1, prefix + "x")], "year INT, text STRING"
    )
    assert_rows(
        find_nearest_texts(probes_df, targets_df, "year", 2),
        [(1, prefix + "xy", prefix + "x", 1)],
    )


def test_misspelled_titles_match_nearest_movie(spark, any_inputs):
    candidates_sql = """
        SELECT film_name, film_year, tconst, primary_title FROM missed_films JOIN basics ON start_year = film_year
        WHERE title_type = 'movie' AND abs(length(film_name) - length(primary_title)) <= 4
    """
    candidate_pairs = {
        (*pair, edit_distance(pair[0].lower(), pair[3].lower(), 2))
        for pair in select(any_inputs, candidates_sql)
    }
    min_distances = {
        pair[:2]: pair[4]
        for pair in sorted(candidate_pairs, key=lambda pair: -pair[4])
        if pair[4] <= 2
    }

    matches = [tuple(row) for row in fuzzy_title_matches(spark, any_inputs).collect()]
    assert matches and set(matches) <= candidate_pairs
    assert sorted((row[:2], row[4]) for row in matches) == sorted(min_distances.items())
