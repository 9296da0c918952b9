from collections import Counter, defaultdict

import pytest

from reelmart import examples
from reelmart.network import queries
from reelmart.operators.graph import (
    connected_components,
    bipartite_shortest_paths,
    page_rank,
)
from reelmart.session import create_small_dataframe
from tests.support import assert_rows, select


def compute_hop_distances(source, adjacency: dict) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in set(adjacency[node]) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def build_weighted_adjacency(edges: list[tuple]) -> dict[str, Counter]:
    weights = defaultdict(Counter)
    for a, b, weight in edges:
        weights[a][b] += weight
        weights[b][a] += weight
    return weights


@pytest.fixture
def links(any_inputs):
    sql = """SELECT director_nconst, dop_nconst, movie_count FROM mart_director_credits
             WHERE '' NOT IN (director_nconst, dop_nconst) AND director_nconst <> dop_nconst"""
    return build_weighted_adjacency(select(any_inputs, sql))


def test_collaboration_groups_match_connected_components(spark, any_inputs, links):
    components = {
        person: compute_hop_distances(person, links).keys() for person in links
    }
    expected = [
        (person, min(component), len(component))
        for person, component in components.items()
    ]
    assert_rows(queries.collaboration_groups(spark, any_inputs), expected)


def test_collaboration_influence_matches_weighted_page_rank(spark, any_inputs, links):
    scores = dict.fromkeys(links, 1 / len(links))
    for _ in range(20):
        contributions = {
            person: scores[person] / neighbours.total()
            for person, neighbours in links.items()
        }
        for person, neighbours in links.items():
            scores[person] = 0.15 / len(links) + 0.85 * sum(
                contributions[node] * weight for node, weight in neighbours.items()
            )
    expected = [(person, len(links[person]), score) for person, score in scores.items()]
    assert_rows(queries.collaboration_influence(spark, any_inputs), expected)


def test_collaboration_distance_matches_breadth_first_search(spark, any_inputs):
    credits = select(
        any_inputs, "SELECT nconst, tconst FROM movie_people WHERE nconst <> ''"
    )
    distances = compute_hop_distances(
        examples.DIRECTOR_ID,
        build_weighted_adjacency([(person, (movie,), 1) for person, movie in credits]),
    )
    expected = [
        (node, hops // 2) for node, hops in distances.items() if isinstance(node, str)
    ]
    assert_rows(examples.collaboration_distance(spark, any_inputs), expected)


def test_connected_components_separates_chain_star_and_pair(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(299)]
    star = [("s-hub", f"s{n}") for n in range(200)]
    edges_df = create_small_dataframe(
        spark, [*chain, *star, ("y", "x"), ("x", "y")], "a STRING, b STRING"
    )
    components_df = connected_components(edges_df).groupBy("component", "size").count()
    assert_rows(components_df, [("c000", 300, 300), ("s-hub", 201, 201), ("x", 2, 2)])


def test_shortest_paths_traverse_entire_chain(spark):
    chain = [(f"p{n + offset}", f"film{n}") for n in range(12) for offset in (0, 1, 1)]
    memberships_df = create_small_dataframe(
        spark, [*chain, ("apart", "other")], "member STRING, group STRING"
    )
    assert_rows(
        bipartite_shortest_paths(memberships_df, "p2"),
        [(f"p{n}", abs(n - 2)) for n in range(13)],
    )
    assert_rows(bipartite_shortest_paths(memberships_df, "nobody"), [("nobody", 0)])


def test_empty_graph_returns_no_rows(spark):
    edges_df = create_small_dataframe(spark, [], "a STRING, b STRING, weight BIGINT")
    assert connected_components(edges_df).count() == page_rank(edges_df).count() == 0
