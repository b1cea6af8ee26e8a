"""Tests for the graph jobs against pure Python reference implementations.

The test graphs include a hub, a long path, small components and people with no collaborators.
"""

import random
from collections import Counter, defaultdict, deque

import pytest

from reelspark.analytics import network
from reelspark.plans import analytics
from tests.support import assert_rows, expected_rows

pytestmark = pytest.mark.usefixtures("scalable_writes")


def make_credits(path_length: int) -> list[tuple[int, str]]:
    rng = random.Random(6)
    path = [0, *rng.sample(range(1000, 5000), path_length)]
    credits = {(movie, "hub") for movie in range(40)} | {
        (-7, "loner"),
        (900, "a"),
        (900, "b"),
    }
    credits |= {(rng.randrange(150), f"extra {rng.randrange(150)}") for _ in range(170)}
    credits |= {
        (path[n + offset], f"link {n}") for n in range(path_length) for offset in (0, 1)
    }
    return sorted(credits)


def build_adjacency(credits) -> dict:
    adjacency = defaultdict(list)
    for movie, person, *_ in credits:
        adjacency[movie].append(person)
        adjacency[person].append(movie)
    return adjacency


def bfs_distances(sources, adjacency) -> dict:
    distances = dict.fromkeys(sources, 0)
    queue = deque(sources)
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def expected_components(credits) -> list[tuple]:
    adjacency, component_ids = build_adjacency(credits), {}
    for movie in sorted(row[0] for row in credits):
        if movie not in component_ids:
            component_ids |= dict.fromkeys(bfs_distances([movie], adjacency), movie)
    people = {row[1] for row in credits}
    sizes = Counter(component_ids[person] for person in people)
    return [
        (person, component_ids[person], sizes[component_ids[person]])
        for person in people
    ]


def expected_hops(movies, credits, people) -> list[tuple]:
    distances = bfs_distances(people, build_adjacency(credits))
    return [
        (movie, distances[movie] // 2 if movie in distances else None)
        for movie in movies
    ]


def expected_influence(credits, iterations) -> list[tuple]:
    adjacency = build_adjacency(credits)
    ranks = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        ranks = {
            node: 0.15
            + 0.85 * sum(ranks[src] / len(adjacency[src]) for src in neighbours)
            for node, neighbours in adjacency.items()
        }
    return [
        (name, len(adjacency[name]), ranks[name])
        for name in {row[1] for row in credits}
    ]


def create_credits_df(spark, credits):
    return spark.createDataFrame(credits, "movie_id bigint, person string")


def test_collaboration_groups_match_connected_components(spark):
    credits = make_credits(200)
    assert_rows(
        network.find_collaboration_groups(create_credits_df(spark, credits)),
        expected_components(credits),
    )


def test_distances_match_bfs(spark):
    disconnected_credits = [(10_000 + n // 2, f"troupe {n // 3}") for n in range(1000)]
    credits = make_credits(25) + disconnected_credits
    people = ["hub", "nobody"]
    movies = {movie for movie, _ in credits} | {777}
    actual = network.distance_to_people(
        spark.createDataFrame([(movie,) for movie in movies], "movie_id bigint"),
        create_credits_df(spark, credits),
        spark.createDataFrame([(name,) for name in people], "person string"),
    )
    assert_rows(actual, expected_hops(movies, credits, people))


@pytest.mark.parametrize("iterations", [0, 3])
def test_pagerank_matches_reference(spark, iterations):
    credits = make_credits(10)
    actual = network.compute_people_pagerank(
        create_credits_df(spark, credits), iterations
    )
    assert_rows(actual, expected_influence(credits, iterations))


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_graph_jobs_end_to_end(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    credits = expected_rows(data_dir, "movie_participants")
    movies = [row[0] for row in expected_rows(data_dir, "catalogue")]
    trending = [row[0] for row in expected_rows(data_dir, "trending_people")]
    assert_rows(
        analytics.collaboration_groups(spark, data_dir), expected_components(credits)
    )
    assert_rows(
        analytics.trending_distance(spark, data_dir),
        expected_hops(movies, credits, trending),
    )
    assert_rows(
        analytics.people_influence(spark, data_dir), expected_influence(credits, 20)
    )
