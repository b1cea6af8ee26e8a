"""Tests that each execution path of the top-k index matches brute-force scoring."""

import random

import numpy as np
import pytest

from reelspark.operators import blocks, class_bands, match_index
from reelspark.operators.match_index import MatchIndex, summarize_scores
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("scalable_writes")

LIMIT_OVERRIDES = {
    "broadcast": {},
    "beyond_the_cuts": {"DEPTHS": (3, 20)},
    "in_blocks": {"DEPTHS": (6,), "BLOCK_CLASSES": 9, "BLOCK_ITEMS": 70},
}


@pytest.fixture(params=LIMIT_OVERRIDES)
def limits(request, monkeypatch):
    monkeypatch.setattr(blocks, "SLICE_ROWS", 15)
    monkeypatch.setattr(class_bands, "MIN_SEEDS", 12)
    monkeypatch.setattr(class_bands, "BAND_CLASSES", 3)
    for name, value in LIMIT_OVERRIDES[request.param].items():
        monkeypatch.setattr(match_index, name, value)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(1)
    items, queries, excluded = [], [], []
    for item in rng.sample(range(-50, 900), 400):
        features = sorted(rng.sample("abcdef", rng.randrange(4))) if item % 3 else ["a"]
        items.append((item, features, rng.choice([1.0, 0.5])))
    for query in range(40):
        weights = rng.choices([-1.0, 0.0, 0.1, 0.2, 0.3, 2.0], k=query % 6)
        queries.append((query, dict(zip(rng.sample("abcdefz", 6), weights))))
    for query in range(41):
        n_excluded = [0, 5, 200, 397, 400][query % 5]
        excluded += [(query, item) for item, *_ in rng.sample(items, n_excluded)]
    return items, [*queries, (40, None)], [*excluded, *excluded[:9], (3, 12345)]


def create_input_dfs(spark, items, queries, excluded):
    return (
        spark.createDataFrame(
            items, "item_id bigint, features array<string>, scale double"
        ),
        spark.createDataFrame(queries, "query_id bigint, weights map<string, double>"),
        spark.createDataFrame(excluded, "query_id bigint, item_id bigint"),
    )


def score_all_items(weights, items):
    weights = weights or {}
    return [
        (
            item,
            scale * sum(weights.get(f, 0.0) for f in features),
            len(weights.keys() & features),
        )
        for item, features, scale in items
    ]


def brute_force_top_k(items, queries, excluded, k, min_overlap):
    excluded_pairs = set(excluded)
    for query, weights in queries:
        eligible = [
            (-round(score, 6), item, score)
            for item, score, overlap in score_all_items(weights, items)
            if (query, item) not in excluded_pairs and overlap >= min_overlap
        ]
        for rank, (_, item, score) in enumerate(sorted(eligible)[:k], 1):
            yield query, rank, item, score


@pytest.mark.parametrize("min_overlap", [0, 2])
def test_top_k_matches_brute_force(spark, case, limits, min_overlap):
    items, queries, excluded = create_input_dfs(spark, *case)
    actual = MatchIndex(items).best(queries, 5, excluded, min_overlap)
    assert_rows(actual, brute_force_top_k(*case, 5, min_overlap))


def test_k_can_exceed_per_class_item_limit(spark, case):
    items, queries, _ = create_input_dfs(spark, *case)
    assert_rows(
        MatchIndex(items).best(queries, 300), brute_force_top_k(*case[:2], [], 300, 0)
    )


def test_summary_matches_brute_force(spark, case, limits):
    items, queries, _ = create_input_dfs(spark, *case)
    expected = []
    for query, weights in case[1]:
        _, scores, overlaps = zip(*score_all_items(weights, case[0]))
        expected.append(
            (query, sum(map(bool, overlaps)), sum(scores) / len(scores), max(scores))
        )
    assert_rows(summarize_scores(queries, items), expected)


def test_empty_items_return_no_matches_and_null_scores(spark):
    items, queries, excluded = create_input_dfs(spark, [], [(1, {"a": 1.0})], [(1, 1)])
    assert_rows(MatchIndex(items).best(queries, 3, excluded), [])
    assert_rows(summarize_scores(queries, items), [(1, 0, None, None)])


@pytest.mark.parametrize("min_overlap", [0, 2])
def test_bounds_prune_most_classes_and_preserve_top_k(min_overlap):
    rng = np.random.default_rng(0)
    feature_matrix = rng.permutation(np.unique(rng.random((40_000, 20)) < 0.22, axis=0))
    scale = rng.choice([1.0, 0.9], len(feature_matrix))
    query_mask = (rng.random((60, 20)) < rng.random((60, 1))).astype(float)
    weights = query_mask * rng.integers(-3, 20, query_mask.shape)
    bands = class_bands.ClassBands(feature_matrix, scale)
    no_exclusions = np.empty((2, 0), int)
    query_idx, class_idx, _ = bands.contenders(
        weights, query_mask, no_exclusions, 10, min_overlap
    )
    for n in range(len(weights)):
        eligible = np.flatnonzero(feature_matrix @ query_mask[n] >= min_overlap)
        scores = np.round(feature_matrix @ weights[n] * scale, 6)[eligible]
        assert set(eligible[np.argsort(-scores, kind="stable")[:10]]) <= set(
            class_idx[query_idx == n]
        )
    assert bands.n_scored < len(feature_matrix) * len(weights) / 5
