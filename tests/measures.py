"""Evaluation metrics for approximate algorithms and ML models, computed outside Spark."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from tests.support import expected_rows, read_rows, run_sql

TAG_VECTORS_SQL = """
    SELECT movie_id, tag_id, avg(relevance) FROM tag_scores WHERE isfinite(relevance) GROUP BY ALL
"""


def to_feature_matrix(entries: list[tuple]) -> pd.DataFrame:
    """Pivot (id, feature, value, ...) rows to one row per id and one column per feature."""
    return pd.DataFrame(entries).pivot(index=0, columns=1, values=2).fillna(0.0)


def neighbour_recall(
    neighbour_rows: list[tuple], entries: list[tuple], k: int = 10
) -> float:
    """Validate neighbour lists and return recall@k.

    A neighbour is a hit if its cosine similarity is at most 0.01 below the exact k-th best.
    """
    vectors = to_feature_matrix(entries)
    vectors = vectors[(vectors != 0).any(axis=1)]
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    index_by_id = {query_id: n for n, query_id in enumerate(vectors.index)}
    neighbours = defaultdict(list)
    for query_id, rank, neighbour_id, similarity in sorted(neighbour_rows):
        assert (
            rank == len(neighbours[query_id]) + 1 <= k
            and neighbour_id != query_id
            and similarity > 0
        )
        neighbours[query_id].append((-round(similarity, 6), neighbour_id, similarity))

    n_hits = n_exact = 0
    for query_id, row in index_by_id.items():
        cosines = unit_vectors @ unit_vectors[row]
        cosines[row] = 0
        exact_top_k = np.sort(cosines[cosines > 1e-12])[-k:]
        assert neighbours[query_id] == sorted(set(neighbours[query_id]))
        assert all(
            abs(cosines[index_by_id[neighbour_id]] - score) < 1e-9
            for _, neighbour_id, score in neighbours[query_id]
        )
        n_hits += sum(
            score >= exact_top_k[0] - 0.01 for _, _, score in neighbours[query_id]
        )
        n_exact += len(exact_top_k)
    return n_hits / n_exact


def prediction_error_ratio(predictions: list[tuple], data_dir: str) -> float:
    """Return the prediction RMSE divided by the RMSE of a training-mean baseline."""
    held_out = {row[:2]: row[2] for row in expected_rows(data_dir, "held_out_pairs")}
    assert sorted(row[:2] for row in predictions) == sorted(held_out)
    assert all(
        abs(rating - held_out[user, movie]) < 1e-9
        for user, movie, rating, _ in predictions
    )
    rating_rows = expected_rows(data_dir, "rating_matrix")
    train_mean = np.mean(
        [
            rating
            for user, movie, rating, _ in rating_rows
            if (user, movie) not in held_out
        ]
    )
    _, _, rating, predicted = np.array(predictions).T
    assert 0.5 <= predicted.min() and predicted.max() <= 5
    return np.sqrt(
        np.mean((rating - predicted) ** 2) / np.mean((rating - train_mean) ** 2)
    )


def compare_to_popularity_baseline(
    recommendations: list[tuple], data_dir: str
) -> tuple[float, float]:
    """Validate top-10 lists and return hit rate and coverage as ratios to a popularity baseline."""
    held_out = {
        user: movie for user, movie, _ in expected_rows(data_dir, "held_out_pairs")
    }
    catalogue = {row[0] for row in read_rows(data_dir, "movies")}
    rated = defaultdict(set)
    recommended = defaultdict(dict)
    for user, movie, *_ in read_rows(data_dir, "ratings"):
        rated[user] |= {movie} - {held_out.get(user)}
    for user, rank, movie, score in sorted(recommendations):
        assert rank == len(recommended[user]) + 1 and score <= min(
            recommended[user].values(), default=score
        )
        assert movie in catalogue and movie not in rated[user] and np.isfinite(score)
        recommended[user][movie] = score
    for user, movies in rated.items():
        assert len(recommended[user]) == min(
            10, len(catalogue) - len(movies & catalogue)
        )

    rater_counts = Counter(movie for movies in rated.values() for movie in movies)
    ranking = sorted(catalogue, key=lambda movie: (-rater_counts[movie], movie))
    baseline = {
        user: [
            movie
            for movie in ranking[: 10 + len(rated[user])]
            if movie not in rated[user]
        ][:10]
        for user in held_out
    }
    results = recommended, baseline
    hits = [
        sum(held_out[user] in result[user] for user in held_out) for result in results
    ]
    coverage = [
        len({movie for user in held_out for movie in result[user]})
        for result in results
    ]
    return hits[0] / hits[1], coverage[0] / coverage[1]


def cluster_quality(
    assignments: list[tuple], data_dir: str
) -> tuple[int, float, float]:
    """Validate cluster assignments and return clustering metrics.

    Returns the number of non-empty clusters, the fraction of users assigned to their nearest
    centroid, and the ratio of within-cluster to total sum of squares.
    """
    vectors = to_feature_matrix(expected_rows(data_dir, "user_profile"))
    users, clusters, distances = map(np.array, zip(*sorted(assignments)))
    assert list(users) == list(vectors.index) and set(clusters) <= set(range(10))
    centroids = vectors.groupby(clusters).mean()
    centroid_distances = np.stack(
        [
            np.linalg.norm(vectors - centroid, axis=1)
            for centroid in centroids.to_numpy()
        ]
    )
    np.testing.assert_allclose(
        distances,
        np.linalg.norm(vectors - centroids.loc[clusters].to_numpy(), axis=1),
        atol=1e-9,
    )
    total_sum_of_squares = ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    return (
        len(centroids),
        np.mean(distances <= centroid_distances.min(axis=0) + 1e-9),
        sum(distances**2) / total_sum_of_squares,
    )


def tagging_f1(predictions: list[tuple], data_dir: str) -> float:
    """Check that spans match the source text and do not overlap; return F1 on held-out posts."""
    texts = dict(
        run_sql(data_dir, "SELECT post_id, min(post_text) FROM posts GROUP BY ALL")[1]
    )
    previous_end = defaultdict(int)
    for post, start, end, person in sorted(predictions):
        assert (
            person and texts[post][start:end] == person and start >= previous_end[post]
        )
        previous_end[post] = end
    annotations = read_rows(data_dir, "post_annotations")
    held_out = {post: spans or [] for post, spans in annotations if post % 5 == 0}
    true_spans = {
        (post, span["start_pos"], span["end_pos"])
        for post, spans in held_out.items()
        for span in spans
        if span["entity_type"] == "PERSON"
        and span["end_pos"] <= len(texts.get(post) or "")
    }
    predicted_spans = {row[:3] for row in predictions if row[0] in held_out}
    return (
        2 * len(true_spans & predicted_spans) / (len(true_spans) + len(predicted_spans))
    )


def imputation_gain(predictions: list[tuple], data_dir: str) -> float:
    """Check which movies get a genre; return the accuracy gain over a most-frequent baseline."""
    genres = defaultdict(set)
    for movie, genre in expected_rows(data_dir, "movie_profile"):
        genres[movie].add(genre)
    tagged_movies = {row[0] for row in run_sql(data_dir, TAG_VECTORS_SQL)[1]}
    tagged_movies &= {row[0] for row in read_rows(data_dir, "movies")}
    train_movies = {movie for movie in tagged_movies if genres[movie] and movie % 5}
    genre_counts = Counter(genre for movie in train_movies for genre in genres[movie])
    expected = [(movie, bool(genres[movie])) for movie in tagged_movies - train_movies]
    assert sorted(row[:2] for row in predictions) == sorted(expected)
    assert all(genre in genre_counts for _, _, genre in predictions)
    most_frequent = min(genre_counts, key=lambda genre: (-genre_counts[genre], genre))
    test_rows = [
        (genre, genres[movie]) for movie, is_test, genre in predictions if is_test
    ]
    return np.mean(
        [
            (genre in true_genres) - (most_frequent in true_genres)
            for genre, true_genres in test_rows
        ]
    )


def linking_error_ratio(predictions: list[tuple], data_dir: str) -> float:
    """Validate predicted links and return their error count relative to an exact title join.

    Both incorrect and missing links count as errors.
    """
    true_links = dict(read_rows(data_dir, "movie_links"))
    meta_ids = {row[0] for row in read_rows(data_dir, "movie_metadata")}
    title_matches = {row[0]: row[2] for row in expected_rows(data_dir, "catalogue")}
    unseen_movies = [
        movie
        for movie in title_matches
        if true_links.get(movie) is None or movie % 5 == 0
    ]
    assert sorted(row[0] for row in predictions) == sorted(unseen_movies)
    for _, meta_id, confidence in predictions:
        assert (
            confidence is None
            if meta_id is None
            else meta_id in meta_ids and 0 <= confidence <= 1
        )
    test_rows = [
        (movie, meta_id)
        for movie, meta_id, _ in predictions
        if true_links.get(movie) in meta_ids
    ]
    n_errors = sum(meta_id != true_links[movie] for movie, meta_id in test_rows)
    return n_errors / sum(
        title_matches[movie] != true_links[movie] for movie, _ in test_rows
    )
