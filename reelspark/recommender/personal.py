"""Personalised top-k recommendations for users with at least one rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    create_map,
    desc,
    explode,
    isnull,
    lit,
)

from reelspark.functions.numbers import score_desc, is_finite
from reelspark.operators.joins import by_size, explode_buckets, skew_join
from reelspark.operators.match_index import MatchIndex
from reelspark.operators.ranking import first_per_group, add_row_numbers, top_per_group
from reelspark.recommender import model
from reelspark.recommender.model import PAIR_KEY, ContentModel

LIST_LENGTH = 10


def find_top_unrated(
    index: MatchIndex,
    users: DataFrame,
    rated_pairs: DataFrame,
    k: int,
    min_overlap: int = 0,
) -> DataFrame:
    """Call ``MatchIndex.best`` using ``user_id``, ``terms`` and ``movie_id`` as column names."""
    column_mapping = {"user_id": "query_id", "movie_id": "item_id"}
    excluded_pairs = rated_pairs.select(*column_mapping).withColumnsRenamed(
        column_mapping
    )
    matches = index.best(model.users_to_queries(users), k, excluded_pairs, min_overlap)
    return matches.withColumnsRenamed(
        {index_col: source_col for source_col, index_col in column_mapping.items()}
    )


def sum_unrated_scores(partial_scores: DataFrame, rated_pairs: DataFrame) -> DataFrame:
    """Sum ``vote`` into a ``score`` per user and movie, excluding ``rated_pairs``.

    Rated pairs contribute a ``-inf`` sentinel and are filtered out after aggregation, which avoids
    sorting the large candidate set for an anti join. All partial scores of a pair have the same
    ``bonus``, which is added once. No shuffle is needed if both inputs are co-partitioned by user.
    """
    exclusions = rated_pairs.select(
        *PAIR_KEY, lit(float("-inf")).alias("vote"), lit(0.0).alias("bonus")
    )
    contributions = partial_scores.select(*PAIR_KEY, "vote", "bonus").union(exclusions)
    sums = contributions.groupBy(*PAIR_KEY).agg(
        F.sum("vote").alias("total"), F.max("bonus").alias("bonus")
    )
    score = (col("total") + col("bonus")).alias("score")
    return sums.filter(is_finite("total")).select(*PAIR_KEY, score)


def get_top_k_per_user(scores: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(scores, ["user_id"], [score_desc("score"), "movie_id"], k)
    return top_k.select("user_id", "rank", "movie_id", "score")


def recommend(
    content_model: ContentModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` unrated movies for each user in the model; ties go to the lowest id."""
    return find_top_unrated(
        MatchIndex(model.movies_to_items(content_model.movies)),
        content_model.users,
        ratings,
        k,
    )


def recommend_from_candidates(
    content_model: ContentModel,
    candidates: DataFrame,
    ratings: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Like ``recommend``, but restricted to the movie ids in ``candidates``."""
    index = MatchIndex(
        model.movies_to_items(
            content_model.movies.join(candidates, "movie_id", "left_semi")
        )
    )
    return find_top_unrated(index, content_model.users, ratings, k)


def count_raters(movies: DataFrame, rated_pairs: DataFrame) -> DataFrame:
    """Count each movie's raters from distinct ``rated_pairs``; ``place`` is its rank by count."""
    rater_counts = rated_pairs.groupBy("movie_id").agg(count("*").alias("n_raters"))
    with_counts = (
        movies.select("movie_id")
        .join(rater_counts, "movie_id", "left")
        .fillna(0, "n_raters")
    )
    return add_row_numbers(with_counts, [desc("n_raters"), "movie_id"], "place")


def recommend_most_rated(
    users: DataFrame, rater_counts: DataFrame, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` unrated movies, as ranked by ``count_raters``.

    Ranks serve as item ids and features are empty, so all movies form one ``MatchIndex`` class.
    """
    empty_features = array().cast("array<string>").alias("features")
    index = MatchIndex(
        rater_counts.select(col("place").alias("item_id"), empty_features)
    )
    rated_ranks = skew_join(ratings, rater_counts, "movie_id").withColumn(
        "movie_id", col("place")
    )
    query_users = users.withColumn("terms", create_map().cast("map<string, double>"))
    top_ranks = find_top_unrated(index, query_users, rated_ranks, k).withColumnRenamed(
        "movie_id", "place"
    )
    return skew_join(top_ranks, rater_counts, "place").select(
        "user_id", "rank", "movie_id", "n_raters"
    )


def explain_recommendations(
    content_model: ContentModel, recommendations: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Break each score down by genre, and add the user's top-rated movie in that genre."""
    genres = model.movie_profile(content_model.movies)
    genre_ratings = skew_join(
        model.rating_matrix(ratings).filter(col("rating") != 0), genres, "movie_id"
    )
    top_rated = first_per_group(
        genre_ratings, ["user_id", "tag"], [score_desc("rating"), "movie_id"]
    )
    supporting_movies = top_rated.select(
        "user_id", "tag", col("movie_id").alias("because_movie_id")
    )
    contributions = content_model.users.select(
        "user_id", explode("terms").alias("tag", "contribution")
    )
    explanations = contributions.join(supporting_movies, ["user_id", "tag"])
    return skew_join(
        skew_join(recommendations, genres, "movie_id"), explanations, ["user_id", "tag"]
    )


def select_feed_audience(
    content_model: ContentModel,
    feed: DataFrame,
    feed_length: int,
    ratings: DataFrame,
    audience_size: int = 100,
) -> DataFrame:
    """Return, for each movie in the feed, the highest-scoring users who have not rated it.

    Each user is scored once per feed position. Each task processes a bounded number of users and
    keeps only its local top scores, so the remaining scores are never shuffled.
    """
    feed_movies = feed.select((col("rank") - 1).alias("place"), "movie_id")
    feed_movies = broadcast(
        content_model.movies.join(broadcast(feed_movies.limit(feed_length)), "movie_id")
    )
    by_user = ratings.join(feed_movies, "movie_id").groupBy("user_id")
    rated_movies = by_user.agg(collect_set("movie_id").alias("rated"))
    users = by_size(content_model.users, "user_id").join(
        rated_movies, "user_id", "left"
    )
    pairs = users.withColumn("place", explode_buckets(feed_length)).join(
        feed_movies, "place"
    )
    unrated_pairs = pairs.filter(
        isnull("rated") | ~array_contains("rated", col("movie_id"))
    )
    scores = unrated_pairs.select("movie_id", "user_id", model.score().alias("score"))
    top_users = top_per_group(
        scores, ["movie_id"], [score_desc("score"), "user_id"], audience_size
    )
    return top_users.select("movie_id", "rank", "user_id", "score")
