"""Jobs that generate, serve, explain and evaluate recommendations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelspark.plans.dataset import Dataset
from reelspark.plans.trending import movies_with_trending_people
from reelspark.recommender import (
    by_cast,
    evaluation,
    incremental,
    model,
    personal,
    serving,
)
from reelspark.recommender.store import build_model
from reelspark.session import run_concurrently
from reelspark.sources.scratch import resolve_output_root, stage
from reelspark.sources.tables import write_table
from reelspark.trending.feed import FEED_LENGTH, FeedCatalogue, build_feed, publish_feed
from reelspark.warehouse.dimensions import user_dim
from reelspark.warehouse.links import build_display_cards


def _stage_requester_ratings(data: Dataset) -> DataFrame:
    """Stage the requesting users' ratings so the full rating table is scanned only once."""
    return stage(
        serving.filter_to_requesters(data["ratings"].drop("rated_at"), data["requests"])
    )


def _fit_requester_recommender(data: Dataset) -> tuple[serving.Recommender, DataFrame]:
    """Fit a recommender on the requesting users only and return it with their ratings."""
    ratings, movies = run_concurrently(
        data.spark, lambda: _stage_requester_ratings(data), lambda: data.genre_sets
    )
    # The cold-start prior averages all users' profiles, not only the requesters'.
    all_profiles = model.user_profile(data.rating_matrix, model.movie_profile(movies))
    content_model = replace(model.fit(ratings, movies), user_profile=all_profiles)
    return serving.Recommender(content_model, ratings), ratings


def _build_feed(data: Dataset) -> DataFrame:
    return stage(build_feed(data.trending_people, FeedCatalogue.of(data.catalogue())))


def _build_responses(data: Dataset) -> DataFrame:
    """Return the same rows as ``serve_requests`` without writing the warehouse and full model."""
    (recommender, _), feed = run_concurrently(
        data.spark, lambda: _fit_requester_recommender(data), lambda: _build_feed(data)
    )
    return recommender.answer_all(data["requests"], feed)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request a serving strategy: known user, selected genres or trending feed."""
    data = Dataset(spark, data_dir)
    routed = serving.route(data["requests"], user_dim(data["ratings"]))
    return routed.select("request_id", "user_id", "strategy")


def recommend_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated movies for each request from a returning user."""
    data = Dataset(spark, data_dir)
    recommender, _ = _fit_requester_recommender(data)
    responses = recommender.with_titles(recommender.answer_known(data["requests"]))
    return responses.select(
        "request_id", "rank", "user_id", "movie_id", "title", "score"
    )


def recommend_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten movies by selected genres for each new user who declines the feed."""
    data = Dataset(spark, data_dir)
    recommender = serving.Recommender(data.content_model, data["ratings"])
    routed = serving.route(data["requests"], user_dim(data["ratings"]))
    responses = recommender.answer_by_genres(
        serving.filter_by_strategy(routed, "genres")
    )
    responses_with_titles = recommender.with_titles(responses)
    return responses_with_titles.select(
        "request_id", "rank", "movie_id", "title", "score"
    )


def serve_requests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the warehouse, model and feed, then serve each request with its assigned strategy."""
    data, root = Dataset(spark, data_dir), resolve_output_root(spark, root)
    data.store(root, "rating", "actors", "movies", "tags")
    run_concurrently(
        spark,
        lambda: build_model(spark, root),
        lambda: publish_feed(data.trending_people, root),
    )
    return serving.serve(data["requests"], root)


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a display card with title, link and poster URL for each served recommendation."""
    data = Dataset(spark, data_dir)
    responses = stage(_build_responses(data))
    return build_display_cards(
        responses, data.catalogue(through="title"), data["movie_pages"]
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure catalogue coverage and recommendation concentration for each strategy."""
    data = Dataset(spark, data_dir)
    return evaluation.exposure(_build_responses(data), data.genre_sets)


def recommend_all_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the top ten unrated movies for every user."""
    data = Dataset(spark, data_dir)
    rated_pairs, movies = run_concurrently(
        spark,
        lambda: stage(model.get_rated_pairs(data["ratings"])),
        lambda: data.genre_sets,
    )
    recommendations = personal.recommend(
        model.fit_from_pairs(rated_pairs, movies), rated_pairs
    )
    return write_table(
        recommendations, resolve_output_root(spark, root), "recommendations"
    )


def recommendation_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh stored recommendations for users in rating deliveries and return the changed ranks."""
    data = Dataset(spark, data_dir)
    movies = data.genre_sets
    genres = model.movie_profile(data.genre_sets)
    journal = incremental.open_lists_journal(
        data["ratings"], movies, resolve_output_root(spark, root)
    )
    affected_users = incremental.apply_deliveries(journal, data["source_lines"], genres)
    incremental.refresh_lists(journal, affected_users, movies)
    changes = incremental.get_pending_changes(
        journal, incremental.LISTS, affected_users, "rank", "movie_id"
    )
    journal.commit()
    return changes.filter("old_movie_id IS DISTINCT FROM new_movie_id")


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain returning users' recommendations with each genre's contribution and source movie."""
    data = Dataset(spark, data_dir)
    recommender, ratings = _fit_requester_recommender(data)
    responses = recommender.answer_known(data["requests"])
    return personal.explain_recommendations(
        recommender.content, responses, ratings
    ).select(
        "request_id", "rank", "tag", "movie_id", "contribution", "because_movie_id"
    )


def personalised_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the movies of trending people by each user's genre preferences."""
    data = Dataset(spark, data_dir)
    content_model, candidates = run_concurrently(
        spark,
        lambda: data.content_model,
        lambda: stage(movies_with_trending_people(spark, data_dir).select("movie_id")),
    )
    return personal.recommend_from_candidates(
        content_model, candidates, data["ratings"]
    )


def feed_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 100 highest-scoring users for each movie in the trending feed."""
    data = Dataset(spark, data_dir)
    content_model, feed = run_concurrently(
        spark, lambda: data.content_model, lambda: _build_feed(data)
    )
    return personal.select_feed_audience(
        content_model, feed, FEED_LENGTH, data["ratings"]
    )


def recommend_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten movies by actor preference for returning users who made a request."""
    data = Dataset(spark, data_dir)
    ratings = _stage_requester_ratings(data)
    return by_cast.recommend_by_cast(data.catalogue(through="cast_names"), ratings)


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare content model and popularity baseline hit rates, holding out each user's latest movie."""
    data = Dataset(spark, data_dir)
    return evaluation.content_against_most_rated(data["ratings"], data.genre_sets)
