"""Batch jobs that search posts, extract person names and publish the trending feed."""

from pyspark.sql import DataFrame, SparkSession

from reelspark.plans.dataset import Dataset
from reelspark.session import run_concurrently
from reelspark.sources.scratch import resolve_output_root, stage
from reelspark.trending import entities, feed, posts, resolution
from reelspark.trending.token_model import TokenModel


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated movie-related posts, with each text normalised to a single line."""
    return Dataset(spark, data_dir).found_posts


def hourly_post_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the ten latest on-topic posts of each hour into a digest."""
    return posts.build_hourly_digest(Dataset(spark, data_dir).found_posts)


def person_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate names from on-topic posts by capitalisation, one row per mention."""
    return Dataset(spark, data_dir).mentions


def named_entities(
    spark: SparkSession, data_dir: str, model: entities.EntityModel | None = None
) -> DataFrame:
    """Extract person entities from on-topic posts using named entity recognition.

    ``model`` is a pretrained model: a stored ``Tagger`` or the result of ``wrap_python_model``.
    It defaults to the model in the ``entity_model`` table.
    """
    data = Dataset(spark, data_dir)
    model = model or TokenModel(data["entity_model"])
    return entities.extract_person_entities(data.found_posts, model)


def trending_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the twenty most mentioned names, then filter out links, handles and hashtags."""
    return Dataset(spark, data_dir).trending_people


def approx_frequent_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, in bounded memory, which names account for over 0.1% of all mentions."""
    return posts.estimate_frequent_people(Dataset(spark, data_dir).mentions)


def rising_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect names whose hourly mention count spikes relative to the preceding day."""
    return posts.detect_rising_people(Dataset(spark, data_dir).mentions)


def credited_people_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and timing of on-topic posts with each credited person's exact name."""
    data = Dataset(spark, data_dir)
    return posts.find_credited_mentions(data.found_posts, data.credits)


def mention_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve surnames, handles and name variants in posts to credited people."""
    data = Dataset(spark, data_dir)
    return resolution.resolve_mentions(data.found_posts, data.credits)


def movies_with_trending_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose cast or directors include a trending name."""
    data = Dataset(spark, data_dir)
    return feed.find_movies_with_people(data.catalogue(), data.trending_people)


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 1,500 most voted movies by average vote, as the fallback for the feed."""
    return feed.rank_popular_movies(Dataset(spark, data_dir).catalogue())


def _publish_trending_feed(
    data: Dataset, mentions: DataFrame, root: str | None
) -> DataFrame:
    root = resolve_output_root(data.spark, root)
    people, _ = run_concurrently(
        data.spark,
        lambda: stage(posts.trending_people(mentions)),
        lambda: data.store(root, "actors", "movies"),
    )
    return feed.publish_feed(people, root)


def trending_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the top ten movies of the most mentioned people, padded with popular movies."""
    data = Dataset(spark, data_dir)
    return _publish_trending_feed(data, data.mentions, root)


def entity_trending_feed(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    model: entities.EntityModel | None = None,
) -> DataFrame:
    """Publish the feed from ``named_entities``, so locations and titles do not rank as people."""
    return _publish_trending_feed(
        Dataset(spark, data_dir), named_entities(spark, data_dir, model), root
    )
