"""Analytics jobs for audiences, movie and user similarity, and the credits graph."""

from pyspark.sql import DataFrame, SparkSession

from reelspark.analytics import audiences, followups, network, similarity
from reelspark.plans.dataset import Dataset
from reelspark.sources.scratch import resolve_output_root, stage
from reelspark.trending.feed import FeedCatalogue, build_hourly_feeds
from reelspark.warehouse.catalogue import compute_tag_relevance


def genre_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rating count, rater count and mean rating per genre by month, year and all time."""
    data = Dataset(spark, data_dir)
    return audiences.genre_time_rollup(data["ratings"], data.genre_lookup)


def approx_genre_audience(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct raters per genre and period from compact, persisted monthly sketches."""
    data = Dataset(spark, data_dir)
    root = resolve_output_root(spark, root)
    sketches = audiences.store_audience_sketches(
        data["ratings"], data.genre_lookup, root
    )
    return audiences.estimate_audiences(sketches)


def approx_taste_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the user profile weights for each genre."""
    return audiences.taste_quantiles(Dataset(spark, data_dir).user_profile)


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rater count, mean and median rating, and the metadata site's vote."""
    data = Dataset(spark, data_dir)
    return audiences.movie_rating_summary(data.catalogue(), data.rating_matrix)


def top_actors_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten actors per genre, ranked by distinct raters of their movies."""
    data = Dataset(spark, data_dir)
    cast = data.credits.filter("in_cast").selectExpr("movie_id", "person AS actor")
    return audiences.top_actors_per_genre(data.rating_matrix, data.movie_profile, cast)


def feed_rating_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a movie's raters in the day before and after each hour it appears in the feed."""
    data = Dataset(spark, data_dir)
    feeds = stage(build_hourly_feeds(data["posts"], FeedCatalogue.of(data.catalogue())))
    return followups.feed_rating_lift(feeds, data["ratings"])


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies by weighted genres."""
    return similarity.similar_by_genres(Dataset(spark, data_dir).genre_sets)


def co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most strongly associated movies by rating co-occurrence."""
    data = Dataset(spark, data_dir)
    return similarity.co_rated(data["ratings"], data["movies"])


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten approximate nearest neighbours by genre preference."""
    return similarity.similar_users(Dataset(spark, data_dir).user_profile)


def approx_similar_movies_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten approximate neighbours by tag relevance, a finer signal than genres."""
    return similarity.similar_by_tags(
        compute_tag_relevance(Dataset(spark, data_dir)["tag_scores"])
    )


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all credited people into connected components linked by shared movies."""
    return network.find_collaboration_groups(Dataset(spark, data_dir).credits)


def people_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each actor and director in the credits graph."""
    return network.compute_people_pagerank(Dataset(spark, data_dir).credits)


def trending_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's distance from the trending people, in shared-credit hops."""
    data = Dataset(spark, data_dir)
    return network.distance_to_people(data.titles, data.credits, data.trending_people)
