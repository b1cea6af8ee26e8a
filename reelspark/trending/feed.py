"""The default feed: top-rated movies of trending people, padded with popular movies."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    nanvl,
    sequence,
    when,
)

from reelspark.functions.times import add_hours, hour_start, instant
from reelspark.operators.joins import skew_join
from reelspark.operators.ranking import top_overall, top_per_group
from reelspark.sources.tables import create_literal_table, read_table, write_table
from reelspark.trending import posts as post_jobs
from reelspark.warehouse.catalogue import explode_credits
from reelspark.warehouse.dimensions import decode_credits
from reelspark.warehouse.store import read_warehouse

FEED_LENGTH = 10

# Number of most-voted movies that fallback entries are chosen from.
POPULAR_POOL_SIZE = 1500

FEED_SCHEMA = (
    "rank int, movie_id bigint, title string, average_vote double, source string"
)

_MOVIE_COLUMNS = ["movie_id", "title", "average_vote"]


@dataclass(frozen=True)
class FeedCatalogue:
    """Feed candidates: ``movies``, and ``credits`` with a row per movie and credited ``person``."""

    movies: DataFrame
    credits: DataFrame

    @classmethod
    def of(cls, catalogue: DataFrame) -> "FeedCatalogue":
        return cls(catalogue, explode_credits(catalogue, _MOVIE_COLUMNS))

    @classmethod
    def stored(cls, spark: SparkSession, root: str) -> "FeedCatalogue":
        """Load the catalogue from the current warehouse tables."""
        movies, actors = (
            read_warehouse(spark, root, name) for name in ("movies", "actors")
        )
        return cls(movies, decode_credits(movies, actors))


def _average_vote_order() -> list[Column]:
    return [nanvl("average_vote", lit(None)).desc_nulls_last(), col("movie_id")]


def rank_popular_movies(movies: DataFrame, pool: int = POPULAR_POOL_SIZE) -> DataFrame:
    """Rank the ``pool`` most-voted movies by average vote."""
    votes = movies.select("movie_id", "title", "num_votes", "average_vote")
    most_voted = votes.orderBy(desc_nulls_last("num_votes"), "movie_id").limit(pool)
    return top_overall(most_voted, _average_vote_order(), pool).select(
        "rank", *votes.columns
    )


def find_movies_with_people(catalogue: DataFrame, people: DataFrame) -> DataFrame:
    """Return the movies that credit any of ``people``, with the number of matches per movie."""
    matches = skew_join(
        explode_credits(catalogue, _MOVIE_COLUMNS), people, "person", "left_semi"
    )
    return matches.groupBy(_MOVIE_COLUMNS).agg(count("*").cast("int").alias("n_people"))


def cross_join_top_k(df: DataFrame, ranking: DataFrame, k: int) -> DataFrame:
    """Cross join ``df`` with the top ``k`` rows of ``ranking``, broadcasting only those rows."""
    exploded = df.withColumn("rank", explode(sequence(lit(1), lit(k))))
    return exploded.join(broadcast(ranking.filter(col("rank") <= k)), "rank")


def build_feeds(
    feed_keys: DataFrame,
    people: DataFrame,
    catalogue: FeedCatalogue,
    k: int = FEED_LENGTH,
    pool: int = POPULAR_POOL_SIZE,
) -> DataFrame:
    """Build one feed per row of ``feed_keys``, e.g. one per hour.

    ``people`` has the columns of ``feed_keys`` plus a trending ``person``. A feed can use at most
    ``k`` movies per person and ``k`` popular movies, so both are limited before the joins.
    """
    key_cols = feed_keys.columns
    credits = skew_join(
        catalogue.credits, people.select("person"), "person", "left_semi"
    )
    credits = credits.select("person", *_MOVIE_COLUMNS).distinct()
    top_per_person = top_per_group(credits, ["person"], _average_vote_order(), k)
    matches = people.join(top_per_person, "person").select(
        *key_cols, *_MOVIE_COLUMNS, lit(True)
    )
    popular = rank_popular_movies(catalogue.movies, pool)
    fallback = cross_join_top_k(feed_keys, popular, k).select(
        *key_cols, *_MOVIE_COLUMNS, lit(False)
    )
    return _rank_feed_entries(
        matches.union(fallback).toDF(*key_cols, *_MOVIE_COLUMNS, "is_match"),
        key_cols,
        k,
    )


def _rank_feed_entries(
    entries: DataFrame, key_cols: Sequence[str], k: int
) -> DataFrame:
    deduplicated = entries.groupBy(*key_cols, *_MOVIE_COLUMNS).agg(
        bool_or("is_match").alias("is_match")
    )
    feeds = top_per_group(
        deduplicated, key_cols, [desc("is_match"), *_average_vote_order()], k
    )
    source = when(col("is_match"), "trending").otherwise("popular")
    return feeds.select(*key_cols, "rank", *_MOVIE_COLUMNS, source.alias("source"))


def build_feed(
    people: DataFrame,
    catalogue: FeedCatalogue,
    k: int = FEED_LENGTH,
    pool: int = POPULAR_POOL_SIZE,
) -> DataFrame:
    """Build a single feed for a set of trending people."""
    dummy_key = create_literal_table(people.sparkSession, [(0,)], "slot int")
    return build_feeds(
        dummy_key, people.withColumn("slot", lit(0)), catalogue, k, pool
    ).drop("slot")


def publish_feed(people: DataFrame, root: str, k: int = FEED_LENGTH) -> DataFrame:
    """Overwrite the ``feed`` table under ``root`` with the feed for ``people`` and read it back."""
    feed = build_feed(people, FeedCatalogue.stored(people.sparkSession, root), k)
    return write_table(feed, root, "feed")


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed", FEED_SCHEMA)


def get_hour_range(posts: DataFrame) -> list[datetime]:
    """Return the start of the first and last hour with a post, or an empty list without posts."""
    bounds = posts.agg(
        F.min("posted_at").alias("first"), F.max("posted_at").alias("last")
    )
    return [
        hour
        for hour in bounds.select(hour_start("first"), hour_start("last")).first()
        if hour
    ]


def generate_hours(spark: SparkSession, hour_range: Sequence[datetime]) -> DataFrame:
    """Generate every ``hour_start`` from the minimum to the maximum of ``hour_range``, inclusive."""
    if not hour_range:
        return create_literal_table(spark, [], "hour_start timestamp_ntz")
    n_hours = int((max(hour_range) - min(hour_range)).total_seconds()) // 3600 + 1
    hours = spark.range(n_hours, numPartitions=1)
    return hours.select(
        add_hours(instant(min(hour_range)), col("id")).alias("hour_start")
    )


def build_hourly_feeds(
    posts: DataFrame, catalogue: FeedCatalogue, k: int = FEED_LENGTH
) -> DataFrame:
    """Build a feed for every hour in the posts' time range, using only that hour's posts."""
    counts = post_jobs.count_hourly_mentions(
        post_jobs.person_mentions(post_jobs.search_posts(posts))
    )
    hours = generate_hours(posts.sparkSession, get_hour_range(posts))
    return build_feeds(
        hours, post_jobs.rank_top_people(counts, ["hour_start"]), catalogue, k
    )
