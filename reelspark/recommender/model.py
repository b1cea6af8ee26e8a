"""Content-based recommendation model.

Each genre has ``idf = ln(movies / movies with the genre)``. A user's weight for a genre is their
mean rating of its movies. A movie's score is the sum of ``idf * weight`` over its genres.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
)

from reelspark.functions.numbers import is_finite
from reelspark.operators.joins import (
    by_size,
    collect_small_groups,
    try_build_literal_map,
    lookup_join,
    sized_join,
    skew_join,
)
from reelspark.operators.match_index import summarize_scores
from reelspark.warehouse.dimensions import user_dim

PAIR_KEY = ["user_id", "movie_id"]

# The genres that the request form offers.
GENRES = (
    "animation",
    "western",
    "fantasy",
    "thriller",
    "drama",
    "history",
    "crime",
    "comedy",
    "tv movie",
    "documentary",
    "mystery",
    "adventure",
    "family",
    "romance",
    "action",
    "horror",
    "war",
    "music",
    "science fiction",
    "foreign",
)


@dataclass(frozen=True)
class ContentModel:
    """The user-movie score matrix, stored as two factors and never fully materialised.

    ``movies`` has ``movie_id``, ``title`` and the sorted genres as ``tags``. ``users`` has every
    ``user_id`` with ``terms``, a map from genre to ``idf * weight`` that is null without a profile.
    """

    movies: DataFrame
    users: DataFrame
    user_profile: DataFrame


def fit(ratings: DataFrame, movies: DataFrame) -> ContentModel:
    """Fit the model for the users in ``ratings``. ``movies`` is the output of ``genre_sets``."""
    return _fit(ratings, rating_matrix(ratings), movies)


def fit_from_pairs(rated_pairs: DataFrame, movies: DataFrame) -> ContentModel:
    """Fit the model from the output of ``get_rated_pairs``, for jobs that already compute it."""
    return _fit(rated_pairs, rated_pairs, movies)


def _fit(users: DataFrame, mean_ratings: DataFrame, movies: DataFrame) -> ContentModel:
    user_profiles = user_profile(mean_ratings, movie_profile(movies))
    return ContentModel(
        movies,
        user_terms(users, user_profiles, compute_genre_idf(movies)),
        user_profiles,
    )


def genre_sets(titles: DataFrame, movie_tags: DataFrame) -> DataFrame:
    """Return each movie with its title and a sorted, possibly empty, genre array as ``tags``."""
    tag_arrays = collect_small_groups(
        movie_tags, ["movie_id"], sort_array(collect_list("tag")).alias("tags")
    )
    movies = titles.select("movie_id", "title").join(tag_arrays, "movie_id", "left")
    return movies.withColumn("tags", coalesce("tags", array()))


def movie_profile(movies: DataFrame) -> DataFrame:
    """Explode the output of ``genre_sets`` into one row per movie and genre."""
    return movies.select("movie_id", explode("tags").alias("tag"))


def movies_to_items(movies: DataFrame) -> DataFrame:
    return movies.select(
        col("movie_id").alias("item_id"), col("tags").alias("features")
    )


def users_to_queries(users: DataFrame) -> DataFrame:
    return users.select(col("user_id").alias("query_id"), col("terms").alias("weights"))


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """Compute the mean and count of finite ratings per user and movie."""
    by_pair = by_size(ratings.filter(is_finite("rating")), *PAIR_KEY).groupBy(PAIR_KEY)
    return by_pair.agg(avg("rating").alias("rating"), count("*").alias("n_ratings"))


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Like ``rating_matrix``, but keep pairs that have no finite rating, with a null mean."""
    finite_rating = when(is_finite("rating"), col("rating"))
    return (
        by_size(ratings, *PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(avg(finite_rating).alias("rating"))
    )


def user_profile(mean_ratings: DataFrame, movie_tags: DataFrame) -> DataFrame:
    """Compute each user's mean rating per ``tag``. Pairs with a mean of 0 count as unrated."""
    tagged = sized_join(mean_ratings.filter(col("rating") != 0), movie_tags, "movie_id")
    by_genre = by_size(tagged, "user_id").groupBy("user_id", "tag")
    return by_genre.agg(avg("rating").alias("weight"), count("*").alias("n_movies"))


def compute_genre_idf(movies: DataFrame) -> DataFrame:
    """Compute each tag's unsmoothed IDF over all movies, including those without tags."""
    total_movies = movies.agg(count("*")).scalar()
    counts = movie_profile(movies).groupBy("tag").agg(count("*").alias("n_movies"))
    return counts.withColumn("idf", log(total_movies / col("n_movies")))


def _add_idf(tagged: DataFrame, idf: DataFrame) -> DataFrame:
    idf_by_tag = try_build_literal_map(idf.select("tag", "idf"))
    if idf_by_tag is None:
        return skew_join(tagged, idf.select("tag", "idf"), "tag")
    return tagged.withColumn("idf", idf_by_tag[col("tag")])


def movie_tfidf(movies: DataFrame, idf: DataFrame | None = None) -> DataFrame:
    """Weight each movie's genres by ``compute_genre_idf``, without length normalisation."""
    weighted = _add_idf(
        movie_profile(movies), compute_genre_idf(movies) if idf is None else idf
    )
    return weighted.select("movie_id", "tag", col("idf").alias("tfidf"))


def compute_genre_prior(user_profiles: DataFrame) -> DataFrame:
    """Compute the mean weight per genre, counting each user once regardless of rating count."""
    return user_profiles.groupBy("tag").agg(
        count("*").alias("n_users"), avg("weight").alias("prior")
    )


def collect_tag_map(value: Column | str) -> Column:
    """Aggregate rows with distinct tags into a map; the tag vocabulary bounds its size."""
    return map_from_entries(collect_list(struct("tag", value)))


def user_terms(
    ratings: DataFrame, user_profiles: DataFrame, idf: DataFrame
) -> DataFrame:
    """Build the user factor of ``ContentModel``: a map from tag to ``idf * weight`` per user."""
    weighted = _add_idf(user_profiles, idf).withColumn(
        "term", col("idf") * col("weight")
    )
    terms = (
        by_size(weighted, "user_id")
        .groupBy("user_id")
        .agg(collect_tag_map("term").alias("terms"))
    )
    return user_dim(ratings).join(terms, "user_id", "left")


def score(terms: str = "terms", tags: str = "tags") -> Column:
    """Score a user-movie pair by summing the user's terms over the tags; either may be null."""

    def add_term(acc: Column, tag: Column) -> Column:
        return acc + coalesce(try_element_at(terms, tag), lit(0.0))

    return coalesce(aggregate(tags, lit(0.0), add_term), lit(0.0))


def score_pairs(model: ContentModel, pairs: DataFrame) -> DataFrame:
    """Add a ``score`` column to user-movie pairs, dropping movies not in the catalogue."""
    with_tags = lookup_join(pairs, model.movies.select("movie_id", "tags"), "movie_id")
    with_terms = lookup_join(with_tags, model.users, "user_id")
    return with_terms.select(*pairs.columns, score().alias("score"))


def summarize_user_scores(model: ContentModel) -> DataFrame:
    """Compute each user's ``n_overlap``, ``mean_score`` and ``max_score`` over all movies."""
    summary = summarize_scores(
        users_to_queries(model.users), movies_to_items(model.movies)
    )
    return summary.withColumnRenamed("query_id", "user_id")


def pivot_user_profiles(users: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Pivot profiles to one column per selectable genre, null where a user has no weight."""
    genre_columns = [
        F.max(when(col("tag") == genre, col("weight"))).alias(
            f"w_{genre.replace(' ', '_')}"
        )
        for genre in GENRES
    ]
    pivoted = by_size(user_profiles, "user_id").groupBy("user_id").agg(*genre_columns)
    return users.join(pivoted, "user_id", "left")
