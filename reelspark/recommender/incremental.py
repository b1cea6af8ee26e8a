"""Incremental updates of stored user profiles and recommendation lists as ratings arrive.

A profile is a mean of means, so it cannot be updated from its previous value. The rating sum and
count per user and movie are additive, so those are appended and the profiles of the affected
users are recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from reelspark.functions.numbers import is_finite
from reelspark.operators.joins import by_size, lookup_join, skew_join
from reelspark.recommender import model, personal
from reelspark.sources.journal import Journal, Table, open_journal
from reelspark.sources.scratch import stage
from reelspark.warehouse.deliveries import filter_valid_ratings, read_ratings
from reelspark.warehouse.dimensions import user_dim

RATING_SUMS = Table(
    "rating_sums",
    "user_id bigint, movie_id bigint, total double, n bigint",
    hashed_by="user_id",
)
PROFILES = Table(
    "profiles",
    "user_id bigint, tag string, weight double, n_movies bigint",
    key=("user_id",),
    hashed_by="user_id",
)
LISTS = Table(
    "lists",
    "user_id bigint, rank int, movie_id bigint, score double",
    key=("user_id",),
    hashed_by="user_id",
)
APPLIED_DELIVERIES = Table("applied_deliveries", "delivery string")


def open_profiles_journal(
    ratings: DataFrame, movie_profile: DataFrame, root: str
) -> Journal:
    """Open the incremental ``PROFILES`` journal, seeding it from ``ratings`` if it is new."""

    def seed(journal: Journal) -> None:
        add_ratings(journal, ratings, movie_profile)

    return open_journal(
        ratings.sparkSession, f"{root}/refreshed_profiles", PROFILES, seed
    )


def open_lists_journal(ratings: DataFrame, movies: DataFrame, root: str) -> Journal:
    """Open the incremental ``LISTS`` journal, seeding it from ``ratings`` if it is new."""

    def seed(journal: Journal) -> None:
        refresh_lists(
            journal, add_ratings(journal, ratings, model.movie_profile(movies)), movies
        )

    return open_journal(ratings.sparkSession, f"{root}/refreshed_lists", LISTS, seed)


def _read_for_users(journal: Journal, table: Table, users: DataFrame) -> DataFrame:
    return lookup_join(journal.read_around(table, users), users, "user_id", "left_semi")


def add_ratings(
    journal: Journal, ratings: DataFrame, movie_profile: DataFrame
) -> DataFrame:
    """Ingest new ratings, recompute the affected users' profiles and return those users."""
    finite_rating = when(is_finite("rating"), col("rating"))
    by_pair = by_size(ratings, *model.PAIR_KEY).groupBy(model.PAIR_KEY)
    sums = by_pair.agg(
        F.sum(finite_rating).alias("total"), count(finite_rating).alias("n")
    )
    is_initial_load = not journal.has(RATING_SUMS)
    sums = journal.write(RATING_SUMS, sums)
    # Stage the users so that a small batch is detected before the stored sums are shuffled for it.
    affected_users = stage(user_dim(sums))
    if not is_initial_load:
        by_pair = by_size(
            _read_for_users(journal, RATING_SUMS, affected_users), *model.PAIR_KEY
        ).groupBy(model.PAIR_KEY)
        sums = by_pair.agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    mean_ratings = sums.withColumn("rating", try_divide("total", "n"))
    journal.write(
        PROFILES, model.user_profile(mean_ratings, movie_profile), keys=affected_users
    )
    return affected_users


def apply_deliveries(
    journal: Journal, lines: DataFrame, movie_profile: DataFrame
) -> DataFrame:
    """Call ``add_ratings`` on the valid lines of deliveries that have not been applied yet."""
    unapplied_lines = skew_join(
        lines, journal.read(APPLIED_DELIVERIES), "delivery", "left_anti"
    )
    new_ratings = stage(read_ratings(unapplied_lines))
    journal.write(APPLIED_DELIVERIES, new_ratings.select("delivery").distinct())
    return add_ratings(journal, filter_valid_ratings(new_ratings), movie_profile)


def refresh_lists(journal: Journal, users: DataFrame, movies: DataFrame) -> None:
    """Recompute the stored recommendations of ``users``. Their ratings affect no other lists."""
    user_profiles = _read_for_users(journal, PROFILES, users)
    terms = model.user_terms(users, user_profiles, model.compute_genre_idf(movies))
    content_model = model.ContentModel(movies, terms, user_profiles)
    recommendations = personal.recommend(
        content_model, _read_for_users(journal, RATING_SUMS, users)
    )
    journal.write(LISTS, recommendations, keys=users)


def get_pending_changes(
    journal: Journal, table: Table, users: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Compare committed and uncommitted values per user and ``key_col``.

    The values are returned as ``old_<value_col>`` and ``new_<value_col>`` respectively.
    """
    snapshots = {"old": journal.committed(), "new": journal}
    old, new = (
        _read_for_users(snapshot, table, users).select(
            "user_id", key_col, col(value_col).alias(f"{prefix}_{value_col}")
        )
        for prefix, snapshot in snapshots.items()
    )
    combined = by_size(old.unionByName(new, allowMissingColumns=True), "user_id")
    aggregations = (
        F.max(f"{prefix}_{value_col}").alias(f"{prefix}_{value_col}")
        for prefix in snapshots
    )
    return combined.groupBy("user_id", key_col).agg(*aggregations)
