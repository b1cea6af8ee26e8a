"""Jobs that compute and publish the components of the content model."""

from pyspark.sql import DataFrame, SparkSession

from reelspark.plans.dataset import Dataset
from reelspark.recommender import incremental, model
from reelspark.recommender.store import build_model, build_model_report
from reelspark.sources.scratch import resolve_output_root, stage
from reelspark.warehouse.catalogue import explode_movie_genres
from reelspark.warehouse.dimensions import user_dim


def model_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the four model tables from the stored warehouse and return metrics for each."""
    root = resolve_output_root(spark, root)
    Dataset(spark, data_dir).store(root, "rating", "movies", "tags")
    build_model(spark, root)
    return build_model_report(spark, root)


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's set of known genres."""
    return Dataset(spark, data_dir).movie_profile


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse user-movie rating matrix, with repeated ratings averaged."""
    return Dataset(spark, data_dir).rating_matrix


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating per genre."""
    return Dataset(spark, data_dir).user_profile


def user_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot user profiles to one row per user and one column per selectable genre."""
    data = Dataset(spark, data_dir)
    return model.pivot_user_profiles(user_dim(data["ratings"]), data.user_profile)


def genre_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's inverse document frequency (IDF) over the catalogue."""
    return model.compute_genre_idf(Dataset(spark, data_dir).genre_sets)


def movie_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's TF-IDF genre vector."""
    return model.movie_tfidf(Dataset(spark, data_dir).genre_sets)


def capped_catalogue_tfidf(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Compute TF-IDF genre vectors with the optional catalogue size limit applied."""
    data = Dataset(spark, data_dir)
    capped_movies = stage(data.catalogue(through="genres", limit=limit))
    return model.movie_tfidf(
        stage(
            model.genre_sets(
                capped_movies, explode_movie_genres(capped_movies, data["tag_names"])
            )
        )
    )


def genre_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean user weight per genre, used as the cold-start profile for new users."""
    return model.compute_genre_prior(Dataset(spark, data_dir).user_profile)


def rated_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content score and actual rating of every rated user-movie pair."""
    data = Dataset(spark, data_dir)
    rated_pairs = data.rating_matrix.select("user_id", "movie_id", "rating")
    return model.score_pairs(data.content_model, rated_pairs)


def user_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's overlap, mean score and maximum score over the whole catalogue."""
    return model.summarize_user_scores(Dataset(spark, data_dir).content_model)


def user_profile_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply rating deliveries to stored profiles and return affected users' old and new weights."""
    data = Dataset(spark, data_dir)
    genres = data.genre_lookup
    journal = incremental.open_profiles_journal(
        data["ratings"], genres, resolve_output_root(spark, root)
    )
    affected_users = incremental.apply_deliveries(journal, data["source_lines"], genres)
    changes = incremental.get_pending_changes(
        journal, incremental.PROFILES, affected_users, "tag", "weight"
    )
    journal.commit()
    return changes
