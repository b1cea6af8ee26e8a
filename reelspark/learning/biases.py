"""A bias model that predicts a rating as global mean + movie bias + user bias."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, sqrt

from reelspark.learning.folds import is_validation_pair
from reelspark.operators.graph import propagate_bipartite
from reelspark.operators.joins import skew_join
from reelspark.session import run_concurrently
from reelspark.sources.scratch import stage
from reelspark.sources.tables import create_literal_table, read_table, write_table

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0

DAMPING_GRID = (1, 3, 10)


def _center_ratings(rating_matrix: DataFrame) -> tuple[DataFrame, float]:
    """Return user-movie pairs with the mean-centered rating as ``residual``, and the mean."""
    pairs = stage(rating_matrix.select("user_id", "movie_id", "rating"))
    scale_midpoint = lit((LOWEST_RATING + HIGHEST_RATING) / 2)
    mean = pairs.agg(coalesce(avg("rating"), scale_midpoint)).first()[0]
    return pairs.withColumn("residual", col("rating") - mean).drop("rating"), mean


def _damped_bias(damping: float) -> Column:
    """Average the residuals net of the other side's bias, shrinking small samples toward 0."""
    return F.sum(col("residual") - col("value")) / (damping + count("*"))


def _fit_movie_biases(pairs: DataFrame, sweeps: int, damping: float) -> DataFrame:
    initial_biases = pairs.select("user_id").distinct().withColumn("value", lit(0.0))
    return propagate_bipartite(
        pairs,
        initial_biases,
        ("user_id", "movie_id"),
        _damped_bias(damping),
        2 * sweeps - 1,
    )


def compute_debiased_ratings(
    rating_matrix: DataFrame, sweeps: int = 10, damping: float = 10
) -> DataFrame:
    """Estimate each movie's rating adjusted for user bias, using alternating least squares."""
    pairs, mean = _center_ratings(rating_matrix)
    return _fit_movie_biases(pairs, sweeps, damping).select(
        "movie_id",
        col("degree").alias("n_users"),
        (col("value") + mean).alias("adjusted_rating"),
    )


def _validation_error(pairs: DataFrame, sweeps: int, damping: float) -> float:
    """Fit biases on the training split and return the mean squared validation error."""
    training = pairs.filter(~is_validation_pair())
    validation = pairs.filter(is_validation_pair())
    movie_biases = stage(_fit_movie_biases(training, sweeps, damping))
    user_biases = propagate_bipartite(
        training, movie_biases, ("movie_id", "user_id"), _damped_bias(damping), steps=1
    )
    for biases, join_key in ((movie_biases, "movie_id"), (user_biases, "user_id")):
        residual = (col("residual") - coalesce("value", lit(0.0))).alias("residual")
        validation = skew_join(validation, biases, join_key, "left").select(
            "user_id", "movie_id", residual
        )
    return round(validation.agg(avg(col("residual") ** 2)).first()[0] or 0, 9)


def train_predictor(
    rating_matrix: DataFrame, root: str, sweeps: int = 2, damping: float | None = None
) -> None:
    """Fit the biases and store them under ``root``.

    If ``damping`` is omitted, it is tuned over ``DAMPING_GRID`` on a validation split of
    ``rating_matrix``.
    """
    pairs, mean = _center_ratings(rating_matrix)
    if damping is None:
        trials = (
            partial(_validation_error, pairs, sweeps, value) for value in DAMPING_GRID
        )
        _, damping = min(
            zip(run_concurrently(rating_matrix.sparkSession, *trials), DAMPING_GRID)
        )
    write_table(
        create_literal_table(rating_matrix.sparkSession, [(mean,)], "mean double"),
        root,
        "mean_rating",
    )
    movie_biases = write_table(
        _fit_movie_biases(pairs, sweeps, damping), root, "movie_biases"
    )
    user_biases = propagate_bipartite(
        pairs, movie_biases, ("movie_id", "user_id"), _damped_bias(damping), steps=1
    )
    write_table(user_biases, root, "user_biases")


def predict(pairs: DataFrame, root: str) -> DataFrame:
    """Add the stored model's ``predicted`` rating, and the training mean as ``baseline``."""
    spark = pairs.sparkSession
    mean = read_table(spark, root, "mean_rating", "mean double").first().mean
    scored = pairs.withColumns({"baseline": lit(mean), "predicted": lit(mean)})
    for table, join_key in (("movie_biases", "movie_id"), ("user_biases", "user_id")):
        biases = read_table(spark, root, table, f"{join_key} bigint, value double")
        adjusted = col("predicted") + coalesce("value", lit(0.0))
        scored = (
            skew_join(scored, biases, join_key, "left")
            .withColumn("predicted", adjusted)
            .drop("value")
        )
    clipped = least(greatest("predicted", lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    return scored.select(*pairs.columns, clipped.alias("predicted"), "baseline")


def compute_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the root mean squared error of the model and the baseline against ``rating``."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("rating")) ** 2))

    return predictions.agg(
        count("*").alias("n_pairs"),
        rmse("predicted").alias("model_rmse"),
        rmse("baseline").alias("baseline_rmse"),
    )
