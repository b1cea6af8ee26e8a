"""Genre imputation from tag relevance, for movies that would otherwise always score zero."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    size,
)

from reelspark.functions.numbers import score_desc
from reelspark.learning.folds import is_held_out
from reelspark.operators.joins import skew_join
from reelspark.operators.ranking import first_per_group
from reelspark.sources.scratch import stage

# Smoothing constant: a tag gets half weight when its total training relevance equals this value.
DAMPING = 5.0


def impute_genres(relevance: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a ``predicted_tag`` for each tagged movie that has no genres or is held out.

    A tag's weight for a genre is how far the genre's frequency with that tag exceeds its prior.
    Each movie is assigned the genre with the highest relevance-weighted sum of tag weights.
    """
    has_genres = size("tags") > 0
    dataset = stage(
        relevance.join(movies.select("movie_id", "tags"), "movie_id")
        .withColumn("relevance", greatest("relevance", lit(0.0)))
        .withColumn("is_training", has_genres & ~is_held_out("movie_id"))
    )
    training = dataset.filter("is_training")
    to_predict = dataset.filter("NOT is_training")

    labelled = training.select("movie_id", "tags").distinct()
    genre_counts = (
        labelled.select(explode("tags").alias("genre")).groupBy("genre").count()
    )
    priors = genre_counts.withColumn(
        "share", col("count") / labelled.agg(count("*")).scalar()
    )
    tag_totals = training.groupBy("tag_id").agg(F.sum("relevance").alias("seen"))
    excess = (col("together") - col("seen") * col("share")) / (col("seen") + DAMPING)
    tag_weights = (
        training.withColumn("genre", explode("tags"))
        .groupBy("tag_id", "genre")
        .agg(F.sum("relevance").alias("together"))
        .join(tag_totals, "tag_id")
        .join(priors, "genre")
        .select("tag_id", "genre", excess.alias("excess"))
        .filter(col("excess") > 0)
    )

    support = F.sum(col("relevance") * col("excess")).alias("support")
    genre_scores = (
        skew_join(to_predict, tag_weights, "tag_id")
        .groupBy("movie_id", "genre")
        .agg(support)
    )
    top_genres = first_per_group(
        genre_scores, ["movie_id"], [score_desc("support"), "genre"]
    )
    most_common_genre = (
        genre_counts.orderBy(desc("count"), "genre").limit(1).select("genre").scalar()
    )
    return (
        to_predict.select("movie_id", has_genres.alias("is_test"))
        .distinct()
        .join(top_genres, "movie_id", "left")
        .select(
            "movie_id",
            "is_test",
            coalesce("genre", most_common_genre).alias("predicted_tag"),
        )
    )
