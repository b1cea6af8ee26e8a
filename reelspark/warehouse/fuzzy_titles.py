"""Fuzzy title matching for movies that the exact title join leaves without metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelspark.functions.text import plain_title
from reelspark.operators.edit_join import match_closest_texts
from reelspark.operators.joins import skew_join
from reelspark.operators.ranking import first_per_group


def find_fuzzy_matches(titles: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find the closest ``meta_id`` for each unmatched movie, within a title edit distance of 2.

    Titles are normalized with ``plain_title``, so case, punctuation and moved articles are ignored.
    """

    def add_normalized_title(df: DataFrame, output_column: str) -> DataFrame:
        return df.withColumn(output_column, plain_title("title")).filter(
            col(output_column) != ""
        )

    unmatched = skew_join(
        titles, metadata.select("title").distinct(), "title", "left_anti"
    )
    movies = add_normalized_title(unmatched, "probe")
    target_ids = (
        add_normalized_title(metadata, "target")
        .groupBy("target")
        .agg(F.min("meta_id").alias("meta_id"))
    )
    candidates = skew_join(
        match_closest_texts(movies.select("probe"), target_ids.select("target")),
        target_ids,
        "target",
    )
    best_matches = first_per_group(candidates, ["probe"], ["distance", "meta_id"])
    return skew_join(movies, best_matches, "probe").select(
        "movie_id", "meta_id", "distance"
    )
