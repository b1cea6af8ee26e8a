"""Write and read the content model tables, which are stored alongside the warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from reelspark.recommender import model
from reelspark.session import run_concurrently
from reelspark.sources.scratch import stage
from reelspark.sources.tables import table_exists, read_table, write_table
from reelspark.warehouse.dimensions import decode_genres, has_duplicate_tag_ids
from reelspark.warehouse.store import GENRES_BY_NAME, read_warehouse

# "scores" is stored as two factor tables, which need users + movies rows instead of users * movies.
TABLES = {
    "movie_profile": "movie_id bigint, tag string",
    "user_profile": "user_id bigint, tag string, weight double, n_movies bigint",
    "movie_tfidf": "movie_id bigint, tag string, tfidf double",
    "scores/users": "user_id bigint, terms map<string, double>",
    "scores/movies": "movie_id bigint, title string, tags array<string>",
}


def read_model_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, TABLES[name])


def load_model(spark: SparkSession, root: str) -> model.ContentModel:
    table_names = ("scores/movies", "scores/users", "user_profile")
    return model.ContentModel(
        *(read_model_table(spark, root, name) for name in table_names)
    )


def build_model(spark: SparkSession, root: str, users: DataFrame | None = None) -> None:
    """Rebuild and overwrite the model tables from the warehouse's rating, movies and tags tables.

    Pass an up-to-date user dimension as ``users`` to avoid an extra scan of the ratings.
    """
    ratings, catalogue, tags = (
        read_warehouse(spark, root, name) for name in ("rating", "movies", "tags")
    )
    if table_exists(spark, root, GENRES_BY_NAME) and has_duplicate_tag_ids(tags):
        genres = read_table(spark, root, GENRES_BY_NAME, TABLES["movie_profile"])
        movies = model.genre_sets(catalogue, genres)
    else:
        movies = decode_genres(catalogue, tags)
    movies = write_table(movies, root, "scores/movies")
    idf = stage(model.compute_genre_idf(movies))

    def write_user_tables() -> None:
        profiles = model.user_profile(
            model.rating_matrix(ratings), model.movie_profile(movies)
        )
        profiles = write_table(profiles, root, "user_profile")
        terms = model.user_terms(ratings if users is None else users, profiles, idf)
        write_table(terms, root, "scores/users")

    run_concurrently(
        spark,
        write_user_tables,
        lambda: write_table(model.movie_profile(movies), root, "movie_profile"),
        lambda: write_table(model.movie_tfidf(movies, idf), root, "movie_tfidf"),
    )


def build_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Return the cell count and sum of values for each published model table."""
    tables = {name: read_model_table(spark, root, name) for name in TABLES}

    def summarize_table(
        name: str, df: DataFrame, n_cells: Column, value: Column | str
    ) -> DataFrame:
        total = coalesce(F.sum(value), lit(0.0)).alias("total")
        stats = df.agg(count("*").alias("n_rows"), total)
        return stats.select(
            lit(name).alias("table_name"), n_cells.alias("n_cells"), "total"
        )

    # Each genre contributes (sum of user term weights) * (movie count) to the sum of all scores.
    users = tables["scores/users"]
    movies = tables["scores/movies"]
    terms = users.select(explode("terms").alias("tag", "term"))
    genre_totals = terms.groupBy("tag").agg(F.sum("term").alias("term"))
    genre_totals = genre_totals.join(
        model.movie_profile(movies).groupBy("tag").count(), "tag"
    )
    n_scores = users.agg(count("*")).scalar() * movies.agg(count("*")).scalar()
    n_rows = col("n_rows")
    summaries = [
        summarize_table("movie_profile", tables["movie_profile"], n_rows, lit(1.0)),
        summarize_table("user_profile", tables["user_profile"], n_rows, "weight"),
        summarize_table("movie_tfidf", tables["movie_tfidf"], n_rows, "tfidf"),
        summarize_table("scores", genre_totals, n_scores, col("term") * col("count")),
    ]
    return reduce(DataFrame.unionByName, summaries)
