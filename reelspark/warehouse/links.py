"""Build display cards with page links and poster URLs for recommended movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, when

from reelspark.functions.pages import BASE_URL, movie_url, poster_url
from reelspark.operators.joins import lookup_join, skew_join
from reelspark.operators.ranking import first_per_group
from reelspark.sources.scratch import stage


def build_title_links(catalogue: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Resolve each title to its lowest ``movie_id`` and the page URL that all its movies share."""
    return (
        catalogue.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(
            count("*").alias("n_movies"),
            F.min("movie_id").alias("movie_id"),
            F.min("meta_id").alias("meta_id"),
        )
        .withColumn("movie_url", movie_url("meta_id", base_url))
    )


def extract_poster_urls(pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Extract the poster URL for each ``meta_id``, parsing only its latest successful fetch."""
    cleaned_pages = pages.withColumn(
        "html", when(col("http_status") == 200, col("html"))
    )
    order_by = [isnull("html"), desc("fetched_at"), "html"]
    return (
        first_per_group(cleaned_pages, ["meta_id"], order_by)
        .select("meta_id", poster_url("html", base_url).alias("poster_url"))
        .withColumn("found", isnotnull("poster_url"))
    )


def build_display_cards(
    recommendations: DataFrame,
    catalogue: DataFrame,
    pages: DataFrame,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Add movie and poster URLs to each recommendation, parsing only recommended movies' pages."""
    recommended_ids = recommendations.select("movie_id").distinct()
    movies = catalogue.select("movie_id", "meta_id").join(
        recommended_ids, "movie_id", "left_semi"
    )
    recommended_pages = skew_join(
        pages, movies.select("meta_id").distinct(), "meta_id", "left_semi"
    )
    movie_posters = stage(
        skew_join(
            movies, extract_poster_urls(recommended_pages, base_url), "meta_id", "left"
        )
    )
    return lookup_join(recommendations, movie_posters, "movie_id", "left").select(
        "request_id",
        "rank",
        "movie_id",
        "title",
        movie_url("meta_id", base_url).alias("movie_url"),
        "poster_url",
        isnotnull("poster_url").alias("has_poster"),
    )
