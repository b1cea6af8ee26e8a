"""Data quality checks on stored tables, and audits of bad input that would load silently."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from reelspark.functions.text import genre_names
from reelspark.operators.joins import skew_join
from reelspark.warehouse.catalogue import build_genre_dictionary

VALID_RATINGS = [half_stars / 2 for half_stars in range(1, 11)]


class QualityError(ValueError):
    """The data failed a check that the caller asked to enforce."""


def build_table_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Report each table's row and column counts. A table has ``passed`` if both are nonzero."""
    sizes = [
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(table.columns)).alias("n_columns"),
        )
        for name, table in tables.items()
    ]
    passed = (col("n_rows") > 0) & (col("n_columns") > 0)
    return reduce(DataFrame.unionByName, sizes).withColumn("passed", passed)


def enforce_quality_checks(report: DataFrame) -> None:
    """Raise a ``QualityError`` listing any failed tables in a ``build_table_report`` result."""
    failed_tables = sorted(
        row.table_name for row in report.filter("NOT passed").collect()
    )
    if failed_tables:
        raise QualityError(f"Empty tables: {', '.join(failed_tables)}")


def unknown_genres(metadata: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the genre names missing from the tag dictionary, with their usage counts."""
    entries = metadata.select("meta_id", explode(genre_names("genres")).alias("genre"))
    known_genres = build_genre_dictionary(tags).select(col("tag").alias("genre"))
    return (
        skew_join(entries, known_genres, "genre", "left_anti")
        .groupBy("genre")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("meta_id").alias("n_ids"),
            F.min("meta_id").alias("first_meta_id"),
        )
    )


def audit_integrity(
    ratings: DataFrame, movies: DataFrame, catalogue: DataFrame, movie_genres: DataFrame
) -> DataFrame:
    """Count orphaned ids, duplicates and invalid values, in a single pass over the ratings."""
    rating = col("rating")
    is_missing = rating.isNull() | isnan(rating)
    rating_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_pairs"),
        count_if(is_missing).alias("n_missing"),
        count_if(~is_missing & ~rating.isin(VALID_RATINGS)).alias("n_off_scale"),
        count_if(isnull("rated_at")).alias("n_untimed"),
    )
    id_counts = movies.groupBy("movie_id").agg(count("*").alias("n_copies"))
    genre_counts = movie_genres.groupBy("movie_id").agg(count("*").alias("n_genres"))
    n_rows = col("n_rows")
    n_copies = col("n_copies")
    check_results = [
        _aggregate_checks(
            rating_stats.join(id_counts, "movie_id", "left"),
            n_rows,
            rating_unknown_movie=when(n_copies.isNull(), n_rows),
            rating_missing=col("n_missing"),
            rating_off_scale=col("n_off_scale"),
            rating_no_time=col("n_untimed"),
            rating_repeated_pair=n_rows - col("n_pairs"),
        ),
        _aggregate_checks(id_counts, n_copies, movie_repeated_id=n_copies - 1),
        _aggregate_checks(
            catalogue.join(genre_counts, "movie_id", "left"),
            lit(1),
            movie_no_metadata=isnull("meta_id").cast("int"),
            movie_no_genre=isnull("n_genres").cast("int"),
        ),
    ]
    return reduce(DataFrame.unionByName, check_results)


def _aggregate_checks(
    df: DataFrame, n_checked: Column, **failure_counts: Column
) -> DataFrame:
    """Return one row per named check, with the total numbers of checked and failed rows."""
    checks = [
        struct(
            lit(name).alias("check_name"),
            coalesce(F.sum(n_checked), lit(0)).alias("n_checked"),
            coalesce(F.sum(n_failed), lit(0)).alias("n_failed"),
        )
        for name, n_failed in failure_counts.items()
    ]
    return df.agg(array(*checks).alias("checks")).select(inline("checks"))


def build_title_match_report(
    titles: DataFrame, metadata: DataFrame, links: DataFrame
) -> DataFrame:
    """Report each movie's title join outcome and compare it with the manually curated link."""
    candidates = (
        metadata.select("title", "meta_id")
        .distinct()
        .groupBy("title")
        .agg(F.min("meta_id").alias("meta_id"), count("*").alias("n_candidates"))
    )
    manual_links = links.select("movie_id", col("meta_id").alias("linked_meta_id"))
    n_candidates = coalesce("n_candidates", lit(0))
    outcome = when(n_candidates == 0, "none").when(n_candidates == 1, "single")
    return (
        skew_join(titles, candidates, "title", "left")
        .join(manual_links, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "meta_id",
            n_candidates.alias("n_candidates"),
            outcome.otherwise("ambiguous").alias("outcome"),
            "linked_meta_id",
            (col("meta_id") == col("linked_meta_id")).alias("agrees"),
        )
    )
