"""Jobs that build, validate and refresh the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from reelspark.plans.dataset import Dataset
from reelspark.plans.resumable import build_all
from reelspark.session import run_concurrently
from reelspark.sources.csv_files import write_source
from reelspark.sources.scratch import resolve_output_root, stage
from reelspark.warehouse import dimensions, links, quality, refresh
from reelspark.warehouse.fuzzy_titles import find_fuzzy_matches
from reelspark.warehouse.store import SOURCES, build_warehouse, read_warehouse


def _export_sources(data: Dataset, output_dir: str, *names: str) -> None:
    run_concurrently(
        data.spark,
        *(partial(write_source, data[name], output_dir, name) for name in names),
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the four sources to CSV, load them into the warehouse and validate each table."""
    root = resolve_output_root(spark, root)
    _export_sources(Dataset(spark, data_dir), f"{root}/sources", *SOURCES)
    return build_warehouse(spark, f"{root}/sources", root)


def warehouse_model_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full build without ratings, resume once they arrive, and return the task states."""
    data = Dataset(spark, data_dir)
    root = resolve_output_root(spark, root)
    sources_dir = f"{root}/arriving_sources"
    _export_sources(data, sources_dir, "movies", "movie_metadata", "tag_names")
    build_all(spark, sources_dir, root)
    _export_sources(data, sources_dir, "ratings")
    return build_all(spark, sources_dir, root)


def user_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from all users with at least one rating."""
    return dimensions.user_dim(Dataset(spark, data_dir)["ratings"])


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: each distinct rating timestamp with its year, month and day."""
    return dimensions.time_dim(Dataset(spark, data_dir)["ratings"])


def tag_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tag dimension: the tag dictionary plus the reserved id for 'tv movie'."""
    return dimensions.tag_dim(Dataset(spark, data_dir)["tag_names"])


def actor_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the actor dimension: each distinct cast name with a sequential surrogate key."""
    return dimensions.actor_dim(Dataset(spark, data_dir)["movie_metadata"])


def movie_dim(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build the movie dimension, with pipe-delimited genre ids, actor ids and directors."""
    data = Dataset(spark, data_dir)
    catalogue, actors = run_concurrently(
        spark, lambda: stage(data.catalogue()), lambda: actor_dim(spark, data_dir)
    )
    movies = dimensions.build_movie_dim(catalogue, data["tag_names"], actors, strict)
    array_columns = ("genre_ids", "actor_ids", "directors")
    return movies.withColumns(
        {
            name: array_join(col(name).cast("array<string>"), "|")
            for name in array_columns
        }
    )


def rating_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the rating fact table with an exact copy of the ratings, and read it back."""
    root = resolve_output_root(spark, root)
    Dataset(spark, data_dir).store(root, "rating")
    return read_warehouse(spark, root, "rating")


def movie_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table linking movies to their cast and directors."""
    return Dataset(spark, data_dir).credits


def unknown_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genre names in the metadata that are missing from the tag dictionary."""
    data = Dataset(spark, data_dir)
    return quality.unknown_genres(data["movie_metadata"], data["tag_names"])


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight checks that count orphaned keys, duplicates and invalid values in the sources."""
    data = Dataset(spark, data_dir)
    catalogue = data.catalogue(through="title")
    return quality.audit_integrity(
        data["ratings"], data["movies"], catalogue, data.movie_profile
    )


def title_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each movie's title matches zero, one or many ids, and if its link agrees."""
    data = Dataset(spark, data_dir)
    return quality.build_title_match_report(
        data.titles, data["movie_metadata"], data["movie_links"]
    )


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match metadata to movies that the title join misses due to articles, case or typos."""
    data = Dataset(spark, data_dir)
    return find_fuzzy_matches(data.titles, data["movie_metadata"])


def title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to its first movie and that movie's URL on the metadata site."""
    return links.build_title_links(Dataset(spark, data_dir).catalogue(through="title"))


def poster_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the poster URL from each id's latest stored page, flagging missing posters."""
    return links.extract_poster_urls(Dataset(spark, data_dir)["movie_pages"])


def metadata_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the updates into the metadata table; the latest write replaces the whole row."""
    data = Dataset(spark, data_dir)
    journal = refresh.open_metadata_journal(
        data["movie_metadata"], resolve_output_root(spark, root)
    )
    refresh.merge_metadata(journal, data["metadata_updates"])
    journal.commit()
    return journal.read(refresh.METADATA).drop("put_at")


def actor_dim_extend(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append new actors from metadata updates to the actor dimension, preserving existing ids."""
    data = Dataset(spark, data_dir)
    root = resolve_output_root(spark, root)
    return refresh.append_new_actors(
        data["movie_metadata"], data["metadata_updates"], root
    )


def movie_dim_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply metadata updates to the stored movies, and return the movies that changed."""
    catalogue, root = Dataset(spark, data_dir).catalogue(), resolve_output_root(
        spark, root
    )
    journal, metadata = run_concurrently(
        spark,
        lambda: refresh.open_linked_movies_journal(catalogue, root),
        lambda: metadata_upsert(spark, data_dir, root),
    )
    changes = refresh.relink_movies(journal, metadata)
    journal.commit()
    return changes
