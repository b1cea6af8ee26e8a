"""Build the warehouse's five dimension tables, and decode id arrays back to names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    collect_list,
    day,
    explode,
    month,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_element_at,
    year,
)

from reelspark.functions.text import actor_names, director_names, genre_names
from reelspark.operators.joins import (
    by_size,
    collect_small_groups,
    try_build_literal_map,
    skew_join,
)
from reelspark.operators.ranking import add_row_numbers
from reelspark.warehouse.catalogue import build_genre_dictionary, build_reserved_tag
from reelspark.warehouse.quality import QualityError, unknown_genres


def user_dim(ratings: DataFrame) -> DataFrame:
    """Return the distinct users with at least one rating."""
    return ratings.select("user_id").distinct()


def time_dim(ratings: DataFrame) -> DataFrame:
    """Return the distinct rating timestamps with their year, month and day."""
    timestamps = by_size(ratings.select("rated_at").dropna(), "rated_at").distinct()
    return timestamps.withColumns(
        {"year": year("rated_at"), "month": month("rated_at"), "day": day("rated_at")}
    )


def tag_dim(tags: DataFrame) -> DataFrame:
    """Return the tag dictionary, adding the reserved row if it is missing."""
    return tags.unionByName(
        build_reserved_tag(tags).join(tags, ["tag_id", "tag"], "left_anti")
    )


def actor_dim(metadata: DataFrame) -> DataFrame:
    """Return the distinct cast names, with ids assigned from 0 in code point order."""
    names = metadata.select(
        explode(actor_names("cast_names")).alias("actor")
    ).distinct()
    return add_row_numbers(names, ["actor"], "actor_id")


def build_movie_dim(
    catalogue: DataFrame, tags: DataFrame, actors: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the catalogue with genres and cast as id arrays and directors as an array of names.

    Arrays preserve order and duplicates. Genres missing from the dictionary are dropped, or raise
    a ``QualityError`` if ``strict``.
    """
    if strict:
        examples = [
            row.genre
            for row in unknown_genres(catalogue, tags).orderBy("genre").take(5)
        ]
        if examples:
            raise QualityError(
                f"Genres missing from the tag dictionary, among them {examples}"
            )
    genre_lookup = build_genre_dictionary(tags).select("tag", "tag_id")
    movies = _encode_list_column(
        catalogue, "genre_ids", genre_names("genres"), genre_lookup
    )
    actor_lookup = actors.select("actor", "actor_id")
    movies = _encode_list_by_join(
        movies, catalogue, "actor_ids", actor_names("cast_names"), actor_lookup
    )
    return movies.select(
        "movie_id",
        "title",
        "meta_id",
        "genre_ids",
        "actor_ids",
        director_names("director").alias("directors"),
        "num_votes",
        "average_vote",
    )


def _encode_list_column(
    movies: DataFrame, output_column: str, entries: Column, dictionary: DataFrame
) -> DataFrame:
    """Encode an array column with a literal map to avoid a shuffle.

    The dictionary is usually small enough for this. If not, fall back to ``_encode_list_by_join``.
    """
    lookup = try_build_literal_map(dictionary)
    if lookup is None:
        return _encode_list_by_join(movies, movies, output_column, entries, dictionary)
    encoded = transform(entries, lambda entry: try_element_at(lookup, entry))
    return movies.withColumn(output_column, array_compact(encoded))


def _encode_list_by_join(
    movies: DataFrame,
    catalogue: DataFrame,
    output_column: str,
    names: Column,
    dictionary: DataFrame,
) -> DataFrame:
    """Add a catalogue array to ``movies``, encoded by joining a (name, id) dictionary of any size."""
    name_arrays = catalogue.select("movie_id", names.alias("names")).filter(
        "names IS NOT NULL"
    )
    entries = name_arrays.select(
        "movie_id", posexplode_outer("names").alias("position", "name")
    )
    with_ids = skew_join(entries, dictionary.toDF("name", "id"), "name", "left")
    sorted_entries = sort_array(collect_list(struct("position", "id")))
    encoded = collect_small_groups(
        with_ids, ["movie_id"], array_compact(sorted_entries["id"]).alias(output_column)
    )
    return movies.join(encoded, "movie_id", "left")


def has_duplicate_tag_ids(tags: DataFrame) -> bool:
    """Return whether any tag id maps to multiple names, e.g. after a delivery reuses an id."""
    tags_by_id = tags.union(build_reserved_tag(tags)).groupBy("tag_id")
    tags_by_id = tags_by_id.agg((F.min("tag") != F.max("tag")).alias("is_shared"))
    return not tags_by_id.filter("is_shared").isEmpty()


def decode_genres(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each stored movie's id and title, with its sorted, distinct genre names as ``tags``."""
    genre_lookup = build_genre_dictionary(tags).select("tag_id", "tag")
    decoded = _encode_list_column(
        movies, "tags", array_distinct("genre_ids"), genre_lookup
    )
    tags = sort_array(coalesce("tags", array()))
    return decoded.select("movie_id", "title", tags.alias("tags"))


def decode_credits(movies: DataFrame, actors: DataFrame) -> DataFrame:
    """Explode the movie dimension to one row per credited ``person``; two if they act and direct."""
    cast = movies.withColumn("actor_id", explode(array_distinct("actor_ids")))
    actor_credits = skew_join(
        cast, actors.withColumnRenamed("actor", "person"), "actor_id"
    )
    director_credits = movies.withColumn("person", explode(array_distinct("directors")))
    return actor_credits.drop("actor_id").unionByName(director_credits)
