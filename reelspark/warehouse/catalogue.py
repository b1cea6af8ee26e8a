"""The catalogue: rated movies linked to their metadata by title, with genres and people by name.

Ratings use ``movie_id`` and the metadata site uses ``meta_id``, so the title is the only join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
)

from reelspark.functions.numbers import is_finite
from reelspark.functions.text import (
    actor_names,
    director_names,
    genre_names,
    strip_year,
)
from reelspark.operators.joins import skew_join
from reelspark.operators.ranking import first_per_group
from reelspark.sources.schemas import METADATA_COLUMNS
from reelspark.sources.tables import create_literal_table

# The only genre missing from the tag dictionary, and the id reserved for it.
RESERVED_TAG = "tv movie"
RESERVED_TAG_ID = 1129


def build_reserved_tag(tags: DataFrame) -> DataFrame:
    row = (RESERVED_TAG_ID, RESERVED_TAG)
    return create_literal_table(tags.sparkSession, [row], "tag_id bigint, tag string")


def build_genre_dictionary(tags: DataFrame) -> DataFrame:
    """Map each candidate genre name to its lowest ``tag_id``, or to its reserved id."""
    unreserved_tags = tags.filter(col("tag") != RESERVED_TAG)
    return (
        unreserved_tags.groupBy("tag")
        .agg(F.min("tag_id").alias("tag_id"))
        .unionByName(build_reserved_tag(tags))
    )


def extract_movie_titles(movies: DataFrame, limit: int | None = None) -> DataFrame:
    """Return one title per ``movie_id`` with the year stripped, optionally for the lowest ids only."""
    titles = movies.groupBy("movie_id").agg(F.min(strip_year("title")).alias("title"))
    return titles if limit is None else titles.orderBy("movie_id").limit(limit)


def metadata_order(metadata: DataFrame) -> list[Column]:
    """Return the sort order used to deduplicate metadata rows that share a title or id."""
    return [
        asc_nulls_last(name) for name in METADATA_COLUMNS if name in metadata.columns
    ]


def link_metadata(titles: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left-join each movie to the first metadata row with the same title.

    The metadata is deduplicated by title before the join, so a placeholder title that is common
    on both sides does not cause fan-out. Trailing metadata columns only break ties between the
    leading ones, so callers that do not need them can omit them.
    """
    with_title = metadata.filter(col("title").isNotNull())
    deduplicated = first_per_group(with_title, ["title"], metadata_order(metadata))
    detail_columns = [name for name in metadata.columns if name != "title"]
    return skew_join(titles, deduplicated, "title", "left").select(
        *titles.columns, *detail_columns
    )


def explode_movie_genres(catalogue: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per ``movie_id`` and distinct genre ``tag`` found in the dictionary."""
    genre_tag = explode(array_distinct(genre_names("genres"))).alias("tag")
    known_tags = build_genre_dictionary(tags).select("tag")
    movie_genres = skew_join(catalogue.select("movie_id", genre_tag), known_tags, "tag")
    return movie_genres.select("movie_id", "tag")


def explode_credits(
    catalogue: DataFrame, keep_columns: Sequence[str] = ("movie_id",)
) -> DataFrame:
    """Return one row per movie and distinct ``person``, with ``in_cast`` and ``is_director``."""
    credit_arrays = catalogue.select(
        *keep_columns,
        coalesce(actor_names("cast_names"), array()).alias("actors"),
        coalesce(array_remove(director_names("director"), ""), array()).alias(
            "directors"
        ),
    )

    def build_role(people: Column, in_cast: bool, is_director: bool) -> Column:
        flags = lit(in_cast).alias("in_cast"), lit(is_director).alias("is_director")
        return struct(people.alias("people"), *flags)

    roles = array(
        build_role(array_except("actors", "directors"), True, False),
        build_role(array_intersect("actors", "directors"), True, True),
        build_role(array_except("directors", "actors"), False, True),
    )
    return credit_arrays.select(*keep_columns, inline(roles)).select(
        *keep_columns, explode("people").alias("person"), "in_cast", "is_director"
    )


def compute_tag_relevance(tag_scores: DataFrame) -> DataFrame:
    """Compute the mean ``relevance`` per movie and tag, ignoring non-finite values."""
    finite_scores = tag_scores.filter(is_finite("relevance"))
    return finite_scores.groupBy("movie_id", "tag_id").agg(
        avg("relevance").alias("relevance")
    )
