"""Load the CSV sources into the six warehouse tables."""

from collections.abc import Callable, Collection
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelspark.functions.times import instant
from reelspark.operators.joins import lookup_join
from reelspark.session import run_concurrently
from reelspark.sources.schemas import INPUT_SCHEMAS
from reelspark.sources.scratch import stage
from reelspark.sources.tables import append, read_table, write_table
from reelspark.warehouse import dimensions, quality
from reelspark.warehouse.catalogue import (
    link_metadata,
    explode_movie_genres,
    extract_movie_titles,
)
from reelspark.warehouse.deliveries import LINE_KEY
from reelspark.warehouse.raw_sources import RawSources

SOURCES = ("ratings", "movies", "movie_metadata", "tag_names")

TABLES = {
    "users": "user_id bigint",
    "time": "rated_at timestamp_ntz, year int, month int, day int",
    "tags": INPUT_SCHEMAS["tag_names"],
    "actors": "actor_id bigint, actor string",
    "movies": (
        "movie_id bigint, title string, meta_id bigint, genre_ids array<bigint>, "
        "actor_ids array<bigint>, directors array<string>, num_votes bigint, average_vote double"
    ),
    "rating": INPUT_SCHEMAS["ratings"],
}

# Table of genre names per movie. Only written when duplicate tag IDs make genre IDs ambiguous.
GENRES_BY_NAME = "genres_by_name"

# Chains run concurrently. The user and time dimensions are built from the stored rating table, so
# the large ratings source is parsed only once.
LOAD_CHAINS = (("rating", "users", "time"), ("actors",), ("movies",), ("tags",))


def read_warehouse(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, TABLES[name])


class WarehouseLoader:
    """Build and write warehouse tables, resolving sources lazily by name.

    ``movie_limit`` restricts the catalogue to the lowest movie IDs. ``strict`` raises on unknown
    genres instead of quarantining them in the ``unknown_genres`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Callable[[str], DataFrame],
        root: str,
        movie_limit: int | None = None,
        strict: bool = False,
    ):
        self._spark = spark
        self._source = source
        self._root = root
        self._movie_limit = movie_limit
        self._strict = strict
        self._stored: dict[str, DataFrame] = {}
        self._numbering = Lock()

    def load(self, name: str) -> DataFrame:
        """Overwrite one table and return a DataFrame that reads the written data."""
        self._stored[name] = write_table(self._rows(name), self._root, name)
        return self._stored[name]

    def load_all(self, names: Collection[str] = TABLES) -> None:
        def load_chain(chain: tuple[str, ...]) -> None:
            for name in chain:
                if name in names:
                    self.load(name)

        run_concurrently(
            self._spark, *(partial(load_chain, chain) for chain in LOAD_CHAINS)
        )

    def set_unknown_genres_aside(self) -> None:
        unknown_df = quality.unknown_genres(
            self._source("movie_metadata"), self._source("tag_names")
        )
        write_table(unknown_df, self._root, "unknown_genres")

    def _rows(self, name: str) -> DataFrame:
        builders = {
            "users": lambda: dimensions.user_dim(self._ratings()),
            "time": lambda: dimensions.time_dim(self._ratings()),
            "tags": lambda: dimensions.tag_dim(self._source("tag_names")),
            "actors": self._actors,
            "movies": self._movies,
            "rating": lambda: self._source("ratings"),
        }
        return builders[name]()

    def _ratings(self) -> DataFrame:
        return (
            self._stored["rating"]
            if "rating" in self._stored
            else self._source("ratings")
        )

    def _actors(self) -> DataFrame:
        """Return the actor dimension, built once under a lock because two tables need its IDs."""
        with self._numbering:
            return self._numbered_actors

    @cached_property
    def _numbered_actors(self) -> DataFrame:
        return dimensions.actor_dim(self._source("movie_metadata"))

    def _movies(self) -> DataFrame:
        titles = extract_movie_titles(self._source("movies"), self._movie_limit)
        catalogue, actors, has_duplicate_tag_ids = run_concurrently(
            self._spark,
            lambda: stage(link_metadata(titles, self._source("movie_metadata"))),
            self._actors,
            lambda: dimensions.has_duplicate_tag_ids(self._source("tag_names")),
        )
        tags = self._source("tag_names")
        if has_duplicate_tag_ids:
            write_table(
                explode_movie_genres(catalogue, tags), self._root, GENRES_BY_NAME
            )
        return dimensions.build_movie_dim(catalogue, tags, actors, self._strict)


def extend_users(ratings: DataFrame, root: str) -> None:
    """Append users from ``ratings`` that are not yet in the user dimension."""
    existing_users = read_warehouse(ratings.sparkSession, root, "users")
    new_users = lookup_join(
        dimensions.user_dim(ratings), existing_users, "user_id", "left_anti"
    )
    append(new_users.write, f"{root}/users")


def extend_time_dimension(ratings: DataFrame, root: str) -> None:
    """Append timestamps from ``ratings`` that are not yet in the time dimension."""
    min_ts, max_ts = ratings.agg(F.min("rated_at"), F.max("rated_at")).first()
    if min_ts is None:
        return
    existing_times = read_warehouse(ratings.sparkSession, root, "time").select(
        "rated_at"
    )
    times_in_range = existing_times.filter(
        col("rated_at").between(instant(min_ts), instant(max_ts))
    )
    new_times = lookup_join(
        dimensions.time_dim(ratings), times_in_range, "rated_at", "left_anti"
    )
    append(new_times.write, f"{root}/time")


def validate_tables(
    spark: SparkSession, root: str, names: list[str], counted: bool = True
) -> DataFrame:
    """Run ``build_table_report`` on the named tables' Parquet files, excluding lineage columns.

    If ``counted`` is false, ``n_rows`` is capped at 1, the minimum a table needs to pass.
    """
    tables = run_concurrently(
        spark, *(partial(spark.read.parquet, f"{root}/{name}") for name in names)
    )
    if not counted:
        tables = [table.limit(1) for table in tables]
    return quality.build_table_report(
        {name: table.drop(*LINE_KEY) for name, table in zip(names, tables)}
    )


def build_warehouse(
    spark: SparkSession,
    source_folder: str,
    root: str,
    movie_limit: int | None = None,
    strict: bool = False,
    quoted: bool = True,
) -> DataFrame:
    """Overwrite all warehouse tables from the CSV sources and return a data quality report.

    An empty table is reported with ``passed`` false, for which ``quality.enforce_quality_checks``
    raises ``QualityError``. ``strict`` enforces that immediately and also raises on unknown genres.
    Unparseable lines are stored with a rejection reason; see ``raw_sources.read_rejected_lines``.
    """
    sources = RawSources(spark, source_folder, root, quoted)
    loader = WarehouseLoader(spark, sources, root, movie_limit, strict)
    run_concurrently(spark, loader.load_all, loader.set_unknown_genres_aside)
    report = stage(validate_tables(spark, root, list(TABLES)))
    if strict:
        quality.enforce_quality_checks(report)
    return report
