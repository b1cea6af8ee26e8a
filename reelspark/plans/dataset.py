"""Access to the raw inputs in a directory and the derived DataFrames shared by many jobs."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from reelspark.recommender import model
from reelspark.sources.schemas import METADATA_COLUMNS
from reelspark.sources.scratch import stage
from reelspark.sources.tables import get_input_path, read_input
from reelspark.trending import posts
from reelspark.warehouse import catalogue
from reelspark.warehouse.store import WarehouseLoader


class Dataset:
    """Raw inputs, read by name as in ``dataset["ratings"]``, and lazily derived DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return get_input_path(self.data_dir, name)

    def store(self, root: str, *table_names: str) -> None:
        """Load the given warehouse tables under ``root``."""
        WarehouseLoader(
            self.spark, partial(read_input, self.spark, self.data_dir), root
        ).load_all(table_names)

    def catalogue(
        self, through: str = "average_vote", limit: int | None = None
    ) -> DataFrame:
        """Join movies to their metadata, pruning the metadata columns after ``through``."""
        columns = METADATA_COLUMNS[: METADATA_COLUMNS.index(through) + 1]
        titles = catalogue.extract_movie_titles(self["movies"], limit)
        return catalogue.link_metadata(titles, self["movie_metadata"].select(columns))

    @cached_property
    def titles(self) -> DataFrame:
        return catalogue.extract_movie_titles(self["movies"])

    @cached_property
    def movie_profile(self) -> DataFrame:
        return catalogue.explode_movie_genres(
            self.catalogue(through="genres"), self["tag_names"]
        )

    @cached_property
    def genre_lookup(self) -> DataFrame:
        """``movie_profile``, staged so that Spark knows its size before shuffling any ratings."""
        return stage(self.movie_profile)

    @cached_property
    def genre_sets(self) -> DataFrame:
        """Each movie's genre set, staged because jobs read it multiple times."""
        return stage(model.genre_sets(self.titles, self.movie_profile))

    @cached_property
    def credits(self) -> DataFrame:
        return catalogue.explode_credits(self.catalogue(through="director"))

    @cached_property
    def rating_matrix(self) -> DataFrame:
        return model.rating_matrix(self["ratings"])

    @cached_property
    def user_profile(self) -> DataFrame:
        return model.user_profile(self.rating_matrix, self.genre_lookup)

    @cached_property
    def content_model(self) -> model.ContentModel:
        return model.fit(self["ratings"], self.genre_sets)

    @cached_property
    def found_posts(self) -> DataFrame:
        return posts.search_posts(self["posts"])

    @cached_property
    def mentions(self) -> DataFrame:
        return posts.person_mentions(self.found_posts)

    @cached_property
    def trending_people(self) -> DataFrame:
        return posts.trending_people(self.mentions)
