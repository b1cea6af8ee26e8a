"""Serve recommendations for batches of requests.

Recommendations are computed once per distinct user or genre selection and then joined back to the
requests, so a hot key such as the form's default user costs no more than any other.
"""

from collections.abc import Sequence
from copy import copy
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    lit,
    map_filter,
    map_from_arrays,
    split,
    when,
)

from reelspark.operators.joins import lookup_join, skew_join
from reelspark.operators.match_index import MatchIndex
from reelspark.recommender import model
from reelspark.recommender.model import GENRES, ContentModel
from reelspark.recommender.personal import LIST_LENGTH, find_top_unrated
from reelspark.recommender.store import load_model
from reelspark.session import run_concurrently
from reelspark.sources.scratch import stage
from reelspark.sources.tables import write_table
from reelspark.trending.feed import read_feed, cross_join_top_k
from reelspark.warehouse.store import read_warehouse


def route(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Assign each request a ``strategy``: ``known``, ``genres`` or ``trending``."""
    known_users = users.select("user_id", lit(True).alias("is_known"))
    strategy = when(col("is_known"), "known").when(~col("use_default"), "genres")
    routed = skew_join(requests, known_users, "user_id", "left")
    return routed.select(
        *requests.columns, strategy.otherwise("trending").alias("strategy")
    )


def filter_by_strategy(routed: DataFrame, strategy: str) -> DataFrame:
    return routed.filter(col("strategy") == strategy)


def filter_to_requesters(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows whose ``user_id`` appears in ``requests``."""
    return lookup_join(df, _stage_requester_ids(requests), "user_id", "left_semi")


def _stage_requester_ids(requests: DataFrame) -> DataFrame:
    """Stage the distinct user IDs so that Spark knows their size before shuffling any ratings."""
    return stage(requests.select("user_id").distinct())


class Recommender:
    """Prepares a content model once and serves any number of request batches from it.

    Results contain the request columns plus ``rank``, ``movie_id`` and ``score``.
    """

    def __init__(self, content: ContentModel, ratings: DataFrame, k: int = LIST_LENGTH):
        self.content = content
        self.k = k
        self.ratings = ratings
        self._index = MatchIndex(model.movies_to_items(content.movies))
        self._typical_terms = cache(partial(_typical_terms, content))

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, k: int = LIST_LENGTH
    ) -> "Recommender":
        return cls(load_model(spark, root), read_warehouse(spark, root, "rating"), k)

    def narrowed(self, users: DataFrame, ratings: DataFrame) -> "Recommender":
        """Return a shallow copy that looks up users and ratings in the given smaller tables."""
        clone = copy(self)
        clone.content, clone.ratings = replace(self.content, users=users), ratings
        return clone

    def answer_known(self, requests: DataFrame) -> DataFrame:
        """Return the top-k unrated movies for each request from a user known to the model."""
        requester_ids = _stage_requester_ids(requests)
        users = lookup_join(self.content.users, requester_ids, "user_id", "left_semi")
        ratings = lookup_join(self.ratings, requester_ids, "user_id", "left_semi")
        return skew_join(
            requests, find_top_unrated(self._index, users, ratings, self.k), "user_id"
        )

    def answer_by_genres(self, requests: DataFrame) -> DataFrame:
        """Return the top-k movies for the selected genres, using average user preferences."""
        selected_genres = coalesce(
            array_intersect(lit(list(GENRES)), "genres"), array()
        )
        keyed_requests = requests.withColumn(
            "query_id", array_join(selected_genres, ",")
        )
        queries = keyed_requests.select("query_id").distinct()
        terms = map_filter(
            self._typical_terms(),
            lambda tag, _: array_contains(split("query_id", ","), tag),
        )
        top_k = self._index.best(queries.withColumn("weights", terms), self.k)
        answers = skew_join(keyed_requests, top_k, "query_id")
        return answers.withColumnRenamed("item_id", "movie_id").drop("query_id")

    def answer_from_model(self, routed: DataFrame) -> DataFrame:
        """Return recommendations for the requests routed to ``known`` or ``genres``."""
        user_answers, genre_answers = run_concurrently(
            routed.sparkSession,
            lambda: self.answer_known(filter_by_strategy(routed, "known")),
            lambda: stage(self.answer_by_genres(filter_by_strategy(routed, "genres"))),
        )
        return user_answers.unionByName(genre_answers)

    def answer_all(
        self,
        requests: DataFrame,
        feed: DataFrame,
        key_columns: Sequence[str] = ("request_id",),
    ) -> DataFrame:
        """Route each request and return recommendations with titles, falling back to ``feed``."""
        routed = stage(route(requests, self.content.users))
        personalized = self.with_titles(self.answer_from_model(routed))
        trending = feed.select("rank", "movie_id", "title")
        fallback = cross_join_top_k(
            filter_by_strategy(routed, "trending"), trending, self.k
        )
        return personalized.unionByName(fallback, allowMissingColumns=True).select(
            *key_columns, "rank", "user_id", "strategy", "movie_id", "title", "score"
        )

    def with_titles(self, answers: DataFrame) -> DataFrame:
        return lookup_join(
            answers, self.content.movies.select("movie_id", "title"), "movie_id"
        )


def _typical_terms(content: ContentModel) -> Column:
    """Return an average user's term weights for the twenty selectable genres as a map literal."""
    profiles = content.user_profile.filter(col("tag").isin(*GENRES))
    priors = model.compute_genre_prior(profiles).join(
        model.compute_genre_idf(content.movies), "tag"
    )
    terms = dict(priors.select("tag", col("idf") * col("prior")).collect())
    weights = [terms.get(genre, 0.0) for genre in GENRES]
    return map_from_arrays(lit(list(GENRES)), lit(weights))


def serve(
    requests: DataFrame, root: str, k: int = LIST_LENGTH, feed: DataFrame | None = None
) -> DataFrame:
    """Serve requests from the warehouse, model and feed under ``root`` and write ``answers``.

    Pass ``feed`` to override the published feed, for example with the result of the hourly
    stream's ``read_current_feed``.
    """
    spark = requests.sparkSession
    feed = read_feed(spark, root) if feed is None else feed
    return write_table(
        Recommender.load(spark, root, k).answer_all(requests, feed), root, "answers"
    )
