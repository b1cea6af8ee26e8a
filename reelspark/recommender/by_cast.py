"""Content-based recommendations that use actors instead of genres as features.

Most actors have few movies, so joining user profiles to credits generates candidates cheaply.
Stars (actors with many movies) are hot keys that would pair most users with much of the catalogue,
so they are excluded from the join. Their contribution is added to the candidates' scores, and the
top movies that match only on stars come from a ``MatchIndex``. Any remaining high-fan-out actors
are joined in tiles of bounded output size. The result is identical to scoring every pair.

Candidates far outnumber profile rows, so they are never shuffled as individual rows. An actor's
movies are shuffled to the user's partition as an array, then exploded, summed and ranked there.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
)

from reelspark.functions.text import actor_names
from reelspark.operators.joins import (
    TILE_SIDE,
    bucket,
    by_size,
    fan_out_join,
    measure_fan_out,
    skew_join,
)
from reelspark.operators.match_index import MatchIndex
from reelspark.recommender import model
from reelspark.recommender.model import PAIR_KEY
from reelspark.recommender.personal import (
    LIST_LENGTH,
    find_top_unrated,
    sum_unrated_scores,
    get_top_k_per_user,
)
from reelspark.sources.scratch import stage

# Up to MAX_STARS actors with more than STAR_MOVIES movies use the index instead of the join.
STAR_MOVIES = 250
MAX_STARS = 256


def recommend_by_cast(
    catalogue: DataFrame, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` unrated movies that share an actor with a movie they rated."""
    cast = coalesce(array_distinct(actor_names("cast_names")), array())
    movies = stage(catalogue.select("movie_id", cast.alias("tags")))
    # Single-movie actors yield no candidates: any user with a weight for them has rated that movie.
    actors = model.compute_genre_idf(movies).filter("n_movies > 1")
    actors = stage(actors.withColumn("actor_id", monotonically_increasing_id()))
    frequent_actors = actors.filter(col("n_movies") > STAR_MOVIES).orderBy(
        desc("n_movies"), "tag"
    )
    stars = frequent_actors.take(MAX_STARS)

    credits = _build_credits(movies, actors, stars)
    user_profiles = model.user_profile(
        model.rating_matrix(ratings), credits.select("movie_id", "tag")
    )
    user_profiles = stage(user_profiles.drop("n_movies"))
    rated_pairs = ratings.select(*PAIR_KEY)
    if stars:
        return get_top_k_per_user(
            _score_with_stars(user_profiles, credits, stars, rated_pairs, k), k
        )
    return get_top_k_per_user(
        _score_by_join(user_profiles, _build_filmographies(credits), rated_pairs), k
    )


def _build_star_map(stars: list[Row], key: str, value: str) -> Column:
    return create_map(*(lit(star[field]) for star in stars for field in (key, value)))


def _build_credits(movies: DataFrame, actors: DataFrame, stars: list[Row]) -> DataFrame:
    """Return one row per movie and actor, with the movie's ``stars``. Ids replace long names."""
    star_names = [star.tag for star in stars]
    id_by_name = _build_star_map(stars, "tag", "actor_id").cast("map<string, bigint>")
    star_cast = F.filter("tags", lambda name: name.isin(star_names))
    star_ids = sort_array(transform(star_cast, lambda name: id_by_name[name]))
    with_stars = movies.withColumn("stars", star_ids)
    credits = skew_join(with_stars.withColumn("tag", explode("tags")), actors, "tag")
    return stage(
        credits.selectExpr("movie_id", "stars", "actor_id AS tag", "n_movies", "idf")
    )


def _build_filmographies(credits: DataFrame) -> DataFrame:
    """Return each actor's ``idf`` and ``movie_ids``, in bounded arrays grouped by ``stars``."""
    bucket_id = bucket(ceil(col("n_movies") / TILE_SIDE), "movie_id")
    bucketed = by_size(credits.withColumn("part", bucket_id), "tag", "part")
    movie_ids = sort_array(collect_list(struct("movie_id"))["movie_id"]).alias(
        "movie_ids"
    )
    return stage(
        bucketed.groupBy("tag", "part", "idf", "stars").agg(movie_ids).drop("part")
    )


def _term_weight() -> Column:
    return col("idf") * col("weight")


def _compute_partial_scores(
    user_profiles: DataFrame, filmographies: DataFrame
) -> tuple[DataFrame, int]:
    """Compute each profile row's partial score (``vote``) for its actor's ``movie_ids``.

    Also returns the number of tasks needed to process the result.
    """
    fan_out = measure_fan_out(user_profiles, filmographies, "tag", size("movie_ids"))
    joined = fan_out_join(user_profiles, filmographies, "tag", fan_out)
    return (
        joined.select("user_id", _term_weight().alias("vote"), "stars", "movie_ids"),
        fan_out.n_tasks,
    )


def _score_by_join(
    user_profiles: DataFrame,
    filmographies: DataFrame,
    rated_pairs: DataFrame,
    star_terms: DataFrame | None = None,
) -> DataFrame:
    """Fully score unrated movies with a non-star actor; ``star_terms`` adds the star contribution.

    Regardless of repeat ratings, each user adds at most one partial score per credit and one
    exclusion row per movie to a task.
    """
    partial_scores, n_tasks = _compute_partial_scores(user_profiles, filmographies)
    partial_scores = partial_scores.repartition(n_tasks, "user_id")
    rated_pairs = (
        by_size(rated_pairs, *PAIR_KEY).distinct().repartition(n_tasks, "user_id")
    )
    if star_terms is None:
        partial_scores = partial_scores.withColumn("bonus", lit(0.0))
    else:
        partial_scores = partial_scores.join(star_terms, "user_id", "left").withColumn(
            "bonus", model.score(tags="stars")
        )
    return sum_unrated_scores(
        partial_scores.withColumn("movie_id", explode("movie_ids")), rated_pairs
    )


def _score_with_stars(
    user_profiles: DataFrame,
    credits: DataFrame,
    stars: list[Row],
    excluded_pairs: DataFrame,
    k: int,
) -> DataFrame:
    is_star = col("tag").isin([star.actor_id for star in stars])
    star_movies = credits.filter(is_star).select("movie_id", col("stars").alias("tags"))
    star_movies = stage(star_movies.distinct())
    idf = _build_star_map(stars, "actor_id", "idf").cast("map<bigint, double>")[
        col("tag")
    ]
    terms = (
        user_profiles.filter(is_star)
        .withColumn("idf", idf)
        .withColumn("term", _term_weight())
    )
    star_terms = stage(
        terms.groupBy("user_id").agg(model.collect_tag_map("term").alias("terms"))
    )

    filmographies = _build_filmographies(credits.filter(~is_star))
    full_scores = _score_by_join(
        user_profiles.filter(~is_star), filmographies, excluded_pairs, star_terms
    )

    # The index scores only the star contribution, which must not exceed the full score. Exclude
    # movies with a negatively weighted non-star actor; the join has already scored those in full.
    negative_weights = user_profiles.filter(~is_star & (col("weight") < 0))
    if not negative_weights.isEmpty():
        penalties, _ = _compute_partial_scores(negative_weights, filmographies)
        excluded_pairs = excluded_pairs.union(
            penalties.filter("vote < 0").select("user_id", explode("movie_ids"))
        )
    index = MatchIndex(model.movies_to_items(star_movies))
    star_scores = find_top_unrated(index, star_terms, excluded_pairs, k, min_overlap=1)

    candidates = (
        get_top_k_per_user(full_scores, k)
        .unionByName(star_scores)
        .repartition("user_id")
    )
    return candidates.groupBy(*PAIR_KEY).agg(F.max("score").alias("score"))
