"""Rating aggregations by genre, period, movie and actor."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from reelspark.functions.numbers import is_finite
from reelspark.functions.times import month_label, month_number, year_label
from reelspark.operators.joins import by_size, sized_join, skew_join
from reelspark.operators.ranking import top_per_group
from reelspark.sources.scratch import stage
from reelspark.sources.tables import write_table

# A HyperLogLog sketch with 2**14 registers takes about 8 kB and has a typical error of 0.8%.
SKETCH_BITS = 14

QUANTILE_PERCENTS = [10, 25, 50, 75, 90]


def _year_key(month_col: str) -> Column:
    return col(month_col) - col(month_col) % 100


def _rollup_by_period(monthly: DataFrame, *measures: Column) -> DataFrame:
    """Roll up rows keyed by ``month_number`` to monthly, yearly and all-time totals per tag."""
    with_year = monthly.withColumn("year", _year_key("month"))
    grouping_sets = [("tag", "year", "month"), ("tag", "year"), ("tag",)]
    totals = with_year.groupingSets(grouping_sets, *grouping_sets[0]).agg(*measures)
    period = (
        when(isnotnull("month"), month_label(col("month")))
        .when(isnotnull("year"), year_label(col("year")))
        .otherwise("all")
    )
    return totals.select("tag", period.alias("period"), *totals.columns[3:])


def _join_genres(
    ratings: DataFrame, movie_genres: DataFrame, join_fn: Callable = skew_join
) -> DataFrame:
    with_month = ratings.filter("rated_at IS NOT NULL").withColumn(
        "month", month_number("rated_at")
    )
    return join_fn(with_month.drop("rated_at"), movie_genres, "movie_id")


def genre_time_rollup(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Compute the rating count, exact distinct user count and mean rating per genre and period.

    A user counts towards a year, or all time, only in their first active month of that period. This
    makes every metric additive across months, so no task has to hold a period's set of users.
    """
    genre_ratings = _join_genres(
        ratings.filter(is_finite("rating")), movie_genres, sized_join
    )
    # Including the month in the key spreads out heavy users until they have one row per month.
    group_cols = ["user_id", "tag", "month"]
    activity = by_size(genre_ratings, *group_cols).groupBy(group_cols)
    activity = activity.agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )
    prev_month = lag("month").over(
        Window.partitionBy("user_id", "tag").orderBy("month")
    )
    activity = by_size(activity, "user_id", "tag").withColumn("previous", prev_month)

    has_user = isnotnull("user_id")
    is_new = isnull("previous")
    monthly = activity.groupBy("tag", "month").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("total").alias("total"),
        count_if(has_user).alias("raters"),
        count_if(
            has_user & (is_new | (_year_key("previous") < _year_key("month")))
        ).alias("new_in_year"),
        count_if(has_user & is_new).alias("new"),
    )
    n_users = (
        when(grouping("month") == 0, F.sum("raters"))
        .when(grouping("year") == 0, F.sum("new_in_year"))
        .otherwise(F.sum("new"))
    )
    return _rollup_by_period(
        monthly,
        F.sum("n_ratings").alias("n_ratings"),
        n_users.alias("n_users"),
        (F.sum("total") / F.sum("n_ratings")).alias("mean_rating"),
    )


def store_audience_sketches(
    ratings: DataFrame, movie_genres: DataFrame, root: str
) -> DataFrame:
    """Write one HyperLogLog sketch of users per genre and month, and return the stored table."""
    sketch = hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    sketches = _join_genres(ratings, movie_genres).groupBy("tag", "month").agg(sketch)
    return write_table(sketches, root, "audience_sketches")


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per genre and period by merging the monthly sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return _rollup_by_period(sketches, estimate.alias("approx_users"))


def taste_quantiles(tastes: DataFrame) -> DataFrame:
    """Compute approximate quantiles of user weights per genre, with at most 0.1% rank error."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    summary = tastes.groupBy("tag").agg(
        count("*").alias("n_users"),
        percentile_approx("weight", probabilities, 1000).alias("weights"),
    )
    quantiles = explode(map_from_arrays(lit(QUANTILE_PERCENTS), "weights"))
    exploded = summary.select("tag", "n_users", quantiles.alias("percent", "weight"))
    return exploded.select("tag", "percent", "n_users", "weight")


def movie_rating_summary(catalogue: DataFrame, rating_matrix: DataFrame) -> DataFrame:
    """Compute the user count, mean rating and exact median rating of every movie.

    The median comes from a histogram, so a popular movie needs one row per distinct rating value
    rather than one per user.
    """
    histogram = rating_matrix.groupBy("movie_id", "rating").agg(count("*").alias("n"))
    running_window = Window.partitionBy("movie_id").orderBy("rating")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "through": F.sum("n").over(running_window),
            "half": F.sum("n").over(full_window) / 2,
        }
    )
    is_median_bin = col("half").between(col("through") - col("n"), col("through"))
    summary = cumulative.groupBy("movie_id").agg(
        F.sum("n").alias("n_users"),
        (F.sum(col("rating") * col("n")) / F.sum("n")).alias("mean_rating"),
        avg(when(is_median_bin, col("rating"))).alias("median_rating"),
    )
    movies = catalogue.select("movie_id", "title", "average_vote")
    return movies.join(summary, "movie_id", "left").fillna(0, "n_users")


def top_actors_per_genre(
    rating_matrix: DataFrame, movie_genres: DataFrame, cast: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` actors per genre by distinct users who rated their movies in that genre.

    An actor's user count is bounded below by that of their most-rated movie and above by the sum
    over their movies. These bounds need only one row per movie and prune nearly all actors, so the
    fan-out join of ratings to genres and cast runs only for the few remaining candidates.
    """
    rating_matrix = stage(rating_matrix.select("user_id", "movie_id", "rating"))
    movie_stats = rating_matrix.groupBy("movie_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    roles = stage(movie_genres.join(cast, "movie_id").join(movie_stats, "movie_id"))
    bounds = roles.groupBy("tag", "actor").agg(
        F.max("n").alias("at_least"),
        F.sum("n").alias("at_most"),
        count("*").alias("n_movies"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )
    top_lower_bounds = top_per_group(bounds, ["tag"], [desc("at_least"), "actor"], k)
    thresholds = top_lower_bounds.groupBy("tag").agg(F.min("at_least").alias("bar"))
    candidates = stage(skew_join(bounds, thresholds, "tag").filter("at_most >= bar"))

    multi_movie_roles = skew_join(
        roles, candidates.filter("n_movies > 1"), ["tag", "actor"], "left_semi"
    )
    audiences = (
        skew_join(
            rating_matrix,
            multi_movie_roles.select("movie_id", "tag", "actor"),
            "movie_id",
        )
        .groupBy("tag", "actor")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    exact_counts = candidates.join(audiences, ["tag", "actor"], "left")
    exact_counts = exact_counts.withColumn("n_users", coalesce("n_users", "at_most"))
    top_actors = top_per_group(exact_counts, ["tag"], [desc("n_users"), "actor"], k)
    return top_actors.select(
        "tag", "rank", "actor", "n_users", "n_movies", "mean_rating"
    )
