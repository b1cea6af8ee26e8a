"""Rating activity in 24-hour windows around a request or an hourly feed entry.

Both jobs avoid a range join between events and ratings, which would explode on hot keys such as the
form's default user or a very popular movie. Instead, each rating is converted to the interval of
event times that it counts towards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    minute,
    sequence,
    struct,
    when,
)

from reelspark.functions.times import add_hours, day_start, hour_number
from reelspark.operators.joins import skew_join
from reelspark.sources.scratch import stage

_DAY = ["user_id", "day"]


def count_ratings_within_24h(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per request, return the user's distinct movie count and first rating time in the next 24h."""
    keyed_requests = requests.withColumns(
        {"at": col("requested_at"), "day": day_start("requested_at")}
    )
    request_events = keyed_requests.filter("user_id IS NOT NULL").select(
        *_DAY, "at", lit(True).alias("is_asked")
    )
    timeline = (
        _build_rating_events(ratings, request_events.select(_DAY).distinct())
        .unionByName(request_events, allowMissingColumns=True)
        .groupBy(*_DAY, "at")
        .agg(*_total_aggregates(), bool_or("is_asked").alias("is_asked"))
    )
    followups = _sum_subsequent_events(stage(timeline)).filter(
        "is_asked AND change > 0"
    )
    return skew_join(keyed_requests, followups, [*_DAY, "at"], "left").select(
        "request_id",
        "user_id",
        coalesce("change", lit(0)).alias("n_movies"),
        col("rated_at").alias("first_rated_at"),
    )


def _total_aggregates() -> list[Column]:
    return [F.sum("change").alias("change"), F.min("rated_at").alias("rated_at")]


def _build_rating_events(ratings: DataFrame, user_days: DataFrame) -> DataFrame:
    """Build delta events per user and day for counting movies rated in the next 24 hours.

    Summing ``change`` over the events after a timestamp gives its distinct movie count. A movie
    counts before its last rating of the day, and again once its first rating of the next day is at
    most 24 hours ahead. The minimum ``rated_at`` after a timestamp is the time of the next rating.
    """
    exploded = ratings.withColumn(
        "at", explode(array("rated_at", add_hours("rated_at", -24)))
    )
    exploded = skew_join(
        exploded.withColumn("day", day_start("at")), user_days, _DAY, "left_semi"
    )
    is_same_day = col("at") == col("rated_at")
    movie_bounds = exploded.groupBy(*_DAY, "movie_id").agg(
        F.max(when(is_same_day, col("at"))).alias("until"),
        F.min(when(~is_same_day, col("at"))).alias("again"),
    )

    def make_event(
        event_time: Column, delta: int, rated_at: Column | None = None
    ) -> Column:
        rating_time = lit(rated_at).cast("timestamp_ntz").alias("rated_at")
        return struct(event_time.alias("at"), lit(delta).alias("change"), rating_time)

    is_rated_next_day = isnotnull("again")
    events = array(
        make_event(col("until"), 1),
        make_event(when(is_rated_next_day, greatest("until", "again")), -1),
        make_event(
            when(is_rated_next_day, add_hours("day", 24)), 1, add_hours("again", 24)
        ),
    )
    deltas = movie_bounds.select(*_DAY, inline(events)).filter(isnotnull("at"))
    rating_times = exploded.filter(is_same_day).select(*_DAY, "at", "rated_at")
    return deltas.unionByName(rating_times, allowMissingColumns=True)


def _sum_subsequent_events(timeline: DataFrame) -> DataFrame:
    """Replace each event's values with aggregates over the later events of the same user and day.

    Running aggregates are computed in two levels, within each minute and across minutes, so that no
    task has to sort the entire day of a very active user.
    """

    def aggregate_following(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        window = Window.partitionBy(partition_cols).orderBy(desc(order_col))
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        change = coalesce(F.sum("change").over(window), lit(0))
        return df.withColumns(
            {"change": change, "rated_at": F.min("rated_at").over(window)}
        )

    minute_keys = [*_DAY, "minute"]
    events = timeline.withColumn("minute", hour_number("at") * 60 + minute("at"))
    later_minutes = aggregate_following(
        events.groupBy(minute_keys).agg(*_total_aggregates()), _DAY, "minute"
    )
    later_minutes = later_minutes.toDF(*minute_keys, "change_beyond", "rated_beyond")
    return (
        aggregate_following(events, minute_keys, "at")
        .join(later_minutes, minute_keys)
        .withColumns(
            {
                "change": col("change") + col("change_beyond"),
                "rated_at": least("rated_at", "rated_beyond"),
            }
        )
    )


def feed_rating_lift(feeds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count distinct raters per hourly feed entry in the 24 hours before and after publication."""
    entries = feeds.select("hour_start", "movie_id", "source")
    entries = entries.withColumn("published", hour_number("hour_start") + 1)
    hour_bounds = entries.groupBy("movie_id").agg(
        (F.min("published") - 24).alias("lowest"),
        (F.max("published") + 23).alias("highest"),
    )
    hour = col("hour")
    activity = (
        skew_join(
            ratings.withColumn("hour", hour_number("rated_at")), hour_bounds, "movie_id"
        )
        .filter(hour.between(col("lowest"), col("highest")))
        .select("movie_id", "user_id", "hour")
        .distinct()
    )
    # Count each user once per 24-hour window, at the first hour in which they rated the movie.
    prev_hour = lag("hour").over(
        Window.partitionBy("movie_id", "user_id").orderBy("hour")
    )
    user_counts = (
        activity.withColumn("earliest", greatest(hour - 23, prev_hour + 1))
        .groupBy("movie_id", "earliest", "hour")
        .count()
        .withColumn("period", explode(sequence("earliest", "hour")))
        .groupBy("movie_id", "period")
        .agg(F.sum("count").alias("n_users"))
    )
    periods = entries.withColumn(
        "period", explode(array(col("published") - 24, "published"))
    )
    is_after = col("period") == col("published")
    return (
        periods.join(user_counts, ["movie_id", "period"], "left")
        .groupBy("hour_start", "movie_id", "source")
        .agg(
            F.sum(when(~is_after, col("n_users"))).alias("users_before"),
            F.sum(when(is_after, col("n_users"))).alias("users_after"),
        )
        .fillna(0, ["users_before", "users_after"])
    )
