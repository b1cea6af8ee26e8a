"""Archive deduplicated posts in a data lake partitioned by date and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit
from pyspark.sql.streaming import StreamingQuery

from reelspark.functions.times import hour_start
from reelspark.sources import files
from reelspark.sources.schemas import INPUT_SCHEMAS
from reelspark.sources.tables import append, read_input_stream
from reelspark.streaming.runner import AVAILABLE_NOW, TriggerConfig, start
from reelspark.trending.posts import POST_COLUMNS


def archive_posts(
    spark: SparkSession,
    post_folder: str,
    root: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append incoming posts to the archive under ``root``, skipping duplicates.

    A duplicate has the same ``posted_at`` as the original, so only the hourly partitions that a
    batch touches need checking. The same check makes batch replays idempotent.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        dated_posts = batch.withColumns(
            {"date": col("posted_at").cast("date"), "hour": F.hour("posted_at")}
        )
        grouped = dated_posts.groupBy(*POST_COLUMNS, "date", "hour")
        posts = grouped.agg(F.min("collected_at").alias("collected_at"))
        folders = _list_existing_partitions(dated_posts, root)
        if folders:
            existing = batch.sparkSession.read.schema(INPUT_SCHEMAS["posts"]).parquet(
                *folders
            )
            join_condition = [
                posts[name].eqNullSafe(existing[name]) for name in POST_COLUMNS
            ]
            posts = posts.join(existing, join_condition, "left_anti")
        writer = posts.hint("rebalance", "date", "hour").write.partitionBy(
            "date", "hour"
        )
        append(writer, f"{root}/posts")

    post_stream = read_input_stream(spark, post_folder, "posts", trigger.max_files)
    return start(post_stream, f"{root}/post_archive", trigger, process_batch)


def _list_existing_partitions(dated_posts: DataFrame, root: str) -> list[str]:
    spark = dated_posts.sparkSession
    if not files.exists(spark, f"{root}/posts"):
        return []
    partitions = dated_posts.select("date", "hour").distinct().collect()
    folders = (f"{root}/posts/date={day}/hour={hour}" for day, hour in partitions)
    return [folder for folder in folders if files.exists(spark, folder)]


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{INPUT_SCHEMAS['posts']}, date date, hour int").parquet(
        f"{root}/posts"
    )


def summarize_by_hour(archive: DataFrame) -> DataFrame:
    """Count posts and characters per hour, to reconcile the archive with its source."""
    return archive.groupBy(hour_start("posted_at").alias("hour_start")).agg(
        count("*").alias("n_posts"),
        F.min("post_id").alias("min_post_id"),
        F.max("post_id").alias("max_post_id"),
        F.sum(coalesce(length("post_text"), lit(0))).alias("n_chars"),
    )
