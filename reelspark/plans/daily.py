"""The site's daily pipeline. Every step is idempotent, so rerunning resumes an interrupted run."""

from pyspark.sql import DataFrame

from reelspark.plans.dataset import Dataset
from reelspark.recommender.serving import Recommender
from reelspark.recommender.store import build_model
from reelspark.session import run_concurrently
from reelspark.sources.scratch import stage
from reelspark.sources.tables import (
    append_missing,
    table_exists,
    read_table,
    write_table,
)
from reelspark.trending.feed import publish_feed
from reelspark.warehouse import deliveries, quality, refresh, store

ANSWERS_SCHEMA = (
    "delivery string, line_no bigint, rank int, request_id bigint, user_id bigint, "
    "strategy string, movie_id bigint, title string, score double"
)


def run_daily_pipeline(data: Dataset, root: str) -> DataFrame:
    """Refresh the site's tables under ``root`` and write responses to the delivered requests.

    All released lines and metadata updates are persisted under ``root``, so daily inputs only need
    to contain new records. Raises ``QualityError`` and stops publishing if a warehouse table ends
    up empty.
    """
    spark = data.spark
    _, released_lines = deliveries.release_deliveries(data["source_lines"], root)
    lines, updates = run_concurrently(
        spark,
        lambda: append_missing(
            released_lines, root, "admitted_lines", [*deliveries.FILE_KEY, "line_no"]
        ),
        lambda: append_missing(
            data["metadata_updates"], root, "admitted_updates", ["update_id"]
        ),
    )
    _refresh_warehouse(data, lines, updates, root)
    quality.enforce_quality_checks(
        store.validate_tables(spark, root, list(store.TABLES), counted=False)
    )

    users = store.read_warehouse(spark, root, "users")
    _, feed = run_concurrently(
        spark,
        lambda: build_model(spark, root, users),
        lambda: publish_feed(data.trending_people, root),
    )
    key_cols = [*deliveries.LINE_KEY, "request_id"]
    requests = deliveries.read_requests(released_lines)
    responses = Recommender.load(spark, root).answer_all(requests, feed, key_cols)
    columns = [column.split()[0] for column in ANSWERS_SCHEMA.split(", ")]
    return write_table(responses.select(columns), root, "logged_answers")


def _refresh_warehouse(
    data: Dataset, lines: DataFrame, updates: DataFrame, root: str
) -> None:
    """Append to the rating fact table and refresh the dimensions.

    After a full load, the user and time dimensions only need the delivered ratings added. An
    incremental load rebuilds them along with the other dimensions, because the previous run may
    have stopped before writing them.
    """
    spark = data.spark
    is_full_load = not _can_load_incrementally(lines, root)
    if is_full_load:
        data.store(root, *store.TABLES)
    sources = {
        name: deliveries.union_delivered_rows(data[name], name, lines)
        for name in store.SOURCES
    }
    (delivered_ratings, _), sources["movie_metadata"], sources["tag_names"] = (
        run_concurrently(
            spark,
            lambda: deliveries.load_ratings(lines, root, is_first=is_full_load),
            lambda: stage(
                refresh.apply_metadata_updates(sources["movie_metadata"], updates)
            ),
            lambda: stage(sources["tag_names"]),
        )
    )
    sources["ratings"] = store.read_warehouse(spark, root, "rating")
    loader = store.WarehouseLoader(spark, sources.get, root)
    if is_full_load:
        run_concurrently(
            spark,
            lambda: loader.load_all({"tags", "actors", "movies"}),
            lambda: store.extend_users(delivered_ratings, root),
            lambda: store.extend_time_dimension(delivered_ratings, root),
        )
    else:
        loader.load_all(set(store.TABLES) - {"rating"})


def _can_load_incrementally(lines: DataFrame, root: str) -> bool:
    """Return whether the rating fact exists and has no delivery that bypassed the quality gate."""
    if not table_exists(lines.sparkSession, root, "rating"):
        return False
    loaded_deliveries = (
        read_table(lines.sparkSession, root, "rating", "delivery string")
        .dropna()
        .distinct()
    )
    return loaded_deliveries.join(
        lines.select("delivery").distinct(), "delivery", "left_anti"
    ).isEmpty()
