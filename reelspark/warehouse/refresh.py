"""Incremental updates to the metadata, current ratings, actors and linked movies tables.

Each merge reads and writes only the rows for the affected keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    explode,
    lit,
    nanvl,
    struct,
    when,
)

from reelspark.functions.text import actor_names
from reelspark.operators.ranking import first_per_group, add_row_numbers
from reelspark.sources.journal import Journal, Table, open_journal
from reelspark.sources.schemas import INPUT_SCHEMAS, METADATA_COLUMNS
from reelspark.sources.scratch import stage
from reelspark.sources.tables import append, table_exists, read_table, write_table
from reelspark.warehouse.catalogue import link_metadata, metadata_order
from reelspark.warehouse.dimensions import actor_dim

METADATA = Table(
    "metadata",
    f"{INPUT_SCHEMAS['movie_metadata']}, update_id bigint, put_at timestamp_ntz",
    key=("meta_id",),
    hashed_by="meta_id",
)
CURRENT_RATINGS = Table(
    "current_ratings",
    f"{INPUT_SCHEMAS['ratings']}, origin string",
    key=("user_id", "movie_id"),
    hashed_by="user_id",
)
LINKED_MOVIES = Table(
    "linked_movies",
    f"movie_id bigint, {INPUT_SCHEMAS['movie_metadata']}",
    ("movie_id",),
)


def upsert(
    journal: Journal, table: Table, updates: DataFrame, order_by: list[Column]
) -> None:
    """For each key in ``updates``, write the incoming or existing row that sorts first.

    Precedence depends only on ``order_by``, so late, duplicate and out-of-order updates are safe.
    """
    key_columns = list(table.key)
    candidates = stage(first_per_group(updates, key_columns, order_by))
    existing = journal.read_around(table, candidates).join(
        candidates, key_columns, "left_semi"
    )
    journal.write(
        table, first_per_group(existing.unionByName(candidates), key_columns, order_by)
    )


def _open(table: Table, initial_rows: DataFrame, root: str) -> Journal:
    """Open a table's journal, initializing it with ``initial_rows`` if it is new."""
    path = f"{root}/{table.name}"
    return open_journal(
        initial_rows.sparkSession,
        path,
        table,
        lambda journal: journal.write(table, initial_rows),
    )


def get_metadata_journal(spark: SparkSession, root: str) -> Journal:
    return Journal(spark, f"{root}/{METADATA.name}")


def _deduplicate_metadata(metadata: DataFrame) -> DataFrame:
    null_value = lit(None)
    return first_per_group(metadata, ["meta_id"], metadata_order(metadata)).withColumns(
        {
            "update_id": null_value.cast("bigint"),
            "put_at": null_value.cast("timestamp_ntz"),
        }
    )


def _latest_write_order() -> list[Column]:
    return [desc_nulls_last("put_at"), desc_nulls_last("update_id")]


def open_metadata_journal(metadata: DataFrame, root: str) -> Journal:
    """Open the ``METADATA`` journal. If new, initialize it with ``metadata`` deduplicated by id."""
    return _open(METADATA, _deduplicate_metadata(metadata), root)


def merge_metadata(journal: Journal, updates: DataFrame) -> None:
    """Upsert metadata by ``meta_id``, replacing the whole row with the latest write."""
    upsert(journal, METADATA, updates, _latest_write_order())


def apply_metadata_updates(metadata: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the merged metadata without persisting it, for a base table that keeps growing."""
    versions = _deduplicate_metadata(metadata).unionByName(updates)
    return first_per_group(versions, ["meta_id"], _latest_write_order()).select(
        METADATA_COLUMNS
    )


def _latest_rating_order() -> list[Column]:
    delivered_first = (col("origin") == "delivered").desc()
    return [desc_nulls_last("rated_at"), delivered_first, desc_nulls_last("rating")]


def _prepare_rating_candidates(ratings: DataFrame, origin: str) -> DataFrame:
    rating = nanvl("rating", lit(None)).alias("rating")
    return ratings.select(
        "user_id", "movie_id", rating, "rated_at", lit(origin).alias("origin")
    )


def open_current_ratings_journal(ratings: DataFrame, root: str) -> Journal:
    """Open the ``CURRENT_RATINGS`` journal.

    If new, initialize it with the latest rating per user and movie.
    """
    candidates = _prepare_rating_candidates(ratings, "stored")
    latest = first_per_group(candidates, CURRENT_RATINGS.key, _latest_rating_order())
    return _open(CURRENT_RATINGS, latest, root)


def merge_ratings(journal: Journal, delivered: DataFrame) -> None:
    """Upsert delivered ratings, replacing existing ones that are not newer."""
    candidates = _prepare_rating_candidates(delivered, "delivered")
    upsert(journal, CURRENT_RATINGS, candidates, _latest_rating_order())


def append_new_actors(metadata: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Append newly credited actors to the actor dimension, and return it with ``is_new``.

    A missing dimension is first built from ``metadata``. New actors get the lowest unused ids in
    order of first credit, so a retry after a partial write fills the gaps with the same ids.
    """
    spark = metadata.sparkSession
    schema = "actor_id bigint, actor string, is_new boolean"
    if not table_exists(spark, root, "actors"):
        write_table(actor_dim(metadata), root, "actors")
    existing = read_table(spark, root, "actors", schema)
    credits = updates.select(
        "put_at", explode(actor_names("cast_names")).alias("actor")
    )
    first_credits = credits.groupBy("actor").agg(F.min("put_at").alias("first_at"))
    first_credits = first_credits.join(existing, "actor", "left_anti")
    new_actors = add_row_numbers(first_credits, ["first_at", "actor"], "turn")
    candidate_ids = spark.range(existing.count() + new_actors.count()).toDF("actor_id")
    unused_ids = add_row_numbers(
        candidate_ids.join(existing, "actor_id", "left_anti"), ["actor_id"], "turn"
    )
    new_rows = new_actors.join(unused_ids, "turn").selectExpr(
        "actor_id", "actor", "true AS is_new"
    )
    append(new_rows.write, f"{root}/actors")
    return read_table(spark, root, "actors", schema).fillna(False, "is_new")


def open_linked_movies_journal(catalogue: DataFrame, root: str) -> Journal:
    """Open the ``LINKED_MOVIES`` journal. If new, initialize it with ``catalogue``."""
    return _open(LINKED_MOVIES, catalogue, root)


def relink_movies(journal: Journal, metadata: DataFrame) -> DataFrame:
    """Link stored movies to new metadata, write the changed rows and return their change types."""
    detail_columns = [name for name in METADATA_COLUMNS if name != "title"]
    existing = journal.read(LINKED_MOVIES).select(
        "movie_id", "title", struct(detail_columns).alias("old")
    )
    old_id = col("old.meta_id")
    new_id = col("meta_id")
    change_type = (
        when(old_id.isNull(), "linked")
        .when(new_id.isNull(), "unlinked")
        .when(old_id != new_id, "relinked")
        .otherwise("updated")
    )
    changed = stage(
        link_metadata(existing, metadata.select(METADATA_COLUMNS))
        .filter(~col("old").eqNullSafe(struct(detail_columns)))
        .withColumns({"change": change_type, "old_meta_id": old_id})
        .drop("old")
    )
    journal.write(LINKED_MOVIES, changed)
    return changed.select(
        "movie_id", "change", "old_meta_id", new_id.alias("new_meta_id")
    )
