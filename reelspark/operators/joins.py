"""Joins, grouping and salting for skewed keys."""

import json
import re
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    xxhash64,
)

from reelspark.sources import files
from reelspark.sources.scratch import stage

# Lookup tables with up to this many entries are inlined in the query plan instead of joined.
MAX_LITERAL_MAP_ENTRIES = 4096

# Approximate maximum number of rows from each side in one tile of a fan-out join.
TILE_SIDE = 1000
_MAX_TASKS = 100_000

# Target input size for each ``by_size`` task, in stored bytes.
TASK_BYTES = 4 << 20

# Size is estimated from a sample of at most this many files, or by row count if there are none.
_MAX_SAMPLED_FILES = 200
_ESTIMATED_ROW_BYTES = 10

# Lookup tables up to this stored size are left for Spark to broadcast.
HASHED_BYTES = 512 << 10

# Approximate total size of a large lookup table's replicas, relative to the probe side of the join.
_MAX_REPLICATION_RATIO = 0.25

# By default Spark streams shuffle writes to this many partitions. Above it, mappers buffer all rows.
STREAMED_TASKS = 200

# Rows sampled per task to detect hot keys.
_SAMPLE_ROWS = 1000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. It therefore silently skips the split when the
    right side was just aggregated by the join key, or when the result is grouped by it. Wrapping
    the keys in an identity expression that is opaque to the planner avoids both cases. A right
    side that is measured to be small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    opaque_keys = {key: greatest(key, key) for key in keys}
    return left.join(right.withColumns(opaque_keys), keys, how).withColumns(opaque_keys)


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a stored lookup table with few rows per key, without sorting ``rows``.

    Uses ``skew_join`` if the table can be hashed within the session's shuffle partitions. A larger
    table is repartitioned by size and replicated a few times, so that hot keys can be salted.
    """
    n_bytes = _estimate_stored_bytes(table)
    if n_bytes <= _get_broadcast_threshold(table):
        return skew_join(rows, table, key, how)
    if n_bytes <= _get_hash_join_threshold(table):
        return skew_join(rows, table.hint("shuffle_hash"), key, how)

    n_replicas = min(
        ceil(_MAX_REPLICATION_RATIO * _estimate_stored_bytes(rows) / n_bytes) or 1,
        _get_parallelism(rows),
    )
    n_tasks = min(ceil(n_replicas * n_bytes / TASK_BYTES), _MAX_TASKS)
    keys = [key, "_copy"] if isinstance(key, str) else [*key, "_copy"]
    rows = rows.withColumn(
        "_copy", bucket(n_replicas, *keys[:-1], *_get_salt_columns(rows))
    )
    replicated = table.withColumn("_copy", explode_buckets(n_replicas)).repartition(
        n_tasks, *keys
    )
    joined = rows.repartition(n_tasks, *keys).join(
        replicated.hint("shuffle_hash"), keys, how
    )
    return joined.drop("_copy")


def sized_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run an inner ``lookup_join`` whose result will be shuffled again, e.g. by ``by_size``.

    In a shuffle with many partitions, each task buffers all its output, and AQE would assign it
    millions of rows, including an entire hot key. Large inputs are therefore repartitioned by size.
    Keys that exceed half a task's rows are salted, and their lookup entries are replicated.
    """
    n_bytes = _estimate_stored_bytes(table)
    n_tasks = min(
        ceil((_estimate_stored_bytes(rows) + n_bytes) / TASK_BYTES), _MAX_TASKS
    )
    if n_tasks <= STREAMED_TASKS or n_bytes <= _get_broadcast_threshold(table):
        return lookup_join(rows, table, key)

    rows = stage(rows)
    n_rows = max(rows.count(), 1)
    fraction = min(_SAMPLE_ROWS * n_tasks / n_rows, 1.0)
    n_replicas = F.ceil(count("*") * (2 * n_tasks / fraction / n_rows)).alias("_copy")
    hot_keys = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(n_replicas)
        .filter("_copy > 1")
    )
    # Safe to broadcast: there are fewer than two hot keys per task.
    hot_keys = broadcast(stage(hot_keys))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_counts = df.join(hot_keys, key, "left").fillna(1, "_copy")
        return with_counts.withColumn("_copy", salt).repartition(n_tasks, key, "_copy")

    replicated = salt_and_repartition(table, explode_buckets(col("_copy"))).hint(
        "shuffle_hash"
    )
    rows = salt_and_repartition(
        rows, bucket(col("_copy"), key, *_get_salt_columns(rows))
    )
    return rows.join(replicated, [key, "_copy"]).drop("_copy")


def should_use_hash_join(table: DataFrame) -> bool:
    """Return whether a table is too large to broadcast but each shuffle partition fits in memory."""
    return (
        HASHED_BYTES < _estimate_stored_bytes(table) <= _get_hash_join_threshold(table)
    )


def _get_hash_join_threshold(df: DataFrame) -> int:
    return (
        2 * TASK_BYTES * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting.strip().lower()).groups()
    return max(int(number), 0) * 1024 ** "bkmgtp".index(unit or "b")


class FanOutStats(NamedTuple):
    """Per-key ``sizes`` of both sides of a join, and the number of tasks its output needs."""

    sizes: DataFrame
    n_tasks: int


def measure_fan_out(
    left: DataFrame, right: DataFrame, key: str, row_weight: Column | int = 1
) -> FanOutStats:
    """Count rows per join key on both sides and derive the task count from the output size.

    Each right row counts ``row_weight`` times, e.g. for an array that is exploded after the join.
    """
    left_counts = left.groupBy(key).agg(count("*").alias("n"))
    right_counts = right.groupBy(key).agg(F.sum(lit(row_weight)).alias("m"))
    sizes = stage(left_counts.join(right_counts, key))
    n_pairs = sizes.agg(F.sum(col("n").cast("double") * col("m"))).first()[0] or 0
    return FanOutStats(
        sizes,
        min(max(ceil(n_pairs / TILE_SIDE**2), _get_parallelism(left)), _MAX_TASKS),
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, stats: FanOutStats | None = None
) -> DataFrame:
    """Run a many-to-many inner join, partitioned by output size.

    AQE only considers input bytes, so it misses keys with a high fan-out. Each key is split into a
    grid of tiles, which are distributed over as many tasks as the total output needs. Both sides
    are read twice and should be staged, and neither may contain duplicate rows.
    """
    sizes, n_tasks = stats or measure_fan_out(left, right, key)
    grid = {
        "_row": F.ceil(col("n") / TILE_SIDE),
        "_column": F.ceil(col("m") / TILE_SIDE),
    }
    grid_sizes = sizes.withColumns(grid).filter("_row * _column > 1").select(key, *grid)
    grid_sizes = stage(grid_sizes)

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = skew_join(df, grid_sizes, key, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted = with_grid.withColumn(salt_col, bucket(col(salt_col), *df.columns))
        return salted.withColumn(
            replica_col, explode_buckets(col(replica_col))
        ).repartition(n_tasks, key, *grid)

    tiled_right = assign_tiles(right, "_column", "_row").hint("merge")
    return (
        assign_tiles(left, "_row", "_column")
        .join(tiled_right, [key, *grid])
        .drop(*grid)
    )


def try_build_literal_map(lookup_df: DataFrame) -> Column | None:
    """Convert a table of unique keys and their values to a literal map, or None if too large."""
    entries = lookup_df.take(MAX_LITERAL_MAP_ENTRIES + 1)
    if len(entries) > MAX_LITERAL_MAP_ENTRIES:
        return None
    (_, key_type), (_, value_type) = lookup_df.dtypes
    entries_json = json.dumps([{"key": key, "value": value} for key, value in entries])
    schema = f"array<struct<key: {key_type}, value: {value_type}>>"
    return map_from_entries(from_json(lit(entries_json), schema))


def collect_small_groups(
    df: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate groups that are known to be small into arrays or maps.

    Partial aggregation does not reduce the data when collecting, so the raw rows are shuffled and
    each list is built once instead of being serialised in parts from every task.
    """
    return df.repartition(*key).groupBy(*key).agg(*agg_exprs)


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by a high-cardinality key across all cores, for compute-heavy work.

    AQE sizes partitions by bytes and would coalesce such work into a few tasks.
    """
    return df.repartition(_get_parallelism(df), *key)


def by_size(df: DataFrame, *key: str, growth: float = 1) -> DataFrame:
    """Repartition by a high-cardinality key, scaling the partition count with source table size.

    Use before aggregations that barely reduce the data. Spark would otherwise hash all rows of a
    task sized by compressed bytes, which takes gigabytes. ``growth`` is the factor by which the
    data expands downstream.
    """
    n_bytes = _estimate_stored_bytes(df) or df.count() * _ESTIMATED_ROW_BYTES
    n_tasks = min(ceil(growth * n_bytes / TASK_BYTES), _MAX_TASKS)
    if n_tasks <= 1:
        return df.repartition(*key)
    return df.repartition(
        max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *key
    )


def range_partition_and_sort(df: DataFrame, group: str, order: str) -> DataFrame:
    """Sort each ``group`` by ``order``, scaling the partition count with the data size.

    A large group, or a frequent value of ``order``, is split into several ranges. Finding the range
    boundaries takes an extra pass, so the input is staged and measured unless known to be small.
    """
    if not 0 < _estimate_stored_bytes(df) <= TASK_BYTES:
        df = stage(df)
    n_tasks = min(ceil(_estimate_stored_bytes(df) / TASK_BYTES), _MAX_TASKS)
    if n_tasks <= 1:
        return df.hint("rebalance", group).sortWithinPartitions(group, order)
    columns = dict.fromkeys([group, order, *_get_salt_columns(df)])
    return df.repartitionByRange(n_tasks, *columns).sortWithinPartitions(group, order)


def _get_salt_columns(df: DataFrame) -> list[str]:
    """Return integer columns for salting hot keys, as their values are exact across task retries."""
    return [name for name, dtype in df.dtypes if dtype in ("int", "bigint")]


def _estimate_stored_bytes(df: DataFrame) -> float:
    paths = sorted(df.inputFiles())
    if not paths:
        return 0
    sampled_paths = paths[:: ceil(len(paths) / _MAX_SAMPLED_FILES)]
    return (
        files.get_total_size(df.sparkSession, sampled_paths)
        * len(paths)
        / len(sampled_paths)
    )


def _get_parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Return a hash bucket in ``[0, n_buckets)`` that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Replicate each row once per ``bucket`` number."""
    return explode(sequence(lit(0), lit(n_buckets).cast("int") - 1))
