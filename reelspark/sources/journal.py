"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A commit then publishes a small manifest listing the live folders
of every table in the journal, and readers use the latest manifest. A job that fails at any point
therefore leaves the previous snapshot readable, and the cost of a change scales with the data
written rather than the size of the table.

A journal supports one writer at a time, so each job has its own, in a separate folder under the
root.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, floor, lit, pmod, rank, unix_date, xxhash64
from pyspark.sql.types import StructType

from reelspark.operators.joins import range_partition_and_sort, by_size, lookup_join
from reelspark.sources import files
from reelspark.sources.tables import create_literal_table

# A partition is compacted once readers have this many writes to merge.
MAX_WRITES = 16

# A table's hash partition count is the shuffle partition count at its first write, up to this cap.
MAX_HASH_PARTITIONS = 4096


@dataclass(frozen=True)
class Table:
    """Definition of a table in a journal.

    With a ``key``, writes are upserts that replace all existing rows for the keys written; without
    one, they append. To enable partition pruning, a table can be partitioned by the date of the
    timestamp column ``dated_by``, or hash-partitioned and sorted by the column ``hashed_by``. In a
    keyed table, the partition column must be part of the key. For tables spanning many years,
    increase ``days_per_part`` to avoid small files.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    days_per_part: int = 1
    hashed_by: str | None = None


class Journal:
    """A snapshot of a folder's tables at the latest commit, plus this instance's uncommitted writes.

    Pass a version that is known to exist as ``since`` to avoid listing all commits.
    """

    def __init__(self, spark: SparkSession, folder: str, since: int = 0):
        self.spark = spark
        self.folder = folder
        commits = [] if since else files.list_names(spark, f"{folder}/_commits")
        self.version = int(commits[-1].removesuffix(".json")) if commits else since
        while files.exists(spark, self._commit_path(self.version + 1)):
            self.version += 1
        manifest = (
            files.read_json(spark, self._commit_path(self.version))
            if self.version
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def committed(self) -> "Journal":
        """Return the journal without this instance's uncommitted writes."""
        return Journal(self.spark, self.folder, self.version)

    def read(self, table: Table, days: Collection[int] | None = None) -> DataFrame:
        """Read a table's current rows, optionally pruned to the partitions of some epoch days."""
        if days is None:
            return self._read_parts(table, self._folders(table))
        return self._read_parts(
            table, {str(day // table.days_per_part) for day in days}
        )

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the current rows of only the partitions that the rows in ``df`` map to."""
        if not self.has(table):
            return self.read(table)
        partitions = (
            df.select(self._part(table, self._tables[table.name])).distinct().collect()
        )
        return self._read_parts(table, {str(partition) for (partition,) in partitions})

    def write(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Append rows, or upsert them into a keyed table, and return them as stored.

        ``keys``, if given, must list each key to replace exactly once. A listed key with no rows in
        ``df`` is deleted.
        """
        to_compact = [
            p for p, writes in self._folders(table).items() if len(writes) >= MAX_WRITES
        ]
        if to_compact:
            self._add(table, self._read_parts(table, to_compact), replaced=to_compact)
        return self._add(table, df, keys)

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite an entire table. ``df`` may be derived from the table itself."""
        return self._add(table, df, replaced=list(self._folders(table)))

    def commit(self) -> None:
        """Atomically commit all pending writes, together with ``notes``."""
        manifest = {"notes": self.notes, "tables": self._tables}
        files.create_json_atomically(
            self.spark, self._commit_path(self.version + 1), manifest
        )
        self.version += 1

    def live_folders(self, table: Table) -> list[str]:
        return [
            f"{self.folder}/{name}"
            for names in self._folders(table).values()
            for name in names
        ]

    def unused_folders(self, table: Table) -> list[str]:
        """List the folders of superseded or abandoned writes. Retention is left to the caller."""
        folders = [f"{self.folder}/{table.name}"]
        for _ in range(2 if table.dated_by or table.hashed_by else 1):
            listings = {
                parent: files.list_names(self.spark, parent) for parent in folders
            }
            folders = [
                f"{parent}/{name}" for parent in listings for name in listings[parent]
            ]
        return sorted(set(folders) - set(self.live_folders(table)))

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:012d}.json"

    def _folders(self, table: Table) -> dict[str, list[str]]:
        """Return the live folders of each partition, oldest first."""
        return self._tables.get(table.name, {}).get("folders", {})

    def _read_parts(self, table: Table, partitions: Collection[str]) -> DataFrame:
        selected = [
            folders for p, folders in self._folders(table).items() if p in partitions
        ]
        base_folders = [folders[0] for folders in selected]
        delta_folders = [folder for folders in selected for folder in folders[1:]]
        if not table.key:
            return self._scan(table.schema, base_folders + delta_folders)

        schema = f"{table.schema}, _write int, _live boolean"
        df = self._scan(schema, base_folders)
        if delta_folders:
            # The base write holds most of a partition's data, so it is only filtered, never sorted.
            changes = self._scan(schema, delta_folders)
            key_window = Window.partitionBy(*table.key).orderBy(desc("_write"))
            partitioned = by_size(changes, *table.key)
            latest = partitioned.withColumn("_write", rank().over(key_window)).filter(
                "_write = 1"
            )
            unchanged = lookup_join(
                df, changes.select(*table.key), table.key, "left_anti"
            )
            df = unchanged.select(df.columns).unionByName(latest)
        return df.filter("_live").drop("_write", "_live")

    def _add(
        self,
        table: Table,
        df: DataFrame,
        keys: DataFrame | None = None,
        replaced: Collection[str] = (),
    ) -> DataFrame:
        n_buckets = min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            MAX_HASH_PARTITIONS,
        )
        state = self._tables.get(
            table.name, {"n_hashed": n_buckets, "n_writes": 0, "folders": {}}
        )
        df = df.select(StructType.fromDDL(table.schema).names)
        if table.key:
            df = df.withColumn("_live", lit(True))
            if keys is not None:
                df = df.unionByName(keys.select(*table.key), allowMissingColumns=True)
            df = df.withColumn("_write", lit(state["n_writes"]))
        new_folders = self._store(
            table, df, self._part(table, state), regroup=bool(replaced)
        )

        folders = {
            p: existing for p, existing in state["folders"].items() if p not in replaced
        }
        folders |= {
            p: [*folders.get(p, ()), folder] for p, folder in new_folders.items()
        }
        self._tables[table.name] = state | {
            "n_writes": state["n_writes"] + 1,
            "folders": folders,
        }
        if not table.key:
            return self._scan(table.schema, new_folders.values())
        stored = self._scan(f"{table.schema}, _live boolean", new_folders.values())
        return stored.filter("_live").drop("_live")

    def _part(self, table: Table, state: dict) -> Column | None:
        if table.dated_by:
            return floor(
                unix_date(col(table.dated_by).cast("date")) / table.days_per_part
            )
        if table.hashed_by:
            return pmod(xxhash64(table.hashed_by), lit(state["n_hashed"]))
        return None

    def _store(
        self, table: Table, df: DataFrame, partition_expr: Column | None, regroup: bool
    ) -> dict[str, str]:
        """Write each partition to a new folder and return a mapping of partition to folder."""
        folder = f"{table.name}/{self.version + 1:012d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.folder}/{folder}"
        if partition_expr is None:
            (df.hint("rebalance") if regroup else df).write.parquet(path)
            return {"all": folder}
        df = df.withColumn("part", partition_expr)
        if regroup or table.hashed_by:
            df = range_partition_and_sort(df, "part", table.hashed_by or table.dated_by)
        df.write.partitionBy("part").parquet(path)
        names = files.list_names(self.spark, path)
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}

    def _scan(self, schema: str, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_literal_table(self.spark, [], schema)
        paths = [f"{self.folder}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


def open_journal(
    spark: SparkSession, folder: str, table: Table, seed: Callable[[Journal], object]
) -> Journal:
    """Open a journal, first running ``seed`` and committing its writes if ``table`` is missing."""
    journal = Journal(spark, folder)
    if not journal.has(table):
        seed(journal)
        journal.commit()
    return journal
