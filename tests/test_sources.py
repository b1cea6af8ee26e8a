"""Tests for scratch storage and atomic journal commits."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from reelspark.sources import journal as journal_module
from reelspark.sources.journal import Journal, Table
from reelspark.sources.scratch import get_shared_folder, stage
from reelspark.sources.tables import create_literal_table
from tests.support import assert_rows

KEYED_TABLE = Table("keyed", "id int, value string", key=("id",))
DATE_PARTITIONED_TABLE = Table("dated", "at timestamp_ntz, value string", dated_by="at")
HASH_PARTITIONED_TABLE = Table(
    "hashed", "id int, value string", key=("id",), hashed_by="id"
)


def write_rows(journal: Journal, table: Table, *rows: tuple, keys=None) -> None:
    journal.write(table, create_literal_table(journal.spark, rows, table.schema), keys)


def test_stage_writes_to_shared_folder(spark):
    staged = stage(spark.range(3))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in staged.inputFiles()
    )
    assert_rows(staged, [(0,), (1,), (2,)])


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=mock_context))


def test_writes_become_visible_atomically_on_commit(spark, root):
    writer = Journal(spark, root)
    write_rows(writer, KEYED_TABLE, (1, "a"))
    write_rows(writer, DATE_PARTITIONED_TABLE, (datetime(2024, 1, 1), "b"))
    assert [
        Journal(spark, root).read(table).count()
        for table in (KEYED_TABLE, DATE_PARTITIONED_TABLE)
    ] == [0, 0]
    writer.commit()
    assert [
        Journal(spark, root).read(table).count()
        for table in (KEYED_TABLE, DATE_PARTITIONED_TABLE)
    ] == [1, 1]


def test_failed_overwrite_preserves_existing_rows(spark, root):
    writer = Journal(spark, root)
    write_rows(writer, KEYED_TABLE, (1, "old"))
    writer.commit()
    fail_on_last_row_expr = "if(id < 7, 'new', raise_error('lost')) AS value"
    failing_df = spark.range(8).selectExpr("int(id) AS id", fail_on_last_row_expr)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        writer.overwrite(KEYED_TABLE, failing_df)
    assert_rows(Journal(spark, root).read(KEYED_TABLE), [(1, "old")])
    writer.commit()
    assert_rows(Journal(spark, root).read(KEYED_TABLE), [(1, "old")])


def test_second_concurrent_writer_fails_to_commit(spark, root):
    first_writer = Journal(spark, root)
    second_writer = Journal(spark, root)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_compaction_preserves_upserts_and_deletes(spark, root, monkeypatch):
    monkeypatch.setattr(journal_module, "MAX_WRITES", 3)
    writer = Journal(spark, root)
    write_rows(writer, KEYED_TABLE, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"))
    write_rows(
        writer,
        KEYED_TABLE,
        (1, "f"),
        keys=create_literal_table(spark, [(1,), (2,), (3,)], "id int"),
    )
    for value in "ghi":
        write_rows(writer, KEYED_TABLE, (3, value), (3, value))
    writer.commit()
    assert_rows(
        Journal(spark, root).read(KEYED_TABLE), [(1, "f"), (3, "i"), (3, "i"), (4, "e")]
    )
    assert len(writer.unused_folders(KEYED_TABLE)) == 3
    assert all(Path(folder).is_dir() for folder in writer.unused_folders(KEYED_TABLE))


def test_read_prunes_date_partitions(spark, root):
    writer = Journal(spark, root)
    days = [datetime(1969, 12, 31, 23), datetime(2024, 1, 1), datetime(2024, 1, 2)]
    write_rows(writer, DATE_PARTITIONED_TABLE, *((day, "first") for day in days))
    write_rows(writer, DATE_PARTITIONED_TABLE, (days[0], "second"))
    pruned_df = writer.read(DATE_PARTITIONED_TABLE, [-1])
    assert_rows(pruned_df, [(days[0], "first"), (days[0], "second")])
    assert len(pruned_df.inputFiles()) == 2


def test_key_lookup_prunes_hash_partitions(spark, root):
    writer = Journal(spark, root)
    write_rows(writer, HASH_PARTITIONED_TABLE, *((n, "old") for n in range(200)))
    write_rows(writer, HASH_PARTITIONED_TABLE, (7, "new"))
    pruned_df = writer.read_around(
        HASH_PARTITIONED_TABLE, create_literal_table(spark, [(7,)], "id int")
    )
    assert_rows(pruned_df.filter("id = 7"), [(7, "new")])
    assert len({Path(file).parent.name for file in pruned_df.inputFiles()}) == 1
    assert len(writer.live_folders(HASH_PARTITIONED_TABLE)) == 9


def test_compaction_bounds_live_folders_across_appends(spark, root):
    writer = Journal(spark, root)
    rows = [(datetime(2024, 1, 1), str(n)) for n in range(50)]
    write_rows(writer, DATE_PARTITIONED_TABLE, (datetime(2023, 1, 1), "settled"))
    initial_folders = writer.live_folders(DATE_PARTITIONED_TABLE)
    for row in rows:
        write_rows(writer, DATE_PARTITIONED_TABLE, row)
        writer.commit()
        assert (
            len(writer.live_folders(DATE_PARTITIONED_TABLE))
            <= 1 + journal_module.MAX_WRITES
        )
    reader = Journal(spark, root, since=48)
    assert set(initial_folders) < set(reader.live_folders(DATE_PARTITIONED_TABLE))
    assert_rows(
        reader.read(DATE_PARTITIONED_TABLE), [*rows, (datetime(2023, 1, 1), "settled")]
    )
