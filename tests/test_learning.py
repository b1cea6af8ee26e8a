"""Tests for ML models: held-out accuracy, label leakage and reuse after saving."""

import pytest

from reelspark.learning import segments
from reelspark.sources.schemas import INPUT_SCHEMAS
from reelspark.sources.tables import create_literal_table
from tests.support import read_rows, collect_sorted_rows, write_inputs


def copy_inputs_with_transform(
    data_dir: str, output_dir, table_name: str, transform
) -> str:
    inputs = {table: read_rows(data_dir, table) for table in INPUT_SCHEMAS}
    return write_inputs(
        output_dir,
        **inputs | {table_name: [transform(*row) for row in inputs[table_name]]}
    )


def test_fewer_distinct_profiles_than_clusters(spark):
    rows = [
        (user, tag, 1.0 + user % 2) for user in range(6) for tag in ("war", "drama")
    ]
    profiles = create_literal_table(
        spark, rows, "user_id bigint, tag string, weight double"
    )
    actual = collect_sorted_rows(segments.cluster_user_tastes(profiles))
    assert [distance for _, _, distance in actual] == [0.0] * 6
    assert len({cluster for _, cluster, _ in actual}) == 2
