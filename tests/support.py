"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelspark.plans.expected import build_expected_sql
from reelspark.sources.schemas import INPUT_SCHEMAS


def write_input(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the named input."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(data_dir: Path, **inputs: list[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted inputs are empty."""
    for name in INPUT_SCHEMAS:
        write_input(data_dir / f"{name}.parquet", name, inputs.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the inputs in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def expected_rows(data_dir: str, name: str) -> list[tuple]:
    return run_sql(data_dir, build_expected_sql(name))[1]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign two results."""
    return repr([None if isinstance(value, float) else value for value in row]), repr(
        row
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, with a 1e-9 float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    columns, rows = run_sql(data_dir, build_expected_sql(name))
    assert df.columns == columns
    assert_rows(df, rows)


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no cross joins or row-at-a-time Python UDFs.

    This includes cross joins introduced by the optimiser.
    """
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, plan


def collect_shuffle_metric(df: DataFrame, metric_name: str) -> list[int]:
    """Execute ``df`` and return the named metric for each shuffle, last shuffle first."""

    def collect_metrics(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_metrics(node.plan())
        node_metrics = (
            [node.metrics().apply(metric_name).value()]
            if node.nodeName() == "Exchange"
            else []
        )
        children = map(node.children().apply, range(node.children().size()))
        return node_metrics + [
            value for child in children for value in collect_metrics(child)
        ]

    df.collect()
    return collect_metrics(df._jdf.queryExecution().executedPlan().executedPlan())


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]
