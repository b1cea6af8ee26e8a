"""Tests for the daily pipeline's warehouse reads and writes. All rows are synthetic."""

import re
from datetime import datetime

import pytest

from reelspark.plans import daily
from reelspark.plans.dataset import Dataset
from reelspark.warehouse import dimensions, store
from tests.support import assert_rows, write_inputs

NOON = datetime(2024, 3, 1, 12)

# Covers existing and new users and timestamps, a duplicate, a null timestamp and a rejected line.
RATING_LINES = [
    "1,1,4.0,2024-03-01 12:00:00",
    "7,1,3.0,2024-03-10 02:30:00",
    "7,1,3.0,2024-03-10 02:30:00",
    "8,2,,",
    "9,1,x,2024-03-11 00:00:00",
    "2,1,1.0,0001-01-01 00:00:00",
]


def create_daily_dataset(spark, input_dir, rating_lines: list[str]) -> Dataset:
    files = {
        "rating": ["userId,movieId,rating,timestamp", *rating_lines],
        "movie": ["movieId,title,genres", "2,Up (2009),"],
        "metadata": ["id,title,genres", "2,Up,drama"],
        "tag": ["tagId,tag", "2,drama"],
        "request": ["requestId,id,default,genres", "1,8,Yes,"],
    }
    lines = [
        ("a", kind, n, text) for kind in files for n, text in enumerate(files[kind], 1)
    ]
    data_dir = write_inputs(
        input_dir,
        source_lines=lines,
        ratings=[
            (1, 1, 5.0, NOON),
            (1, 1, 5.0, NOON),
            (2, 1, None, None),
            (None, 1, 2.0, NOON),
        ],
        movies=[(1, "Heat (1995)", None)],
        movie_metadata=[(1, "Heat", "crime", "Ann Lee", None, 5, 7.0)],
        tag_names=[(1, "crime")],
    )
    return Dataset(spark, data_dir)


def assert_dimensions_match_fact_table(spark, root: str, n_ratings: int) -> None:
    ratings = store.read_warehouse(spark, root, "rating")
    assert ratings.count() == n_ratings
    users = dimensions.user_dim(ratings).collect()
    assert_rows(store.read_warehouse(spark, root, "users"), users)
    assert_rows(
        store.read_warehouse(spark, root, "time"),
        dimensions.time_dim(ratings).collect(),
    )
    assert_rows(spark.read.parquet(f"{root}/scores/users").select("user_id"), users)


def test_deliveries_add_no_fact_table_scans_on_first_run(
    spark, tmp_path, root, monkeypatch
):
    df_class, fact_scans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_spy(df):
        if any(
            re.match(rf"file:/*{re.escape(root)}/rating/", path)
            for path in df.inputFiles()
        ):
            fact_scans.append(df.columns)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    responses = daily.run_daily_pipeline(
        create_daily_dataset(spark, tmp_path / "day", RATING_LINES), root
    )
    # One scan each for the user and time dimensions, user profiles and requesters' rated movies.
    assert len(fact_scans) == 4, fact_scans
    assert_rows(
        responses.select("user_id", "strategy", "title"), [(8, "known", "Heat")]
    )
    assert_dimensions_match_fact_table(spark, root, 9)


def test_resumes_after_interruption_before_dimension_update(
    spark, tmp_path, root, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    dataset = create_daily_dataset(spark, tmp_path / "day", RATING_LINES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "extend_users", raise_interrupted)
        daily.run_daily_pipeline(dataset, root)
    daily.run_daily_pipeline(dataset, root)
    assert_dimensions_match_fact_table(spark, root, 9)


def test_delivery_without_valid_ratings_appends_no_ratings(spark, tmp_path, root):
    daily.run_daily_pipeline(
        create_daily_dataset(spark, tmp_path / "day", ["9,1,x,2024-03-11 00:00:00"]),
        root,
    )
    assert_dimensions_match_fact_table(spark, root, 4)
