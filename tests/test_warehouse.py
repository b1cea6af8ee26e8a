"""Tests for building, resuming and refreshing the persisted warehouse."""

import re
from pathlib import Path

import pytest

from reelspark.plans import content, deliveries, resumable, warehouse
from reelspark.plans.dataset import Dataset
from reelspark.plans.registry import JOBS
from reelspark.recommender import model
from reelspark.recommender.incremental import LISTS, PROFILES
from reelspark.recommender.store import read_model_table
from reelspark.sources.csv_files import write_source
from reelspark.sources.journal import Journal
from reelspark.sources.schemas import METADATA_COLUMNS
from reelspark.warehouse import deliveries as delivered
from reelspark.warehouse.catalogue import link_metadata
from reelspark.warehouse.quality import QualityError
from reelspark.warehouse.refresh import LINKED_MOVIES
from reelspark.warehouse.store import (
    SOURCES,
    WarehouseLoader,
    build_warehouse,
    read_warehouse,
)
from tests.awkward import generate_edge_case_inputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    edit_distance,
    expected_rows,
    read_rows,
    collect_sorted_rows,
    write_inputs,
)


def export_sources(spark, data_dir: str, output_dir: str, source_names=SOURCES) -> str:
    for name in source_names:
        write_source(Dataset(spark, data_dir)[name], output_dir, name)
    return output_dir


def test_list_encoding_preserves_order_and_duplicates(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        tag_names=[(1, "action"), (3, "drama"), (9, "drama")],
        movies=[(i, f"{title} (1999)", "War") for i, title in enumerate("ABCD")],
        movie_metadata=[
            (8, "A", "action", None, None, 1, 1.0),
            (
                7,
                "A",
                "drama, tv movie,action, drama",
                "Bo Ray, Ann Lee",
                " Cy Fox, Di Orr",
                5,
                6.5,
            ),
            (5, "B", "noir", "Ann Lee ", None, None, None),
            (6, "C", None, "", "", 0, 0.0),
        ],
    )
    expected = [
        (0, "A", 7, "3|1129|1|3", "1|0", " Cy Fox|Di Orr", 5, 6.5),
        (1, "B", 5, "", "0", None, None, None),
        (2, "C", 6, None, "", "", 0, 0.0),
        (3, "D", *[None] * 6),
    ]
    assert_rows(warehouse.movie_dim(spark, data_dir), expected)
    with pytest.raises(QualityError, match="noir"):
        warehouse.movie_dim(spark, data_dir, strict=True)


def test_rebuild_overwrites_all_tables(spark, small_dir, awkward_dir, root):
    warehouse.warehouse_build(spark, small_dir, root)
    warehouse.warehouse_build(spark, awkward_dir, root)
    queries = {
        "users": "user_dim",
        "time": "time_dim",
        "tags": "tag_dim",
        "actors": "actor_dim",
    }
    for table, query_name in (queries | {"rating": "rating_fact"}).items():
        assert_matches_sql(read_warehouse(spark, root, table), awkward_dir, query_name)
    assert_matches_sql(
        spark.read.parquet(f"{root}/unknown_genres"), awkward_dir, "unknown_genres"
    )
    declared_dtypes = read_warehouse(spark, root, "movies").dtypes
    assert spark.read.parquet(f"{root}/movies").dtypes == declared_dtypes


def test_build_respects_movie_limit(spark, awkward_dir, root):
    build_warehouse(
        spark, export_sources(spark, awkward_dir, f"{root}/in"), root, movie_limit=3
    )
    assert_rows(
        read_warehouse(spark, root, "movies").select("movie_id"), [(-2,), (-1,), (0,)]
    )


def test_strict_build_raises_on_empty_tables(spark, empty_dir, root):
    with pytest.raises(QualityError, match="actors, movies, rating, time, users"):
        build_warehouse(
            spark, export_sources(spark, empty_dir, f"{root}/in"), root, strict=True
        )


def test_resumed_build_reruns_only_unfinished_tasks(
    spark, small_dir, root, monkeypatch
):
    src_dir = export_sources(spark, small_dir, f"{root}/in")
    load = WarehouseLoader.load
    calls = []

    def flaky_load(loader, name):
        calls.append(name)
        if name == "actors":
            spark.range(1).write.mode("overwrite").parquet(f"{root}/actors")
            raise OSError("stopped halfway")
        if name == "tags" and calls.count(name) < 3:
            raise OSError("passing trouble")
        return load(loader, name)

    with monkeypatch.context() as patch:
        patch.setattr(WarehouseLoader, "load", flaky_load)
        first_run = collect_sorted_rows(resumable.build_all(spark, src_dir, root))
    unfinished = {task: state for task, state, *_ in first_run if state != "done"}
    assert unfinished == {
        "load_actors": "failed",
        "check_actors": "blocked",
        "model": "blocked",
    }
    assert calls.count("actors") == 4
    assert not Path(root, "user_profile").exists()

    original_movie_files = sorted(Path(root, "movies").iterdir())
    second_run = collect_sorted_rows(resumable.build_all(spark, src_dir, root))
    assert {task for task, _, attempt, _ in second_run if attempt == 2} == set(
        unfinished
    )
    assert sorted(Path(root, "movies").iterdir()) == original_movie_files
    assert_matches_sql(read_warehouse(spark, root, "actors"), small_dir, "actor_dim")
    for name in ("movie_profile", "user_profile", "movie_tfidf"):
        assert_matches_sql(read_model_table(spark, root, name), small_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "rating_fact",
        "model_build",
        "metadata_upsert",
        "actor_dim_extend",
        "rating_delivery_load",
        "current_ratings_merge",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, root, name):
    JOBS[name](spark, awkward_dir, root)
    assert_matches_sql(JOBS[name](spark, awkward_dir, root), awkward_dir, name)


def test_rerun_completes_partial_rating_load(spark, awkward_dir, root):
    lines_df = Dataset(spark, awkward_dir)["source_lines"]
    delivered.load_ratings(lines_df.filter("line_no % 2 = 0"), root)
    result_df = deliveries.rating_delivery_load(spark, awkward_dir, root)
    assert_matches_sql(result_df, awkward_dir, "rating_delivery_load")
    quarantined_rows = collect_sorted_rows(spark.read.parquet(f"{root}/quarantine"))
    assert ("a", 9, "too_many_fields", "3,1,4,x,y") in quarantined_rows


def test_rating_fact_contains_loaded_deliveries_exactly_once(spark, awkward_dir, root):
    lines = expected_rows(awkward_dir, "rating_delivery_load")
    expected = read_rows(awkward_dir, "ratings") + [
        row[3:] for row in lines if row[2] == "loaded"
    ]
    for overwrite_job in ("rating_fact", "rating_fact", "warehouse_with_deliveries"):
        JOBS[overwrite_job](spark, awkward_dir, root)
        deliveries.rating_delivery_load(spark, awkward_dir, root)
        assert_rows(read_warehouse(spark, root, "rating"), expected)


def test_rerun_completes_partial_actor_dim_with_stable_ids(spark, awkward_dir, root):
    expected_df = warehouse.actor_dim_extend(spark, awkward_dir)
    expected_df.filter("NOT is_new OR actor_id % 2 = 0").write.parquet(f"{root}/actors")
    assert_rows(
        warehouse.actor_dim_extend(spark, awkward_dir, root), expected_df.collect()
    )


def test_delivery_jobs_write_side_outputs(spark, awkward_dir, root):
    deliveries.delivery_quality_gate(spark, awkward_dir, root)
    deliveries.csv_read_quoted(spark, awkward_dir, root)
    deliveries.csv_read_unquoted(spark, awkward_dir, root)
    deliveries.request_log_load(spark, awkward_dir, root)

    def read_output(name: str):
        return spark.read.parquet(f"{root}/{name}")

    lines = read_rows(awkward_dir, "source_lines")
    assert_rows(
        read_output("released_lines"), [line for line in lines if line[0] == "a"]
    )
    skipped = ['3,"open', '4,mid"dle', '5,"a"b', "6,,,,,,,", ""]
    assert_rows(
        read_output("skipped_lines").select("line_text"), [(text,) for text in skipped]
    )
    counts_df = (
        read_output("skipped_line_counts").filter("delivery = 'b'").drop("delivery")
    )
    assert_rows(counts_df, [("rating", 1), ("movie", 0), ("tag", 1)])
    assert read_output("requests").filter("request_id = 1").first().genres == [
        "war",
        "drama",
    ]


def test_movie_refresh_matches_full_rebuild(spark, awkward_dir, root):
    assert not warehouse.movie_dim_refresh(spark, awkward_dir, root).isEmpty()
    metadata_df = warehouse.metadata_upsert(spark, awkward_dir).select(METADATA_COLUMNS)
    rebuilt_df = link_metadata(Dataset(spark, awkward_dir).titles, metadata_df)
    refreshed_df = Journal(spark, f"{root}/linked_movies").read(LINKED_MOVIES)
    assert_rows(refreshed_df.select(rebuilt_df.columns), rebuilt_df.collect())
    assert warehouse.movie_dim_refresh(spark, awkward_dir, root).isEmpty()


def test_profile_refresh_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir, root
):
    content.user_profile_refresh(spark, awkward_dir, root)
    assert content.user_profile_refresh(spark, awkward_dir, root).isEmpty()
    dataset = Dataset(spark, awkward_dir)
    new_ratings_df = delivered.filter_valid_ratings(
        delivered.read_ratings(dataset["source_lines"])
    )
    all_ratings_df = dataset["ratings"].unionByName(
        new_ratings_df, allowMissingColumns=True
    )
    rebuilt_df = model.user_profile(
        model.rating_matrix(all_ratings_df), dataset.movie_profile
    )
    assert_rows(
        Journal(spark, f"{root}/refreshed_profiles").read(PROFILES),
        rebuilt_df.collect(),
    )


def test_warehouse_loads_only_released_deliveries(spark, awkward_dir, tmp_path, root):
    inputs = generate_edge_case_inputs()
    lines = expected_rows(awkward_dir, "rating_delivery_load")
    records = expected_rows(awkward_dir, "csv_read_quoted")
    inputs["ratings"] += [
        line[3:] for line in lines if line[0] == "a" and line[2] == "loaded"
    ]
    inputs["movie_metadata"] += [
        record[2:] for record in records if record[2] is not None
    ]
    inputs["movies"] += [(1, "Beta, The (1996)", "drama"), (2, "Gamma", None)]
    inputs["tag_names"] += [(1, "NaN")]
    rebuilt_dir = write_inputs(tmp_path / "all", **inputs)
    report_df = deliveries.warehouse_with_deliveries(spark, awkward_dir, root)
    assert_matches_sql(report_df, rebuilt_dir, "warehouse_build")
    assert_matches_sql(
        read_warehouse(spark, root, "rating"), rebuilt_dir, "rating_fact"
    )
    movies_df = read_warehouse(spark, root, "movies").select(
        "movie_id", "title", "meta_id"
    )
    assert_rows(movies_df, [row[:3] for row in expected_rows(rebuilt_dir, "catalogue")])


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_fuzzy_matches_equal_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def normalize(title: str | None) -> str:
        article_first = re.sub(
            r"(?s)\A(.*), (the|an|a)\Z", r"\2\1", (title or "").lower()
        )
        return "".join(
            char for char in article_first if char.isalpha() or char.isdecimal()
        )

    metadata = read_rows(data_dir, "movie_metadata")
    candidates = [
        (normalize(title), meta_id)
        for meta_id, title, *_ in metadata
        if normalize(title)
    ]
    expected = []
    for movie_id, title, linked_id, *_ in expected_rows(data_dir, "catalogue"):
        if linked_id is None and normalize(title):
            distance, meta_id = min(
                (edit_distance(normalize(title), t), i) for t, i in candidates
            )
            expected += [(movie_id, meta_id, distance)] * (distance <= 2)
    assert {row[2] for row in expected} >= {0, 1}
    assert_rows(warehouse.fuzzy_title_match(spark, data_dir), expected)
