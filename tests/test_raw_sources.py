"""Tests for CSV source ingestion. The malformed files are synthetic."""

from datetime import datetime

import pytest

from reelspark.plans.resumable import build_all
from reelspark.session import changed_settings
from reelspark.sources.csv_files import write_source
from reelspark.sources.tables import create_literal_table, read_input
from reelspark.warehouse.quality import QualityError
from reelspark.warehouse.raw_sources import RawSources, read_rejected_lines
from reelspark.warehouse.store import SOURCES, read_warehouse
from tests.support import assert_rows, read_rows, collect_sorted_rows


@pytest.fixture
def load(spark, tmp_path, root):
    """Provide a helper that writes a CSV and returns its valid records and rejection reasons."""

    def write_and_load(
        name: str, lines: list[str], quoted: bool = True, line_sep: str = "\n"
    ) -> tuple:
        (tmp_path / f"{name}.csv").write_bytes(line_sep.join(lines).encode())
        records = RawSources(spark, str(tmp_path), root, quoted)(name)
        return records, dict(
            read_rejected_lines(spark, root).select("line_no", "reason").collect()
        )

    return write_and_load


@pytest.mark.parametrize("name", SOURCES)
def test_csv_round_trip_preserves_values(spark, awkward_dir, root, name):
    write_source(read_input(spark, awkward_dir, name), root, name)
    assert_rows(RawSources(spark, root, root)(name), read_rows(awkward_dir, name))


def test_csv_round_trip_preserves_embedded_newlines(spark, root):
    values = [
        "a\n",
        "\nb",
        "\n",
        ",\n,",
        '"\n"',
        "a\r\nb",
        "a\n7,x,y\n\nb",
        "c\r",
        "",
        None,
    ]
    rows = [(1, title, genres) for title in values for genres in values]
    schema = "movie_id bigint, title string, genres string"
    write_source(create_literal_table(spark, rows, schema).coalesce(1), root, "movies")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_rows(RawSources(spark, root, root)("movies"), rows)


def test_parses_with_and_without_quoting(load):
    lines = ['2,"Beta, The",drama', "3,Gamma", "", '4,"Delta",', "x,NaN,n/a"]
    lines = ["movieId,title,genres", *lines]
    records, rejected = load("movies", lines, line_sep="\r\n")
    assert_rows(
        records, [(2, "Beta, The", "drama"), (3, "Gamma", None), (4, "Delta", None)]
    )
    assert rejected == {4: "blank", 6: "bad_id"}
    records, rejected = load("movies", lines, quoted=False, line_sep="\r\n")
    assert_rows(records, [(3, "Gamma", None), (4, '"Delta"', None)])
    assert rejected == {2: "too_many_fields", 4: "blank", 6: "bad_id"}


def test_columns_are_resolved_by_header_name(load):
    header = "\ufeffcast,id,year,title,genres,title,average_vote,num_votes,director"
    records, rejected = load(
        "movie_metadata", [header, "Ann Lee,7,1999,A,drama,B,6.5,12,Bo Ray"]
    )
    assert_rows(records, [(7, "A", "drama", "Ann Lee", "Bo Ray", 12, 6.5)])
    assert rejected == {}
    with pytest.raises(QualityError, match="unusable header"):
        load("movie_metadata", ["id,title,genres", "7,A,drama"])


def test_only_first_line_is_parsed_as_header(load):
    records, rejected = load(
        "tag_names", ["tagId,tag", "1,tagId", "tagId,tag", "tag,tagId", "2,b"]
    )
    assert_rows(records, [(1, "tagId"), (2, "b")])
    assert rejected == {3: "bad_id", 4: "bad_id"}
    with pytest.raises(QualityError, match="unusable header"):
        load("tag_names", ["1,a", "tagId,tag"])


def test_headers_and_line_numbers_are_per_file(spark, tmp_path, root):
    source_dir = tmp_path / "tag_names.csv"
    source_dir.mkdir()
    for name, content in {
        "a": "tagId,tag\n1,a\nx",
        "b": "tag,tagId\ny\nb,2",
        "c": "",
    }.items():
        (source_dir / name).write_text(content)
    single_partition_conf = {"spark.sql.files.minPartitionNum": "1"}
    with changed_settings(spark, single_partition_conf):
        assert_rows(
            RawSources(spark, str(tmp_path), root)("tag_names"), [(1, "a"), (2, "b")]
        )
    assert_rows(
        read_rejected_lines(spark, root).select("line_no", "line_text"),
        [(3, "x"), (2, "y")],
    )


def test_rejects_ratings_with_extra_or_malformed_fields(load):
    lines = [
        "1,1,4.0,2020-01-02 03:04:05",
        "2,1,3,5,2020-01-02 03:04:05",
        "garbage",
        "3,1,good,",
    ]
    lines = ["userId,movieId,rating,timestamp", *lines, "4,1,,noon", "5,1"]
    records, rejected = load("ratings", lines)
    assert_rows(
        records, [(1, 1, 4.0, datetime(2020, 1, 2, 3, 4, 5)), (5, 1, None, None)]
    )
    assert rejected == {
        3: "too_many_fields",
        4: "bad_id",
        5: "bad_rating",
        6: "bad_time",
    }


def test_unclosed_quote_does_not_affect_other_lines(spark, root, load):
    lines = ["1,A,war", '2,"B,war', '3,"C, The",war', '4,"D,war', "5,E,war"]
    records, rejected = load("movies", ["movieId,title,genres", *lines])
    assert_rows(records.select("movie_id"), [(1,), (3,), (5,)])
    assert rejected == {3: "bad_quoting", 5: "bad_quoting"}
    file, _, text, _, source = collect_sorted_rows(read_rejected_lines(spark, root))[0]
    assert (file.rpartition("/")[2], text, source) == (
        "movies.csv",
        '2,"B,war',
        "movies",
    )


def test_large_file_is_split_and_preserves_line_numbers(spark, load):
    lines = [f'{n},"Title, {n}",war' if n % 1000 else "broken" for n in range(2, 5002)]
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        records, rejected = load("movies", ["movieId,title,genres", *lines])
    assert len(records.inputFiles()) > 3
    assert records.count() == 4995
    assert rejected == dict.fromkeys(range(1000, 5001, 1000), "bad_id")


def test_build_all_respects_quoted_and_strict_options(spark, tmp_path, root):
    contents = {
        "ratings": "userId,movieId,rating,timestamp\n1,1,4.0,2020-01-02 03:04:05",
        "movies": 'movieId,title\n1,"A',
        "movie_metadata": 'id,title,genres,cast,director,num_votes,average_vote\n1,"A,noir,Ann Lee',
        "tag_names": "tagId,tag\n1,war",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_text(content)
    tasks = build_all(spark, str(tmp_path), root, retries=0, quoted=False, strict=True)
    assert_rows(tasks.filter("state = 'failed'").select("task"), [("load_movies",)])
    assert (
        build_all(spark, str(tmp_path), root, quoted=False)
        .filter("state <> 'done'")
        .isEmpty()
    )
    assert_rows(
        read_warehouse(spark, root, "movies").select("title", "meta_id"), [('"A', 1)]
    )
