"""Tests for the end-to-end site jobs, and helpers for jobs that share a storage root."""

import csv
import inspect
import re
from collections import Counter
from datetime import datetime
from itertools import groupby
from pathlib import Path

import pytest

from reelspark.plans import site
from reelspark.plans.daily import run_daily_pipeline
from reelspark.plans.dataset import Dataset
from reelspark.plans.registry import JOBS
from reelspark.warehouse.quality import QualityError
from reelspark.warehouse.raw_sources import UnusableHeaderWarning
from tests.awkward import generate_edge_case_inputs
from tests.support import assert_rows, expected_rows, write_inputs

REQUIRED_SOURCE_FIELDS = {
    "rating": ("ratings", "userId:id movieId:id rating:number timestamp:time"),
    "movie": ("movies", "movieId:id title:text"),
    "metadata": (
        "movie_metadata",
        "id:id title:text genres:text cast:text director:text num_votes:count average_vote:number",
    ),
    "tag": ("tag_names", "tagId:id tag:text"),
}


def split(line: str, quoted: bool) -> list[str] | None:
    if not quoted:
        return line.split(",")
    is_valid = re.fullmatch('(("([^"]|"")*"|[^",]*),)+', f"{line},")
    return next(csv.reader([line])) if is_valid else None


def try_cast(text: str, field_type: str):
    parsers = {
        "id": (r"[0-9]{1,18}", int),
        "count": (r"[0-9]{1,18}", int),
        "number": (r"[0-9]{1,18}(\.[0-9]+)?", float),
        "time": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat),
        "text": (r".+", str),
    }
    pattern, convert = parsers[field_type]
    try:
        return convert(text) if re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def parse_record(kind: str, header: list | None, fields: list | None) -> tuple | None:
    schema = dict(
        column.split(":") for column in REQUIRED_SOURCE_FIELDS[kind][1].split()
    )
    if (
        not header
        or not fields
        or len(fields) > len(header)
        or not set(header) >= schema.keys()
    ):
        return None
    raw_values = {
        name: (fields + [""] * len(header))[header.index(name)] for name in schema
    }
    values = {name: try_cast(text, schema[name]) for name, text in raw_values.items()}
    non_empty_rating_columns = [
        name for name in schema if raw_values[name] and kind == "rating"
    ]
    required = non_empty_rating_columns + [
        name for name in schema if schema[name] == "id"
    ]
    if all(values[name] is not None for name in required):
        return *values.values(), *[None] * (kind == "movie")
    return None


def expected_full_build(
    folder: Path, lines: list[tuple], tags: list[tuple]
) -> list[tuple]:
    expected = []
    for mode in ("quoted", "unquoted"):
        inputs, n_rejected = {"tag_names": list(tags)}, Counter()
        for (_, kind), file_lines in groupby(sorted(lines), lambda line: line[:2]):
            header, *data_rows = (
                split(line[3], mode == "quoted") for line in file_lines
            )
            for fields in data_rows if kind in REQUIRED_SOURCE_FIELDS else ():
                record = parse_record(kind, header, fields)
                inputs.setdefault(REQUIRED_SOURCE_FIELDS[kind][0], []).extend(
                    [record] if record else []
                )
                n_rejected[kind] += not record
        data_dir = write_inputs(folder / mode, **inputs)
        tables = expected_rows(data_dir, "warehouse_build")
        expected += [
            (mode, f"rejected_{kind}", n_rejected[kind], None)
            for kind in REQUIRED_SOURCE_FIELDS
        ]
        expected += [(mode, name, n_rows, None) for name, n_rows, *_ in tables]
        if all(table[-1] for table in tables):
            expected += [(mode, *row) for row in expected_rows(data_dir, "model_build")]
    return expected


def test_full_build_from_raw_csv(spark, tmp_path, root):
    inputs = generate_edge_case_inputs()
    files = {
        "metadata": [
            "x,cast,director,num_votes,average_vote,genres,title,id",
            ",A,,,,war,Gamma,5",
        ],
        "movie": ["title,movieId", "Other,3"],
        "tag": ["tag_id,tag", "7,x"],
        "rating": ['userId,movieId,rating,timestamp,"note', "5,2,4.0"],
    }
    lines = [
        ("z", kind, n, text) for kind in files for n, text in enumerate(files[kind], 1)
    ]
    lines = lines + inputs["source_lines"]
    tags = inputs["tag_names"]
    data_dir = write_inputs(tmp_path / "raw", source_lines=lines, tag_names=tags)
    with pytest.warns(UnusableHeaderWarning):
        report = site.raw_csv_full_build(spark, data_dir, root)
    assert_rows(report, expected_full_build(tmp_path, lines, tags))
    assert report.filter("table_name = 'scores' AND total > 0").count() == 2


def test_full_build_with_empty_input_publishes_no_model(
    spark, empty_dir, tmp_path, root
):
    report = site.raw_csv_full_build(spark, empty_dir, root)
    assert_rows(report, expected_full_build(tmp_path, [], []))
    assert not list(Path(root).glob("*/user_profile"))


def expected_daily_answers(
    edge_case_dir: str, folder: Path
) -> tuple[dict, list[tuple]]:
    """Return the edge-case inputs with added requests, and the expected responses.

    The requests are added to the only released delivery in the inputs.
    """
    inputs = generate_edge_case_inputs()
    request_lines = [
        "requestId,id,default,genres",
        "1,77,Yes,",
        "1,500,No,war|drama",
        "2,,,",
        "3,1.9,No,",
    ]
    inputs["source_lines"] += [
        ("a", "request", n, text) for n, text in enumerate(request_lines, 1)
    ]

    merged = generate_edge_case_inputs()
    rating_lines = expected_rows(edge_case_dir, "rating_delivery_load")
    records = expected_rows(edge_case_dir, "csv_read_quoted")
    merged["ratings"] += [
        line[3:] for line in rating_lines if line[0] == "a" and line[2] == "loaded"
    ]
    merged["movie_metadata"] += [
        record[2:] for record in records if record[2] is not None
    ]
    merged["movies"] += [(1, "Beta, The (1996)", "drama"), (2, "Gamma", None)]
    merged["tag_names"] += [(1, "NaN")]
    upserted = expected_rows(
        write_inputs(folder / "extended", **merged), "metadata_upsert"
    )
    merged["movie_metadata"] = [row[:7] for row in upserted]
    requests = [
        (77, True, None),
        (500, False, ["war", "drama"]),
        (None, None, None),
        (1, False, None),
    ]
    merged["requests"] = [
        (n, datetime(2024, 1, 1), *row) for n, row in enumerate(requests, 2)
    ]
    responses = expected_rows(
        write_inputs(folder / "whole", **merged), "serve_requests"
    )
    return inputs, [
        ("a", n, rank, int(request_lines[n - 1][0]), *rest)
        for n, rank, *rest in responses
    ]


def test_failed_quality_check_aborts_daily_pipeline(spark, empty_dir, root):
    with pytest.raises(QualityError, match="rating"):
        run_daily_pipeline(Dataset(spark, empty_dir), root)
    assert not Path(root, "user_profile").exists()


JOBS_WITH_STORAGE = [
    name for name, job in JOBS.items() if "root" in inspect.signature(job).parameters
]

# These jobs add actors from deliveries to the dimension that ``actor_dim_extend`` would then extend.
JOBS_WITH_DELIVERED_ACTORS = ["daily_site_run", "warehouse_with_deliveries"]
