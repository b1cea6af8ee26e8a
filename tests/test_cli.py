"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from reelspark.cli import main
from reelspark.plans.registry import JOBS
from tests.support import assert_matches_sql


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_run_writes_tables_and_result(spark, small_dir, root):
    main(
        ["run", "rating_fact", small_dir, "--root", root, "--output", f"{root}/result"]
    )
    for name in ("rating", "result"):
        assert_matches_sql(
            spark.read.parquet(f"{root}/{name}"), small_dir, "rating_fact"
        )


def test_root_option_is_rejected_for_jobs_that_write_no_tables(small_dir, root):
    with pytest.raises(SystemExit):
        main(["run", "user_dim", small_dir, "--root", root])
