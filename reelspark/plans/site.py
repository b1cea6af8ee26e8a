"""End-to-end jobs that run the whole site pipeline and write all output under one root."""

import uuid
import warnings
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelspark.plans.daily import ANSWERS_SCHEMA, run_daily_pipeline
from reelspark.plans.dataset import Dataset
from reelspark.plans.resumable import build_all
from reelspark.recommender.store import build_model_report
from reelspark.session import run_concurrently
from reelspark.sources.scratch import resolve_output_root
from reelspark.sources.tables import create_literal_table
from reelspark.warehouse import store
from reelspark.warehouse.deliveries import FILE_KIND_BY_SOURCE
from reelspark.warehouse.quality import QualityError
from reelspark.warehouse.raw_sources import read_rejected_lines


def daily_site_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest deliveries and updates, refresh the model and feed, and serve the logged requests.

    Warns and returns an empty DataFrame if any warehouse table is empty after loading.
    """
    try:
        return run_daily_pipeline(
            Dataset(spark, data_dir), resolve_output_root(spark, root)
        )
    except QualityError as error:
        warnings.warn(f"No model was published. {error}", stacklevel=2)
        return create_literal_table(spark, [], ANSWERS_SCHEMA)


def raw_csv_full_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the warehouse and model from raw CSV lines, with and without quoting.

    Returns the loaded and rejected row counts for each mode.
    """
    data, root = Dataset(spark, data_dir), resolve_output_root(spark, root)
    builds = (
        partial(_build_from_lines, data, root, mode) for mode in ("quoted", "unquoted")
    )
    return reduce(DataFrame.union, run_concurrently(spark, *builds))


def _build_from_lines(data: Dataset, root: str, mode: str) -> DataFrame:
    spark, root = data.spark, f"{root}/{mode}"
    task_states = build_all(
        spark,
        data["source_lines"],
        root,
        quoted=mode == "quoted",
        more_tags=data["tag_names"],
        run=uuid.uuid4().hex,
    )
    rejected_lines = read_rejected_lines(spark, root)
    n_rows = count("*").alias("n_rows")
    rejected_counts = [
        rejected_lines.filter(col("source") == source).agg(
            lit(f"rejected_{kind}"), n_rows
        )
        for source, kind in FILE_KIND_BY_SOURCE.items()
    ]
    table_counts = store.validate_tables(spark, root, list(store.TABLES)).select(
        "table_name", "n_rows"
    )
    report = reduce(DataFrame.union, rejected_counts, table_counts).withColumn(
        "total", lit(None).cast("double")
    )
    if not task_states.filter("task = 'model' AND state = 'done'").isEmpty():
        report = report.union(build_model_report(spark, root))
    return report.select(lit(mode).alias("mode"), "*")
