"""Parse and validate daily deliveries of raw CSV lines, and load their ratings.

A file is identified by ``delivery`` and ``file_kind``. Lines are parsed independently, so one huge
file parallelizes as well as many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from reelspark.functions import csv_lines
from reelspark.operators.joins import skew_join
from reelspark.session import run_concurrently
from reelspark.sources.schemas import INPUT_SCHEMAS
from reelspark.sources.scratch import stage
from reelspark.sources.tables import append, append_missing, write_table

FILE_KEY = ["delivery", "file_kind"]
LINE_KEY = ["delivery", "line_no"]

# The file kind that feeds each warehouse source. A delivery must include all of them.
FILE_KIND_BY_SOURCE = {
    "ratings": "rating",
    "movies": "movie",
    "movie_metadata": "metadata",
    "tag_names": "tag",
}
REQUIRED_KINDS = list(FILE_KIND_BY_SOURCE.values())


def _filter_data_lines(lines: DataFrame, file_kind: str) -> DataFrame:
    return lines.filter((col("file_kind") == file_kind) & (col("line_no") > 1))


def _get_first_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*FILE_KEY).agg(F.min("line_no").alias("line_no"))


def _attach_headers(lines: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Join each line to its file's ``header`` fields, and flag data lines with ``is_body``."""
    headers = lines.join(first_lines, [*FILE_KEY, "line_no"]).select(
        *FILE_KEY,
        col("line_no").alias("header_no"),
        csv_lines.split_unquoted_fields("line_text").alias("header"),
    )
    is_body = col("line_no") > col("header_no")
    return skew_join(lines, stage(headers), FILE_KEY).withColumn("is_body", is_body)


def _is_quoted_record(n_columns: Column | int) -> Column:
    fits_schema = size(csv_lines.split_quoted_fields("line_text")) <= n_columns
    return (
        (col("line_text") != "") & csv_lines.is_well_quoted("line_text") & fits_schema
    )


def read_unquoted(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse all files with quoting disabled, padding short lines with nulls.

    Empty lines and lines with too many fields are skipped. Returns one row per field of each
    valid line, and the number of skipped lines per file.
    """
    with_headers = _attach_headers(lines, _get_first_line_numbers(lines))
    with_fields = with_headers.withColumn(
        "fields", csv_lines.split_unquoted_fields("line_text")
    )
    is_valid = (col("line_text") != "") & (size("fields") <= size("header"))
    cells = posexplode(arrays_zip("header", "fields")).alias("position", "cell")
    fields = (
        with_fields.filter(col("is_body") & is_valid)
        .select(*FILE_KEY, "line_no", cells)
        .select(
            *FILE_KEY,
            "line_no",
            (col("position") + 1).alias("field_no"),
            col("cell.header").alias("column_name"),
            nullif("cell.fields", lit("")).alias("field_value"),
        )
    )
    skipped_counts = with_fields.groupBy(*FILE_KEY).agg(
        count_if(col("is_body") & ~is_valid).alias("n_skipped")
    )
    return fields, skipped_counts


def read_quoted(lines: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """Parse one source's files as quoted CSV. Returns the typed rows and the skipped lines."""
    typed_columns = csv_lines.cast_fields("fields", INPUT_SCHEMAS[source])
    data_lines = _filter_data_lines(lines, FILE_KIND_BY_SOURCE[source])
    is_record = _is_quoted_record(len(typed_columns))
    records = data_lines.filter(is_record).withColumn(
        "fields", csv_lines.quoted_fields("line_text")
    )
    return records.select(*LINE_KEY, *typed_columns), data_lines.filter(
        ~is_record
    ).select(*LINE_KEY, "line_text")


def read_requests(lines: DataFrame) -> DataFrame:
    """Parse logged form submissions. The form allows decimal user ids, which are truncated."""
    with_fields = _filter_data_lines(lines, "request").withColumn(
        "fields", csv_lines.split_unquoted_fields("line_text")
    )
    raw_user_id, use_default, genres = (
        csv_lines.field("fields", position) for position in (1, 2, 3)
    )
    requests = with_fields.filter(size("fields") <= 4).select(
        *LINE_KEY,
        *csv_lines.cast_fields("fields", "request_id bigint"),
        csv_lines.truncate_decimal(raw_user_id).alias("user_id"),
        when(use_default.isin("Yes", "No"), use_default == "Yes").alias("use_default"),
        split(genres, r"\|").alias("genres"),
    )
    return requests.filter("request_id IS NOT NULL")


def read_ratings(lines: DataFrame) -> DataFrame:
    """Parse rating lines and set ``status`` to ``loaded`` or the first validation error."""
    with_fields = _filter_data_lines(lines, "rating").withColumn(
        "fields", csv_lines.split_unquoted_fields("line_text")
    )
    parsed = with_fields.select(
        "*", *csv_lines.cast_fields("fields", INPUT_SCHEMAS["ratings"])
    )

    def is_malformed(position: int, column: str) -> Column:
        return csv_lines.field("fields", position).isNotNull() & isnull(column)

    status = (
        when(col("line_text") == "", "blank")
        .when(size("fields") > 4, "too_many_fields")
        .when(isnull("user_id") | isnull("movie_id"), "bad_id")
        .when(is_malformed(2, "rating"), "bad_rating")
        .when(is_malformed(3, "rated_at"), "bad_time")
        .otherwise("loaded")
    )
    return parsed.withColumn("status", status).drop("file_kind", "fields")


def filter_valid_ratings(rating_lines: DataFrame) -> DataFrame:
    return rating_lines.filter(col("status") == "loaded")


def union_delivered_rows(
    source_df: DataFrame, source: str, lines: DataFrame
) -> DataFrame:
    """Union a warehouse source with its delivered rows: valid ratings, or other rows with an id.

    Delivered ratings keep their ``LINE_KEY``, which ``load_ratings`` uses to identify them.
    """
    if source == "ratings":
        delivered = filter_valid_ratings(read_ratings(lines)).select(
            *source_df.columns, *LINE_KEY
        )
    else:
        delivered = (
            read_quoted(lines, source)[0]
            .drop(*LINE_KEY)
            .filter(isnotnull(source_df.columns[0]))
        )
    return source_df.unionByName(delivered, allowMissingColumns=True)


def load_ratings(
    lines: DataFrame, root: str, is_first: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Append valid rating lines to the ``rating`` table and invalid ones to ``quarantine``.

    Returns all delivered rows in both tables after the load. Each row is stored with its
    ``LINE_KEY``, so the load is idempotent across resent deliveries and interrupted runs.

    Set ``is_first`` if ``rating`` was just written without deliveries, to skip checking it for
    rows that are already loaded.
    """
    parsed = stage(read_ratings(lines))
    valid = filter_valid_ratings(parsed).select(
        *StructType.fromDDL(INPUT_SCHEMAS["ratings"]).names, *LINE_KEY
    )
    invalid = parsed.filter(col("status") != "loaded").select(
        *LINE_KEY, "status", "line_text"
    )

    def load_valid_ratings() -> DataFrame:
        if not is_first:
            return append_missing(valid, root, "rating", LINE_KEY)
        append(valid.write, f"{root}/rating")
        return valid

    ratings, quarantine = run_concurrently(
        lines.sparkSession,
        load_valid_ratings,
        lambda: append_missing(invalid, root, "quarantine", LINE_KEY),
    )
    return ratings.filter("delivery IS NOT NULL"), quarantine


def build_gate_report(lines: DataFrame) -> DataFrame:
    """Build the quality gate report, with one row per delivery and required file.

    A file has ``passed`` if it contains a valid record. A delivery is ``released`` if all of its
    required files pass.
    """
    first_lines = stage(_get_first_line_numbers(lines))
    required_lines = _attach_headers(
        lines.filter(col("file_kind").isin(REQUIRED_KINDS)), first_lines
    )
    n_columns = size("header")
    file_stats = required_lines.groupBy(*FILE_KEY).agg(
        F.max(n_columns).alias("n_columns"),
        count_if("is_body").alias("n_lines"),
        count_if(col("is_body") & _is_quoted_record(n_columns)).alias("n_records"),
    )
    file_kinds = explode(lit(REQUIRED_KINDS))
    expected_files = (
        first_lines.select("delivery").distinct().withColumn("file_kind", file_kinds)
    )
    return (
        expected_files.join(file_stats, FILE_KEY, "left")
        .fillna(0)
        .withColumn("passed", col("n_records") > 0)
        .withColumn("released", expr("bool_and(passed) OVER (PARTITION BY delivery)"))
    )


def release_deliveries(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``gate_report`` table and the lines of the deliveries that passed."""
    report = write_table(build_gate_report(lines), root, "gate_report")
    released_deliveries = report.filter("released").select("delivery").distinct()
    released_lines = skew_join(lines, released_deliveries, "delivery", "left_semi")
    return report, write_table(released_lines, root, "released_lines")
