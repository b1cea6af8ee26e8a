"""Parse warehouse sources from raw CSV, mapping columns by header and quarantining invalid lines."""

import logging
import warnings
from collections import defaultdict
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from reelspark.functions import csv_lines
from reelspark.operators.joins import skew_join
from reelspark.sources import csv_files
from reelspark.sources.schemas import INPUT_SCHEMAS
from reelspark.sources.scratch import stage
from reelspark.sources.tables import create_literal_table, read_table, write_table
from reelspark.warehouse.deliveries import FILE_KIND_BY_SOURCE
from reelspark.warehouse.quality import QualityError

_log = logging.getLogger(__name__)

# Upstream CSV header names, where they differ from the warehouse column names.
CSV_HEADER_BY_COLUMN = {
    "user_id": "userId",
    "movie_id": "movieId",
    "rated_at": "timestamp",
    "meta_id": "id",
    "cast_names": "cast",
    "tag_id": "tagId",
}

# The warehouse does not use the rating site's own genres.
_OPTIONAL_COLUMNS = {("movies", "genres")}

# A line is rejected if one of these values is malformed. Other malformed non-id values become null.
_REJECT_REASONS = {"rating": "bad_rating", "rated_at": "bad_time"}

_FILE_LAYOUT_SCHEMA = (
    "file string, header_no bigint, is_torn boolean, width int, places array<int>, "
    "is_usable boolean"
)
_REJECTED_SCHEMA = "file string, line_no bigint, line_text string, reason string"


class UnusableHeaderWarning(UserWarning):
    """All lines of a delivered file were rejected because its header lacks a required column."""


class RawSources:
    """Reads each source's valid records by name, and writes invalid lines to ``rejected_lines``.

    ``sources`` is a directory of ``<name>.csv`` files or a table of delivered lines. Files in a
    directory are full exports: they may also use warehouse column names and any value format that
    Spark can cast, and an unusable header fails the load. Delivered lines must follow the upstream
    format, and a file with an unusable header only causes a warning.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: str | DataFrame,
        root: str,
        quoted: bool = True,
    ):
        self._spark = spark
        self._sources = sources
        self._exported = isinstance(sources, str)
        self._root = root
        self._quoted = quoted
        self._records: dict[str, DataFrame] = {}
        self._parsing = defaultdict(Lock)

    def __call__(self, source: str) -> DataFrame:
        """Return a source's valid records, parsing it only once even with concurrent callers."""
        with self._parsing[source]:
            if source not in self._records:
                lines, n_files = self._lines(source)
                validated = stage(self._judge(lines, source))
                self._set_aside(validated, source, n_files)
                self._records[source] = validated.filter("reason IS NULL").select(
                    "record.*"
                )
            return self._records[source]

    def _set_aside(self, validated: DataFrame, source: str, n_headers: int) -> None:
        """Write the rejected lines, excluding headers, which always fail the numeric id check."""
        n_rejected = validated.filter("reason IS NOT NULL").count() - n_headers
        if n_rejected:
            _log.warning("Rejected %d lines of %s", n_rejected, source)
            numbered = (
                validated
                if "line_no" in validated.columns
                else csv_files.add_line_numbers(validated)
            )
            rejected = numbered.filter("reason IS NOT NULL AND line_no > header_no")
            rejected = rejected.select(StructType.fromDDL(_REJECTED_SCHEMA).names)
        else:
            rejected = create_literal_table(self._spark, [], _REJECTED_SCHEMA)
        write_table(rejected, self._root, f"rejected_lines/source={source}")

    def _lines(self, source: str) -> tuple[DataFrame, int]:
        """Return the lines with their file's ``_FILE_LAYOUT_SCHEMA`` columns, and the file count."""
        if self._exported:
            lines = csv_files.read_lines(
                self._spark, csv_files.get_source_path(self._sources, source)
            )
            key_column = StructType.fromDDL(INPUT_SCHEMAS[source]).names[0]
            headers = csv_files.find_headers(lines, self._spellings(key_column))
            headers = headers.withColumn("line_no", lit(1))
        else:
            lines = self._sources.filter(
                col("file_kind") == FILE_KIND_BY_SOURCE[source]
            )
            lines = lines.select(col("delivery").alias("file"), "line_no", "line_text")
            first_lines = lines.groupBy("file").agg(F.min("line_no").alias("line_no"))
            headers = lines.join(first_lines, ["file", "line_no"]).withColumn(
                "is_torn", lit(False)
            )
        layouts = self._layouts(headers, source).collect()
        if unusable_files := sorted(
            layout.file for layout in layouts if not layout.is_usable
        ):
            message = f"{len(unusable_files)} files of {source} have an unusable header: {unusable_files[:5]}"
            if self._exported:
                raise QualityError(message)
            warnings.warn(message, UnusableHeaderWarning, stacklevel=2)
        if self._quoted and any(layout.is_torn for layout in layouts):
            lines = csv_files.assemble_records(lines)
        if self._exported:
            lines = lines.withColumn(
                "line_text", csv_lines.strip_carriage_return("line_text")
            )
        return skew_join(
            lines,
            create_literal_table(self._spark, layouts, _FILE_LAYOUT_SCHEMA),
            "file",
        ), len(layouts)

    def _spellings(self, column: str) -> list[str]:
        return [
            CSV_HEADER_BY_COLUMN.get(column, column),
            *[column] * (self._exported and column in CSV_HEADER_BY_COLUMN),
        ]

    def _layouts(self, headers: DataFrame, source: str) -> DataFrame:
        """Parse the headers into one ``_FILE_LAYOUT_SCHEMA`` row per file."""

        def find_column_index(column: str) -> Column:
            positions = (
                array_position("names", alias) for alias in self._spellings(column)
            )
            return (
                coalesce(*(nullif(position, lit(0)) for position in positions)).cast(
                    "int"
                )
                - 1
            )

        column_indices = {
            column: find_column_index(column)
            for column in StructType.fromDDL(INPUT_SCHEMAS[source]).names
        }
        required_indices = [
            index
            for column, index in column_indices.items()
            if (source, column) not in _OPTIONAL_COLUMNS
        ]
        return headers.withColumn(
            "names", transform(self._fields(), self._value)
        ).select(
            "file",
            col("line_no").alias("header_no"),
            "is_torn",
            array_size("names").alias("width"),
            array(*column_indices.values()).alias("places"),
            forall(array(*required_indices), isnotnull).alias("is_usable"),
        )

    def _judge(self, lines: DataFrame, source: str) -> DataFrame:
        """Parse each line into a typed ``record``. Invalid lines get a ``reason`` and keep their text."""
        schema = StructType.fromDDL(INPUT_SCHEMAS[source])
        lineage_columns = lines.drop(
            "line_text", "is_torn", "width", "places", "is_usable"
        ).columns
        structural_error = (
            when(~col("is_usable"), "unusable_header")
            .when(col("line_text") == "", "blank")
            .when(isnull("fields"), "bad_quoting")
            .when(size("fields") > col("width"), "too_many_fields")
        )
        raw_values = [
            self._value(get("fields", get("places", index))).alias(column)
            for index, column in enumerate(schema.names)
        ]
        with_fields = lines.withColumn("fields", self._fields())
        with_fields = with_fields.select(
            *lineage_columns, "line_text", structural_error.alias("reason"), *raw_values
        )

        reason = when(isnotnull("reason"), col("reason"))
        typed_columns = []
        for column in schema:
            text = col(column.name)
            data_type = column.dataType.simpleString()
            value = (
                text.try_cast(data_type)
                if self._exported
                else csv_lines.strict_cast(text, data_type)
            )
            typed_columns.append(value.alias(column.name))
            is_missing = isnull(f"record.{column.name}")
            if column.name.endswith("_id"):
                reason = reason.when(is_missing, "bad_id")
            elif column.name in _REJECT_REASONS:
                reason = reason.when(
                    (text != "") & is_missing, _REJECT_REASONS[column.name]
                )
        parsed = with_fields.withColumn("record", struct(*typed_columns)).withColumn(
            "reason", reason
        )
        text = when(isnotnull("reason"), col("line_text")).alias("line_text")
        return parsed.select(*lineage_columns, text, "reason", "record")

    def _fields(self) -> Column:
        """Split ``line_text`` into raw fields, or return null if its quoting is malformed."""
        line = col("line_text")
        fields = csv_lines.split_unquoted_fields(line)
        if not self._quoted:
            return fields
        fields = when(~line.contains('"'), fields)
        return fields.when(
            csv_lines.is_well_quoted(line), csv_lines.split_quoted_fields(line)
        )

    def _value(self, field: Column) -> Column:
        """Return a field's value, unquoted if quoting is enabled, or null if the raw field is empty."""
        return when(field != "", csv_lines.unquote(field) if self._quoted else field)


def read_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines rejected by the latest load of each ``source``."""
    return read_table(
        spark, root, "rejected_lines", f"{_REJECTED_SCHEMA}, source string"
    )
