"""Read CSV files with headers as numbered lines, and write CSV with lossless quoting."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from reelspark.functions import csv_lines
from reelspark.operators.joins import collect_small_groups, skew_join
from reelspark.sources import files
from reelspark.sources.scratch import stage

# A quoted field that is not closed within this many lines is treated as unterminated.
MAX_RECORD_LINES = 10_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_source_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.csv"


def write_source(frame: DataFrame, folder: str, name: str) -> None:
    """Export a table as CSV files, with timestamps formatted like ``2024-02-29 23:59:00.25``."""
    string_df = frame.select([col(column).cast("string") for column in frame.columns])
    string_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        get_source_path(folder, name)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder into one row per line, with ``file`` and ``line_text`` columns.

    Reading line by line lets Spark split large files across tasks. ``block`` and ``position`` order
    the lines within a file. They are valid for a single read only, as input splits can change.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The source {path} has not arrived")
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )


def find_headers(lines: DataFrame, markers: Iterable[str]) -> DataFrame:
    """Return the header ``line_text`` per ``file``, with ``is_torn`` flagging unbalanced quotes.

    ``is_torn`` covers every line of the file. The header is null if the first line contains none
    of the ``markers``. This puts nearly all lines of a file in a single group, so none need to be
    sorted or stored.
    """
    in_first_block = col("block") == 0
    has_marker = reduce(or_, map(col("line_text").contains, markers))
    candidate = when(
        in_first_block & has_marker, csv_lines.strip_carriage_return("line_text")
    )
    candidates = lines.groupBy("file", candidate.alias("candidate")).agg(
        F.min(when(in_first_block, col("position"))).alias("position"),
        F.max(csv_lines.has_unbalanced_quotes("line_text")).alias("is_torn"),
    )
    return candidates.groupBy("file").agg(
        min_by("candidate", "position").alias("line_text"),
        F.max("is_torn").alias("is_torn"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``block`` and ``position`` with ``line_no``. Input must be complete and staged."""
    blocks = lines.groupBy("file", "block")
    blocks = blocks.agg(F.min("position").alias("first"), count("*").alias("n_lines"))
    n_before = F.sum("n_lines").over(Window.partitionBy("file").orderBy("block")) - col(
        "n_lines"
    )
    offsets = blocks.select(
        "file", "block", (n_before + 1 - col("first")).alias("shift")
    )
    with_offsets = skew_join(lines, offsets, ["file", "block"])
    numbered = with_offsets.withColumn("line_no", col("position") + col("shift"))
    return numbered.drop("block", "position", "shift")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Number the lines and merge multiline records, keeping each record's first line number."""
    numbered = stage(add_line_numbers(stage(lines))).select(
        "file", "line_no", "line_text"
    )
    return _merge_multiline_records(
        numbered.withColumn("is_torn", csv_lines.has_unbalanced_quotes("line_text"))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines from one unbalanced quote to the next if the field count matches the header.

    Other lines are left unchanged, so a stray quote corrupts only its own line.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    boundaries = lines.filter("is_torn").withColumnRenamed("line_no", "start")
    opens = csv_lines.is_well_quoted(concat("line_text", lit('"')))
    closes = csv_lines.is_well_quoted(
        concat(lit('"'), csv_lines.strip_carriage_return("line_text"))
    )
    boundaries = boundaries.select(
        "file", "start", opens.alias("opens"), closes.alias("closes")
    )
    end = lead(when(col("closes"), col("start"))).over(file_window)
    spans = boundaries.withColumn("end", end).filter(
        f"opens AND end - start < {MAX_RECORD_LINES}"
    )

    def explode_line_ranges(ranges: DataFrame) -> DataFrame:
        line_no = explode(sequence("start", "end")).alias("line_no")
        return ranges.select("file", "start", "end", line_no)

    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    span_lines = explode_line_ranges(spans).join(lines, ["file", "line_no"])
    record_text = array_join(sorted_lines, "\n").alias("line_text")
    records = collect_small_groups(span_lines, ["file", "start", "end"], record_text)
    n_fields = size(
        csv_lines.split_quoted_fields(csv_lines.strip_carriage_return("line_text"))
    )
    headers = lines.filter("line_no = 1").select("file", n_fields.alias("width"))
    records = stage(
        skew_join(records.withColumn("width", n_fields), headers, ["file", "width"])
    )

    # A line that can both close and open a quote chains overlapping spans. Keep alternate spans.
    starts_chain = ~col("start").eqNullSafe(lag("end").over(file_window))
    chains = records.drop("line_text").withColumn(
        "head", when(starts_chain, col("start"))
    )
    chains = chains.withColumn("head", F.max("head").over(file_window))
    chain_position = row_number().over(
        Window.partitionBy("file", "head").orderBy("start")
    )
    valid_spans = stage(
        chains.withColumn("turn", chain_position).filter("turn % 2 = 1")
    )
    merged_records = records.join(valid_spans, ["file", "start"], "left_semi")
    unmerged_lines = lines.join(
        explode_line_ranges(valid_spans), ["file", "line_no"], "left_anti"
    )
    return unmerged_lines.drop("is_torn").union(
        merged_records.select("file", "start", "line_text")
    )
