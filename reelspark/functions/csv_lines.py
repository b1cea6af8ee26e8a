"""Column expressions for splitting CSV lines and strictly casting their fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep the regex engine from overflowing the stack on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# The pattern a field must match to be cast to each type.
_TYPE_PATTERNS = {
    "bigint": r"\A\d{1,18}\z",
    "double": r"\A\d{1,18}(?:\.\d+)?\z",
    "timestamp_ntz": r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
}


def split_unquoted_fields(line: Column | str) -> Column:
    """Split on every comma, treating quotes as ordinary characters."""
    return split(line, ",")


def is_well_quoted(line: Column | str) -> Column:
    return regexp_like(line, lit(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"))


def split_quoted_fields(line: Column | str) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def unquote(raw: Column) -> Column:
    unescaped = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
    return when(raw.startswith('"'), unescaped).otherwise(raw)


def quoted_fields(line: Column | str) -> Column:
    """Parse a correctly quoted line into unquoted field values."""
    return transform(split_quoted_fields(line), unquote)


def has_unbalanced_quotes(line: str) -> Column:
    n_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    return col(line).contains('"') & (n_quotes % 2 == 1)


def strip_carriage_return(line: str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    text = col(line)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def field(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    return nullif(get(fields, index), lit(""))


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or malformed."""
    if data_type == "string":
        return nullif(text, lit(""))
    return when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def cast_fields(fields: Column | str, schema: str) -> list[Column]:
    """Return one column per field of a DDL schema, cast with ``strict_cast``."""
    return [
        strict_cast(get(fields, index), struct_field.dataType.simpleString()).alias(
            struct_field.name
        )
        for index, struct_field in enumerate(StructType.fromDDL(schema))
    ]


def truncate_decimal(text: Column) -> Column:
    """Truncate a decimal string toward zero without converting it to floating point."""
    return regexp_extract(text, r"\A(-?\d{1,18})(?:\.\d+)?\z", 1).try_cast("bigint")
