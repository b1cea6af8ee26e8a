"""Date and time helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    hour,
    lit,
    timestamp_add,
    unix_date,
    year,
)


def instant(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_hours(time: Column | str, hours: Column | int) -> Column:
    return timestamp_add("HOUR", lit(hours), time)


def day_start(time: str) -> Column:
    return col(time).cast("date").cast("timestamp_ntz")


def hour_start(time: str) -> Column:
    """Truncate to the hour. ``date_trunc`` would shift timestamps in a daylight-saving gap."""
    return add_hours(day_start(time), hour(time))


def hour_number(time: str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(col(time).cast("date")).cast("bigint") * 24 + hour(time)


def month_number(time: str) -> Column:
    """Return the month as a ``yyyyMM`` integer, which is cheaper to group by than a string."""
    return year(time) * 100 + F.month(time)


def month_label(month: Column) -> Column:
    """Format a ``month_number`` as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(month / 100), month % 100)


def year_label(month: Column) -> Column:
    """Format the year of a ``month_number`` as ``yyyy``."""
    return format_string("%04d", floor(month / 100))
