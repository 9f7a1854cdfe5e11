"""Parse numbers and timestamps from manually entered or external text. Invalid values become null instead of raising.

Spark's built-in casts are too lenient: they accept ``NaN`` and ``5d`` as numbers, and ``2019`` as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    unix_micros,
    when,
)

DECIMAL_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
ISO_MINUTE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
ISO_TIME = rf"{ISO_MINUTE}:[0-9]{{2}}(\.[0-9]+)?"
ISO_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})"

MICROSECONDS_PER_DAY = 86_400_000_000


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Scientific notation and surrounding whitespace are allowed."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with minute precision or finer.

    Values without an offset are treated as UTC, regardless of the session time zone.
    """
    return (
        when(text.rlike(rf"\A{ISO_TIME}{ISO_ZONE}\z"), text)
        .when(text.rlike(rf"\A{ISO_TIME}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"\A{ISO_MINUTE}{ISO_ZONE}\z"),
            regexp_replace(text, ISO_MINUTE, "$0:00"),
        )
        .when(text.rlike(rf"\A{ISO_MINUTE}\z"), concat(text, lit(":00Z")))
        .try_cast("timestamp")
    )


def to_utc_date_string(timestamp: Column) -> Column:
    """Format a timestamp's UTC date as 'YYYY-MM-DD', regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_micros(timestamp) / MICROSECONDS_PER_DAY).cast("int")
    ).cast("string")
