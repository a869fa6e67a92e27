"""Submission timestamp helpers. Values are timezone-naive and ignore the session time zone."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    regexp_replace,
    translate,
    trunc,
    when,
    year,
)

from formhouse.functions.constants import nested_literal

_YEAR_PATTERN = r"((?!0000)\d{4})"
_MONTH_PATTERN = r"(0?[1-9]|1[0-2])"
_DAY_PATTERN = r"(0?[1-9]|[12]\d|3[01])"
_TIME_PATTERN = r"((?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d)"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-(\d\d)-(\d\d)"
_ISO_TIME_PATTERN = r"((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)"

# Timestamp formats used by forms, in priority order. Each has a regex for the full string and
# a replacement that reorders its groups into year-month-day and time.
TIMESTAMP_FORMATS = {
    "month_first": (
        f"{_MONTH_PATTERN}/{_DAY_PATTERN}/{_YEAR_PATTERN} {_TIME_PATTERN}",
        "$3-$1-$2 $4",
    ),
    "day_first": (
        f"{_DAY_PATTERN}/{_MONTH_PATTERN}/{_YEAR_PATTERN} {_TIME_PATTERN}",
        "$3-$2-$1 $4",
    ),
    "iso": (f"{_ISO_DATE_PATTERN}[ T]{_ISO_TIME_PATTERN}", "$1-$2-$3 $4"),
}

TimestampFormats = Mapping[str, tuple[str, str]]


def parse_timestamp(
    text: Column, layouts: TimestampFormats = TIMESTAMP_FORMATS
) -> Column:
    """Parse with the first format that fully matches and gives a valid date; null if none does."""
    return coalesce(*[_parse_timestamp(text, *layout) for layout in layouts.values()])


def time_layout(text: Column, layouts: TimestampFormats = TIMESTAMP_FORMATS) -> Column:
    """Return the name of the format that :func:`parse_timestamp` uses for this text, or null."""
    return coalesce(
        *[
            when(_parse_timestamp(text, *layout).isNotNull(), name)
            for name, layout in layouts.items()
        ]
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date; null if invalid."""
    return when(text.rlike(rf"^{_ISO_DATE_PATTERN}\z"), text).try_cast("date")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DDTHH:MM:SS`` timestamp; null if invalid."""
    return when(
        text.rlike(rf"^{_ISO_DATE_PATTERN}T{_ISO_TIME_PATTERN}\z"), text
    ).try_cast("timestamp_ntz")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601. ``date_format`` would shift times in a DST gap."""
    return translate(timestamp.cast("string"), " ", "T")


def response_date(timestamp: Column) -> Column:
    """Return the date of a response."""
    return timestamp.cast("date")


def response_year(timestamp: Column) -> Column:
    """Return the year of a response, which determines the cabinet that its event belongs to."""
    return year(timestamp).cast("bigint")


def month_bucket(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def in_months(moment: Column, months: Iterable[str]) -> Column:
    """Check whether a date or timestamp falls in one of ``months``, given as ISO start dates."""
    return array_contains(
        nested_literal(list(months), "array<date>"), month_bucket(moment)
    )


def _parse_timestamp(text: Column, pattern: str, replacement: str) -> Column:
    anchored_pattern = rf"^(?:{pattern})\z"
    normalized = when(
        text.rlike(anchored_pattern),
        regexp_replace(text, anchored_pattern, replacement),
    )
    return normalized.try_cast("timestamp_ntz")
