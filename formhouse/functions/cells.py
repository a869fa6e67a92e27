"""Functions for a row's cells, stored as an array of structs that may contain duplicate headers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    get,
    lit,
    reverse,
    size,
    struct,
    when,
)


def cell(header: Column, value: Column) -> Column:
    """Build the ``(header, value)`` struct for one cell of a sheet row."""
    return struct(header.alias("header"), value.alias("value"))


def get_last_value(cells: Column, name: Column | str, key: str = "header") -> Column:
    """Return the value of the last cell with the given name, or null if there is none."""
    position_from_end = array_position(reverse(cells[key]), name)
    return get(cells, (size(cells) - position_from_end).cast("int"))["value"]


def deduplicate_cells(cells: Column, key: str = "header") -> Column:
    """Deduplicate cells by name, keeping the last. Rows without duplicates skip the search."""
    names = cells[key]
    deduped = F.filter(
        cells,
        lambda item, index: array_position(reverse(names), item[key]) + index
        == size(cells),
    )
    return when(size(array_distinct(names)) == size(cells), cells).otherwise(deduped)


def matches_any(header: Column, patterns: Sequence[str]) -> Column:
    """Check whether any of the regular expressions matches within the header."""
    if not patterns:
        return lit(False)
    return header.rlike("|".join(f"(?:{pattern})" for pattern in patterns))
