"""Mapping of form-specific headers to the standard schema.

Nearly every sheet has its own header layout, so each row stores its headers in ``cells``, an
array of ``(header, value)`` structs. A single query plan can then handle any number of forms,
and none of these operators requires a shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    expr,
    lit,
    reverse,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from formhouse.functions.cells import (
    cell,
    deduplicate_cells,
    get_last_value,
    matches_any,
)
from formhouse.functions.constants import map_lookup
from formhouse.functions.names import column_name
from formhouse.functions.ratings import mean_rating, parse_rating
from formhouse.functions.recode import map_values
from formhouse.rules import Rules
from formhouse.schema import (
    NA,
    RATING_COLUMNS,
    RATING_HEADERS,
    STANDARD_HEADERS,
    TIME_HEADER,
    column_of,
)

# A whitespace character that column_name() preserves and that rarely appears in headers.
_SEPARATOR = "\v"


def drop_blank_headers(rows: DataFrame) -> DataFrame:
    """Drop the cells whose header is null or empty."""
    return rows.withColumn(
        "cells", F.filter("cells", lambda item: item["header"] != "")
    )


def drop_headers_matching(rows: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Drop the cells whose header matches any pattern, including matches inside a word."""
    filtered_cells = F.filter(
        "cells",
        lambda item: item["header"].isNull() | ~matches_any(item["header"], patterns),
    )
    return rows.withColumn("cells", filtered_cells)


def rename_headers(rows: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename headers by exact, case-sensitive match. Aliases are not chained."""
    return rows.withColumn("cells", _apply_header_aliases(col("cells"), aliases))


def keep_last_cells(rows: DataFrame) -> DataFrame:
    """Deduplicate each row's cells by header, keeping the last occurrence."""
    return rows.withColumn("cells", deduplicate_cells(col("cells")))


def collapse_rating_columns(rows: DataFrame, marker: str, target: str) -> DataFrame:
    """Replace a row's per-talk ratings, if any, with their mean under the ``target`` header."""
    cells = col("cells")
    talk_answers = _extract_talk_answers(cells, marker)
    other_cells = F.filter(
        _drop_talk_cells(cells, marker), lambda item: item["header"] != target
    )
    mean = mean_rating(talk_answers).cast("bigint").cast("string")
    collapsed = array_append(other_cells, cell(lit(target), mean))
    return rows.withColumn(
        "cells", when(size(talk_answers) > 0, collapsed).otherwise(cells)
    )


def ensure_columns(
    rows: DataFrame, headers: Sequence[str] = STANDARD_HEADERS
) -> DataFrame:
    """Add a typed column for each header, even if the header is missing from a row's form."""
    cells = col("cells")
    return rows.withColumns(
        {
            column_of(header): _fill_missing_answer(
                header, get_last_value(cells, header)
            )
            for header in headers
        }
    )


def sanitize_column_names(rows: DataFrame) -> DataFrame:
    """Add ``fields``: the cells in their original order, with warehouse-safe names.

    A row's headers are joined and sanitized as one string. If they could not be split back
    unambiguously, each is sanitized individually instead.
    """
    headers = col("cells.header")
    is_splittable = (size(headers) > 0) & ~array_join(headers, "", _SEPARATOR).contains(
        _SEPARATOR
    )
    batched_names = split(column_name(array_join(headers, _SEPARATOR)), _SEPARATOR)
    names = when(is_splittable, batched_names).otherwise(
        transform(headers, column_name)
    )
    fields = arrays_zip(names.alias("name"), col("cells.value").alias("value"))
    return rows.withColumn("fields", fields)


def harmonize_headers(rows: DataFrame, rules: Rules) -> DataFrame:
    """Replace ``cells`` with the 17 standard columns and ``extras``, the unmapped answers.

    Equivalent to dropping blank and junk headers, applying aliases, deduplicating by header
    (keeping the last), collapsing the per-talk ratings and ensuring the standard columns. This
    runs on every response, so the steps are fused: one lookup per cell finds its standard column,
    and only the few unmapped cells are matched against the patterns.
    """
    header_indices, other_aliases = _build_header_mappings(rules)
    extras = col("extras")
    speaker_column = RATING_COLUMNS["speaker"]
    talk_answers = _extract_talk_answers(extras, rules.talk_marker)

    def keep_if_unmapped(item: Column, index: Column) -> Column:
        is_junk = (item["header"] == "") | matches_any(
            item["header"], rules.junk_patterns
        )
        return when(index.isNull() & ~is_junk, item)

    def get_answer(index: int) -> Column:
        return expr(f"get(cells, int(array_position(_slots, {index})) - 1).value")

    unmapped_cells = array_compact(zip_with("cells", "_slots", keep_if_unmapped))
    typed_columns = {
        column_of(h): _fill_missing_answer(h, get_answer(index))
        for index, h in enumerate(STANDARD_HEADERS)
    }
    typed_columns[speaker_column] = when(
        size(talk_answers) > 0, mean_rating(talk_answers)
    ).otherwise(typed_columns[speaker_column])
    # Reverse the cells so that array_position finds the last occurrence of each header.
    return (
        rows.withColumn("cells", reverse("cells"))
        .withColumn(
            "_slots",
            transform(
                "cells", lambda c: map_lookup(c["header"], header_indices, "int")
            ),
        )
        .withColumn(
            "extras", _apply_header_aliases(reverse(unmapped_cells), other_aliases)
        )
        .withColumn("extras", deduplicate_cells(extras))
        .withColumns(
            typed_columns
            | {"extras": sort_array(_drop_talk_cells(extras, rules.talk_marker))}
        )
        .select(*rows.drop("cells").columns, *typed_columns, "extras")
    )


def _build_header_mappings(rules: Rules) -> tuple[dict[str, int], dict[str, str]]:
    """Return a mapping from header to standard column index, and the remaining aliases."""
    targets = {header: header for header in STANDARD_HEADERS} | dict(rules.aliases)
    header_indices, other_aliases = {}, {}
    for header, target in targets.items():
        if not header or any(
            re.search(pattern, header) for pattern in rules.junk_patterns
        ):
            continue
        if target in STANDARD_HEADERS:
            header_indices[header] = STANDARD_HEADERS.index(target)
        else:
            other_aliases[header] = target
    return header_indices, other_aliases


def _fill_missing_answer(header: str, answer: Column) -> Column:
    if header in RATING_HEADERS.values():
        return parse_rating(answer)
    return answer if header == TIME_HEADER else coalesce(answer, lit(NA))


def _apply_header_aliases(cells: Column, aliases: Mapping[str, str]) -> Column:
    if not aliases:
        return cells
    return transform(
        cells, lambda item: cell(map_values(item["header"], aliases), item["value"])
    )


def _extract_talk_answers(cells: Column, marker: str) -> Column:
    return F.filter(cells, lambda item: item["header"].contains(marker))["value"]


def _drop_talk_cells(cells: Column, marker: str) -> Column:
    # The trailing space limits the drop to headers where a speaker name follows the marker.
    return F.filter(cells, lambda item: ~item["header"].contains(f"{marker} "))
