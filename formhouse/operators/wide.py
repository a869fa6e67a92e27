"""Operators for wide-format DataFrames (one column per question) with differing schemas."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import NullType, NumericType

from formhouse.functions.cells import cell, get_last_value

MAX_TABLE_COLUMNS = 10_000

_SHEET_COLUMNS = ("sheet_id", "title", "row_no")


def unpivot_to_sheet_rows(df: DataFrame) -> DataFrame:
    """Pack all columns except ``sheet_id``, ``title`` and ``row_no`` into a ``cells`` array.

    This lets the header operators and ingest jobs accept responses from any Spark source.
    """
    # Reference columns by position, since headers may be blank, duplicated or contain dots.
    positional_df = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
    columns = list(zip(df.columns, map(col, positional_df.columns)))
    cells = [
        cell(lit(header), column.cast("string"))
        for header, column in columns
        if header not in _SHEET_COLUMNS
    ]
    id_cols = [dict(columns)[name].alias(name) for name in _SHEET_COLUMNS]
    return positional_df.select(*id_cols, array(*cells).alias("cells"))


def pivot_fields(
    df: DataFrame, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Pivot ``fields`` into one column per name, cast to ``column_types`` or string by default.

    Intended for a single event, whose forms limit the number of distinct names. If a row has
    duplicate field names, the last value is used. A name that collides with an existing column
    gets an underscore suffix.
    """
    if column_types is None:
        names_df = df.select(explode("fields.name").alias("name")).distinct()
        column_types = collect_column_types(names_df.withColumn("type", lit("string")))
    used_names = {*df.columns, *column_types}
    columns = []
    for name, dtype in sorted(column_types.items()):
        alias = name
        while name in df.columns and alias in used_names:
            alias += "_"
        columns.append(
            get_last_value(col("fields"), name, "name").cast(dtype).alias(alias)
        )
    return df.select("*", *columns).drop("fields")


def collect_column_types(schema_df: DataFrame) -> dict[str, str]:
    """Collect one table's (column name, type) rows to the driver as a dict."""
    rows = schema_df.take(MAX_TABLE_COLUMNS + 1)
    if len(rows) > MAX_TABLE_COLUMNS:
        raise ValueError(f"a table cannot have more than {MAX_TABLE_COLUMNS} columns")
    return dict(rows)


def union_sheets(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name. Missing columns are null; conflicting types are cast to string."""
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            if not isinstance(field.dataType, NullType):
                is_numeric = isinstance(field.dataType, NumericType)
                types_by_column[field.name].add(
                    "number" if is_numeric else field.dataType.simpleString()
                )
    aligned_dfs = [
        df.withColumns(
            {
                name: _quoted_col(name).cast("string")
                for name in df.columns
                if len(types_by_column[name]) > 1
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )


def non_empty_columns(column_names: Sequence[str]) -> Column:
    """Return an aggregate listing the columns with a non-null value in the group, in order."""
    return array_compact(
        array(*[when(count(_quoted_col(n)) > 0, n) for n in column_names])
    )


def drop_empty(df: DataFrame) -> DataFrame:
    """Drop all-null columns, then all-null rows."""
    populated_cols = [
        _quoted_col(name) for name in df.agg(non_empty_columns(df.columns)).first()[0]
    ]
    has_value = reduce(or_, map(isnotnull, populated_cols), lit(False))
    return df.filter(has_value).select(*populated_cols)


def describe_event_tables(responses_df: DataFrame) -> DataFrame:
    """Return each event's row count, distinct date count, and populated and all-null columns."""
    column_names = responses_df.columns
    summary_df = responses_df.groupBy("event").agg(
        count("*").alias("responses"),
        count_distinct("date").alias("days"),
        non_empty_columns(column_names).alias("kept_columns"),
    )
    return summary_df.withColumn(
        "dropped_columns", array_except(lit(column_names), "kept_columns")
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
