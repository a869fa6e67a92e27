"""Per-group operators that stay parallel under heavy data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    struct,
    xxhash64,
)

from formhouse.operators.joins import join_aggregated


def dedupe_keep_last(
    df: DataFrame, ignore: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on all columns except ``ignore`` and ``order_by``, keeping the last row.

    Rows are ordered by ``order_by``, and ``aggregates`` are computed over each group of
    duplicates. Partial aggregation merges duplicates before the shuffle, so each task emits one
    row per group regardless of its size.
    """
    value_columns = [*order_by, *ignore]
    keys = [name for name in df.columns if name not in value_columns]
    # This is a sort-based aggregate. A leading hash resolves most comparisons without the keys.
    groups = df.groupBy(xxhash64(*keys), *keys).agg(
        F.max(struct(*value_columns)).alias("_last"), *_alias_columns(aggregates)
    )
    columns = [
        f"_last.`{name}`" if name in value_columns else f"`{name}`"
        for name in df.columns
    ]
    return groups.selectExpr(*columns, *aggregates)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The keys must not be null.

    A window function would process a whole group in one task, whereas Spark can split a skewed
    join. ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    return join_aggregated(df, df.groupBy(*keys).agg(*_alias_columns(aggregates)), keys)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        "position", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(col("position") <= n)
    return top_rows.withColumn("position", col("position").cast("bigint"))


def keep_latest_load(df: DataFrame) -> DataFrame:
    """Keep the rows of each event table's latest load, as if each load overwrote the previous."""
    latest = df.groupBy("event_slug").agg(
        F.max("load_timestamp").alias("load_timestamp")
    )
    return join_aggregated(df, latest, latest.columns, "left_semi").select(*df.columns)


def prevent_recomputation(expression: Column) -> Column:
    """Prevent Spark from re-evaluating an expression in a filter or a join's null check.

    Exploding a single-element array leaves the rows unchanged but blocks predicate pushdown on
    the resulting column.
    """
    return explode(array(expression))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup or cube emits a grand total even for empty input."""
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row, allowMissingColumns=True)


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
