"""Audits of data and schema changes between consecutive JSON loads of an event.

Window partitions contain at most one row per load and column, so they do not grow with an
event's record count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    expr,
    lag,
    least,
    lit,
    sha2,
    struct,
    try_element_at,
    when,
)

from formhouse.operators.records import parse_lines
from formhouse.schema import DATE_HEADER

_LOAD_KEY_COLUMNS = ["event", "load_timestamp"]


def diff_event_loads(lines: DataFrame) -> DataFrame:
    """Count the records added, records removed and days dropped since each load's predecessor.

    Records and days are both treated as items. An item's carried-over count is the minimum of its
    counts in two consecutive loads, and all differences are derived from those counts.
    """
    loads = _aggregate_load_totals(_count_items_per_load(lines))
    load_window = Window.partitionBy("event").orderBy("load_timestamp")
    previous_load = lag("load_timestamp").over(load_window)

    def count_carried_over(kind: str) -> Column:
        is_consecutive = col("nearest.last_held") == previous_load
        return when(is_consecutive, col(f"nearest.carried_{kind}")).otherwise(0)

    return loads.select(
        "event",
        "load_timestamp",
        previous_load.alias("previous_load"),
        "records",
        (col("records") - count_carried_over("records")).alias("added"),
        (
            lag("records", default=0).over(load_window) - count_carried_over("records")
        ).alias("removed"),
        (lag("days", default=0).over(load_window) - count_carried_over("days")).alias(
            "days_dropped"
        ),
    )


def detect_load_schema_drift(schemas: DataFrame) -> DataFrame:
    """Compare inferred schemas to find the columns that each load added, dropped or retyped."""
    load_window = Window.partitionBy("event").orderBy("load_timestamp")
    numbered = schemas.withColumn("load_no", dense_rank().over(load_window))
    load_no_window = Window.partitionBy("event").orderBy("load_no")
    with_adjacent_loads = numbered.withColumns(
        {
            name: F.max("load_timestamp").over(
                load_no_window.rangeBetween(offset, offset)
            )
            for name, offset in (("earlier", -1), ("later", 1))
        }
    )
    # Emit each column twice: as the new schema for its own load and the old schema for the next.
    comparison_rows = with_adjacent_loads.selectExpr(
        "event",
        "column_name",
        "stack(2, load_timestamp, earlier, NULL, data_type, later, load_timestamp, data_type, NULL)"
        " AS (load_timestamp, previous_load, old_type, new_type)",
    ).dropna(subset=["load_timestamp", "previous_load"])
    old, new = F.max("old_type"), F.max("new_type")
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old != new, "retyped")
    )
    return (
        comparison_rows.groupBy(
            "event", "load_timestamp", "column_name", "previous_load"
        )
        .agg(change.alias("change"), old.alias("old_type"), new.alias("new_type"))
        .filter(col("change").isNotNull())
    )


def _count_items_per_load(lines: DataFrame) -> DataFrame:
    """Count occurrences of each record and day per load. Records are hashed before the shuffle."""
    dates = F.filter("members", lambda member: member["key"] == DATE_HEADER)
    day = try_element_at(dates, lit(-1))
    item_count = when(col("kind") == "record", count("*")).otherwise(1)
    return (
        parse_lines(lines)
        .filter(col("members").isNotNull())
        .withColumns(
            {"record": sha2("record", 256), "day": when(day["quoted"], day["value"])}
        )
        .drop("members")
        .distinct()
        .unpivot(_LOAD_KEY_COLUMNS, ["record", "day"], "kind", "item")
        .dropna(subset="item")
        .groupBy(*_LOAD_KEY_COLUMNS, "kind", "item")
        .agg(item_count.alias("held"))
    )


def _aggregate_load_totals(item_counts: DataFrame) -> DataFrame:
    """Total each load's records and days, and its overlap with the ``nearest`` earlier load.

    The nearest load is the most recent one that shares at least one item.
    """
    item_window = Window.partitionBy("event", "kind", "item").orderBy("load_timestamp")
    sum_exprs = [
        expr(f"sum(if(kind = '{kind}', {measure}, 0)) AS {measure}_{kind}s")
        for measure in ("held", "carried")
        for kind in ("record", "day")
    ]
    return (
        item_counts.withColumn("last_held", lag("load_timestamp").over(item_window))
        .withColumn("carried", least("held", lag("held").over(item_window)))
        .groupBy(*_LOAD_KEY_COLUMNS, "last_held")
        .agg(*sum_exprs)
        .groupBy(*_LOAD_KEY_COLUMNS)
        .agg(
            F.sum("held_records").alias("records"),
            F.sum("held_days").alias("days"),
            F.max(struct("last_held", "carried_records", "carried_days")).alias(
                "nearest"
            ),
        )
    )
