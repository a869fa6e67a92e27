"""Audits of row loss and fan-out in the reporting view's inner joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from formhouse.operators import star
from formhouse.operators.groups import sum_or_zero, append_null_row
from formhouse.rules import EVENT_SERIES
from formhouse.sinks.catalog import Warehouse


def audit_warehouse_joins(
    cleansed: DataFrame, cabinet: DataFrame, series: Sequence[str] = EVENT_SERIES
) -> DataFrame:
    """Compare fact and view row counts per event and report the cause of any mismatch."""
    has_null_key = expr(
        " OR ".join(f"{name} IS NULL" for name in star.LABEL_NAME_COLUMNS)
    )
    fact_counts = (
        star.project_denormalized_columns(cleansed, series)
        .distinct()
        .groupBy("event_name")
        .agg(
            count("*").alias("fact_rows"), count_if(has_null_key).alias("null_key_rows")
        )
    )
    events = star.dim_events(star.dim_events_history(cleansed, cabinet, series))
    cabinet_counts = events.groupBy("event_name").agg(count("*").alias("cabinets"))
    status = (
        when(col("cabinets") == 0, "lost")
        .when(col("cabinets") > 1, "multiplied")
        .when(col("null_key_rows") > 0, "partial")
        .otherwise("complete")
    )
    view_rows = expr("(fact_rows - null_key_rows) * cabinets")
    event_counts = fact_counts.join(cabinet_counts, "event_name", "left").fillna(
        0, "cabinets"
    )
    return event_counts.withColumns({"view_rows": view_rows, "status": status})


def check_warehouse_key_integrity(warehouse: Warehouse) -> DataFrame:
    """Check referential integrity between the published fact table and each dimension.

    Tables are replaced one at a time, so this also detects a partially completed rebuild or merge.
    """
    foreign_keys = [col(key).alias(table) for table, key in star.FOREIGN_KEYS.items()]
    fact_keys = (
        warehouse.scan_table(star.FACT_TABLE)
        .select(*foreign_keys)
        .unpivot([], None, "dimension", "id")
    )
    key_dfs = [fact_keys.selectExpr("*", "1 AS facts", "0 AS rows")] + [
        append_null_row(
            warehouse.scan_table(table).selectExpr("id", "1 AS rows")
        ).selectExpr(
            f"'{table}' AS dimension", "id", "0 AS facts", "coalesce(rows, 0) AS rows"
        )
        for table in star.FOREIGN_KEYS
    ]
    has_id = isnotnull("id")
    fact_count = col("facts")
    dim_count = col("rows")
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("dimension", "id")
        .agg(F.sum(fact_count).alias("facts"), F.sum(dim_count).alias("rows"))
        .groupBy("dimension")
        .agg(
            count_if(has_id & (dim_count > 0)).alias("ids"),
            count_if(has_id & (dim_count > 1)).alias("repeated_ids"),
            count_if(has_id & (fact_count == 0)).alias("unused_ids"),
            sum_or_zero(when(has_id & (dim_count == 0), fact_count)).alias(
                "orphan_facts"
            ),
            sum_or_zero(when(~has_id, fact_count)).alias("null_key_facts"),
        )
    )
