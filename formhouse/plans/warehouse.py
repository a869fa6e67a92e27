"""Rebuild the star schema from the cleansed layer."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    size,
)

from formhouse.functions.times import month_bucket
from formhouse.operators import star
from formhouse.operators.groups import sum_or_zero, append_null_row
from formhouse.rules import EVENT_SERIES
from formhouse.runtime import run_concurrently, staged
from formhouse.sinks.catalog import Warehouse

log = logging.getLogger(__name__)

# Tables partitioned by month, mapped to the column the partition is derived from.
MONTHLY_TABLES = {
    star.history_table_name(table): "insert_date" for table in star.DIMENSION_TABLES
} | {star.FACT_TABLE: "timestamp"}

# Every warehouse table and view, mapped to its date column.
DAY_COLUMNS = (
    MONTHLY_TABLES
    | dict.fromkeys(star.DIMENSION_TABLES, "last_modified_at")
    | {star.EVENTS_TABLE: "held_at", star.REPORTING_VIEW: "timestamp"}
)


def build_warehouse(
    cleansed_df: DataFrame,
    cabinet_df: DataFrame,
    warehouse: Warehouse,
    series: Sequence[str] = EVENT_SERIES,
    store_histories: bool = True,
) -> None:
    """Overwrite the history, dimension and fact tables, then publish the reporting view.

    Surrogate keys are hashes of names, so the fact table does not depend on the dimensions and all
    five are built concurrently. The cleansed layer is scanned twice: once for the fact table and
    once for all dimensions. Each table is replaced atomically. If a rebuild fails, the warehouse
    stays marked as incomplete until the next one succeeds.
    """

    def maybe_publish_history(table: str, history_df: DataFrame) -> DataFrame:
        return (
            publish_table(warehouse, star.history_table_name(table), history_df)
            if store_histories
            else history_df
        )

    def build_event_dim(member_dates_df: DataFrame) -> None:
        days_df = star.dim_events_history(
            star.filter_member_dates(member_dates_df, "event"), cabinet_df, series
        )
        publish_table(
            warehouse,
            star.EVENTS_TABLE,
            star.dim_events(maybe_publish_history(star.EVENTS_TABLE, days_df)),
        )

    def build_label_dim(
        member_dates_df: DataFrame, dimension: star.LabelDimension
    ) -> None:
        days_df = star.build_dimension_history(
            star.filter_member_dates(member_dates_df, dimension.source), dimension
        )
        history_df = maybe_publish_history(dimension.table, days_df)
        publish_table(
            warehouse,
            dimension.table,
            star.latest_per_key(history_df, dimension.name_column),
        )

    def build_dimensions() -> None:
        with staged(star.get_member_dates(cleansed_df)) as member_dates_df:
            label_tasks = [
                partial(build_label_dim, member_dates_df, dimension)
                for dimension in star.LABEL_DIMENSIONS
            ]
            run_concurrently(
                warehouse.spark, partial(build_event_dim, member_dates_df), *label_tasks
            )

    def build_fact() -> None:
        publish_table(
            warehouse,
            star.FACT_TABLE,
            star.fact_rates_by_responses(cleansed_df, series),
        )

    warehouse.mark_building()
    run_concurrently(warehouse.spark, build_fact, build_dimensions)
    publish_view(warehouse)
    warehouse.mark_built()


def reopen_warehouse(spark: SparkSession, name: str, location: str) -> Warehouse:
    """Register the tables written by an earlier session, and their view, in the catalog."""
    warehouse = Warehouse(spark, name, location)
    if {star.FACT_TABLE, *star.DIMENSION_TABLES} <= set(warehouse.register_tables()):
        publish_view(warehouse)
    return warehouse


def publish_table(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a star schema table, partitioned by month where configured, and read it back."""
    if table in MONTHLY_TABLES:
        warehouse.replace_monthly_table(df, table, on=MONTHLY_TABLES[table])
    else:
        warehouse.replace_table(df, table)
    log.info("replaced %s", warehouse.full_name(table))
    return warehouse.scan_table(table)


def publish_view(warehouse: Warehouse) -> None:
    """Publish the reporting view over the stored fact and dimension tables."""
    qualified_names = {
        table: warehouse.full_name(table)
        for table in (star.FACT_TABLE, *star.DIMENSION_TABLES)
    }
    warehouse.replace_view(
        star.STAR_JOIN_SQL.format(**qualified_names), star.REPORTING_VIEW
    )


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the row count, date range and distinct month count of each table and view."""
    object_dfs = [
        append_null_row(
            warehouse.scan_table(name).selectExpr(
                f"date(`{date_col}`) AS day", "1 AS rows"
            )
        ).withColumn("object_name", lit(name))
        for name, date_col in DAY_COLUMNS.items()
    ]
    combined_df = reduce(DataFrame.union, object_dfs)
    daily_counts_df = combined_df.groupBy("object_name", "day").agg(
        F.sum("rows").alias("rows")
    )
    return daily_counts_df.groupBy("object_name").agg(
        sum_or_zero("rows").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        size(collect_set(month_bucket(col("day")))).cast("bigint").alias("months"),
    )


def describe_months(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct members per object and month. An empty object still gets one row."""
    member_cols = dict.fromkeys(DAY_COLUMNS, "id") | {
        star.FACT_TABLE: "event_id",
        star.REPORTING_VIEW: "event_name",
    }
    object_dfs = [
        warehouse.scan_table(name).select(
            lit(name).alias("object_name"),
            month_bucket(col(date_col)).alias("month"),
            col(member_cols[name]).cast("binary").alias("member"),
        )
        for name, date_col in DAY_COLUMNS.items()
    ]
    monthly_counts_df = (
        reduce(DataFrame.union, object_dfs)
        .groupBy("object_name", "month")
        .agg(count("*").alias("row_count"), count_distinct("member").alias("members"))
    )
    object_names = explode(lit(list(DAY_COLUMNS))).alias("object_name")
    return (
        warehouse.spark.range(1)
        .select(object_names)
        .join(monthly_counts_df, "object_name", "left")
        .fillna(0)
    )
