"""Queries that build star schema tables and views from the stored responses and read them back."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from formhouse.functions.constants import timestamp_ntz_literal
from formhouse.functions.times import month_bucket
from formhouse.operators import responses, star
from formhouse.plans.incremental import merge_fact, upsert_dimension
from formhouse.plans.warehouse import (
    build_warehouse,
    describe_months,
    describe_warehouse,
    publish_table,
    reopen_warehouse,
)
from formhouse.queries import common
from formhouse.runtime import materialize, run_concurrently
from formhouse.sources.tables import open_inputs

SAMPLE_TABLE = "temporary_table"
SPANS_TABLE = "dim_instances_spans"
DAILY_TABLE = "fact_rates_by_day"


def dim_events_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of dates on which each event had responses, with that year's cabinet."""
    history = star.dim_events_history(*common.read_star_inputs(spark, data_dir))
    return _publish_and_read(star.history_table_name(star.EVENTS_TABLE), history)


def dim_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event dimension with first date, last date and cabinet, sorted latest first."""
    history = star.dim_events_history(*common.read_star_inputs(spark, data_dir))
    return _publish_and_read(star.EVENTS_TABLE, star.dim_events(history))


def dim_instances_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of dates on which each institution appears."""
    return _publish_label_history(spark, data_dir, star.INSTANCES)


def dim_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the institution dimension with last-seen dates, sorted by name."""
    return _publish_label_dimension(spark, data_dir, star.INSTANCES)


def dim_degree_programs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of dates on which each degree programme appears."""
    return _publish_label_history(spark, data_dir, star.DEGREE_PROGRAMS)


def dim_degree_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the degree programme dimension with last-seen dates, sorted by name."""
    return _publish_label_dimension(spark, data_dir, star.DEGREE_PROGRAMS)


def dim_professions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of dates on which each profession appears."""
    return _publish_label_history(spark, data_dir, star.PROFESSIONS)


def dim_professions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profession dimension with last-seen dates, sorted by name."""
    return _publish_label_dimension(spark, data_dir, star.PROFESSIONS)


def dim_instances_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date ranges during which each institution was continuously active."""
    history = star.build_dimension_history(
        common.stored_responses(spark, data_dir), star.INSTANCES
    )
    return _publish_and_read(
        SPANS_TABLE, star.build_date_spans(history, star.INSTANCES.name_column)
    )


def fact_rates_by_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of ratings per distinct response, with dimension keys, latest first."""
    stored = common.stored_responses(spark, data_dir)
    return _publish_and_read(star.FACT_TABLE, star.fact_rates_by_responses(stored))


def fact_rates_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event's daily means of valid ratings, partitioned by month for dashboards."""
    warehouse = common.create_temp_warehouse(spark)
    fact = star.fact_rates_by_responses(common.stored_responses(spark, data_dir))
    warehouse.replace_monthly_table(star.fact_rates_by_day(fact), DAILY_TABLE, on="day")
    return star.with_hex_keys(warehouse.scan_table(DAILY_TABLE))


def view_fact_rates_by_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting view: ratings with event, cabinet, institution, programme and profession."""
    warehouse = common.create_temp_warehouse(spark)
    build_warehouse(
        *common.read_star_inputs(spark, data_dir), warehouse, store_histories=False
    )
    return warehouse.scan_table(star.REPORTING_VIEW)


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all ten star schema objects and return their summary statistics."""
    warehouse = common.create_temp_warehouse(spark)
    build_warehouse(*common.read_star_inputs(spark, data_dir), warehouse)
    return describe_warehouse(warehouse)


def warehouse_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, unregister it from the catalog, reopen it and return monthly statistics."""
    warehouse = common.create_temp_warehouse(spark)
    build_warehouse(*common.read_star_inputs(spark, data_dir), warehouse)
    warehouse.unregister()
    return describe_months(reopen_warehouse(spark, warehouse.name, warehouse.location))


def cabinet_sample_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a scratch table with ten cabinet rows as a warehouse smoke test."""
    warehouse = common.create_temp_warehouse(spark)
    warehouse.copy_sample(open_inputs(spark, data_dir)["cabinet"], SAMPLE_TABLE)
    return warehouse.scan_table(SAMPLE_TABLE)


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three label dimensions from older loads, then upsert the newer loads."""
    stored = common.stored_responses(spark, data_dir)
    warehouse = common.create_temp_warehouse(spark)
    is_old = col("load_timestamp") <= timestamp_ntz_literal(common.LAST_DIMENSION_BUILD)

    def build_and_upsert(dimension: star.LabelDimension) -> DataFrame:
        name_column = dimension.name_column
        publish_table(
            warehouse,
            dimension.table,
            star.build_label_dimension(stored.filter(is_old), dimension),
        )
        actions = upsert_dimension(stored.filter(~is_old), dimension, warehouse)
        members = warehouse.scan_table(dimension.table).withColumnRenamed(
            name_column, "name"
        )
        return members.join(
            actions.select(name_column, "action"), expr(f"name <=> {name_column}")
        ).select(
            lit(dimension.name).alias("dimension"),
            "name",
            "id",
            "last_modified_at",
            "action",
        )

    upsert_tasks = [
        partial(build_and_upsert, dimension) for dimension in star.LABEL_DIMENSIONS
    ]
    return star.with_hex_keys(
        reduce(DataFrame.union, run_concurrently(spark, *upsert_tasks))
    )


def fact_merge_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one week's reload into the fact table and count the row changes per month."""
    inputs = open_inputs(spark, data_dir)
    warehouse = common.create_temp_warehouse(spark)
    stored = responses.ensure_event_slug(inputs["stored_responses"])
    reloaded = responses.cleanse_responses(
        common.get_default_week_rows(inputs), inputs.rules()
    )

    def count_rows_by_month(fact: DataFrame, count_column: str) -> DataFrame:
        month = month_bucket(col("timestamp")).alias("month")
        return fact.groupBy(month).agg(count("*").alias(count_column))

    def publish_and_count_initial_fact() -> DataFrame:
        initial_fact = publish_table(
            warehouse, star.FACT_TABLE, star.fact_rates_by_responses(stored)
        )
        return materialize(count_rows_by_month(initial_fact, "rows_before"))

    counts_before, incoming = run_concurrently(
        spark,
        publish_and_count_initial_fact,
        lambda: materialize(reloaded.select(*stored.columns)),
    )
    retained, replaced = responses.split_reloaded(stored, incoming)
    changes = merge_fact(
        retained.unionByName(incoming), replaced.unionByName(incoming), warehouse
    )
    counts_after = count_rows_by_month(
        warehouse.scan_table(star.FACT_TABLE), "rows_after"
    )
    return (
        counts_before.join(changes, "month", "full")
        .join(counts_after, "month", "full")
        .fillna(0)
    )


def _publish_label_history(
    spark: SparkSession, data_dir: str, dimension: star.LabelDimension
) -> DataFrame:
    stored = common.stored_responses(spark, data_dir)
    return _publish_and_read(
        star.history_table_name(dimension.table),
        star.build_dimension_history(stored, dimension),
    )


def _publish_label_dimension(
    spark: SparkSession, data_dir: str, dimension: star.LabelDimension
) -> DataFrame:
    stored = common.stored_responses(spark, data_dir)
    return _publish_and_read(
        dimension.table, star.build_label_dimension(stored, dimension)
    )


def _publish_and_read(table: str, rows: DataFrame) -> DataFrame:
    published = publish_table(
        common.create_temp_warehouse(rows.sparkSession), table, rows
    )
    return star.with_hex_keys(star.sort_table(published, table))
