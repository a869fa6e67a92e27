"""Tests for storing, rebuilding and refreshing the star schema."""

import shutil
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from formhouse.operators import star
from formhouse.plans.warehouse import (
    build_warehouse,
    describe_warehouse,
    publish_table,
    reopen_warehouse,
)
from formhouse.queries import warehouse as queries
from formhouse.queries.common import read_star_inputs
from formhouse.runtime import materialize
from formhouse.schema import CABINET_SCHEMA, COMMENT_COLUMN, STORED_RESPONSES_SCHEMA
from formhouse.sinks.catalog import Warehouse
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_records,
    make_response,
    read_data_files,
)

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2024, month, 5) for month in (1, 2, 3, 4))


@pytest.fixture
def layer(spark):
    return lambda *rows: make_dataframe(spark, rows, STORED_RESPONSES_SCHEMA)


def test_rebuild_removes_stale_data_and_view_reflects_latest_publish(
    spark, layer, warehouse, tmp_path
):
    cabinet_df = make_dataframe(spark, [("Alfa", 2024)], CABINET_SCHEMA)
    build_warehouse(
        layer(make_response("Old", JANUARY), make_response("Old", MARCH)),
        cabinet_df,
        warehouse,
    )
    # Simulate a new session, where the stored tables are not registered in the catalog.
    spark.sql(f"DROP TABLE {warehouse.full_name(star.FACT_TABLE)}")
    build_warehouse(layer(make_response("New", FEBRUARY)), cabinet_df, warehouse)

    table_stats = describe_warehouse(warehouse).drop("object_name").collect()
    assert table_stats == [(1, FEBRUARY.date(), FEBRUARY.date(), 1)] * 10
    assert [path.name for path in tmp_path.glob("*/*/copy_0/month=*")] == [
        "month=2024-02-01"
    ] * 5
    assert len(warehouse.scan_table(star.FACT_TABLE).first().event_id) == 16

    publish_table(
        warehouse,
        star.FACT_TABLE,
        star.fact_rates_by_responses(layer(make_response("New", APRIL))),
    )
    assert [
        row["timestamp"]
        for row in collect_sorted_records(warehouse.scan_table(star.REPORTING_VIEW))
    ] == [APRIL]


def test_failed_rebuild_leaves_complete_tables_readable_after_reopen(
    spark, layer, warehouse
):
    def get_state(wh):
        time_columns = (
            (star.EVENTS_TABLE, "held_at"),
            (star.FACT_TABLE, "timestamp"),
            (star.REPORTING_VIEW, "timestamp"),
        )
        months = [
            [r[column].month for r in collect_sorted_records(wh.scan_table(name))]
            for name, column in time_columns
        ]
        return wh.is_built(), *months

    cabinet_df = make_dataframe(spark, [("Alfa", 2024)], CABINET_SCHEMA)
    new_df = layer(make_response("Kelas", MARCH))
    build_warehouse(layer(make_response("Kelas", JANUARY)), cabinet_df, warehouse)
    # Only the fact table reads the comment column, so the rebuild fails at that table.
    failing_df = materialize(new_df).withColumn(
        COMMENT_COLUMN, raise_error("damaged").cast("string")
    )
    with pytest.raises(PySparkException, match="damaged"):
        build_warehouse(failing_df, cabinet_df, warehouse)
    assert get_state(warehouse) == (False, [3], [1], [1])

    warehouse.unregister()
    assert not spark.catalog.listTables(warehouse.name)
    reopened = reopen_warehouse(spark.newSession(), warehouse.name, warehouse.location)
    assert get_state(reopened) == (False, [3], [1], [1])
    build_warehouse(new_df, cabinet_df, reopened)
    assert get_state(reopened) == (True, [3], [3], [3])


def test_reopen_reads_changed_schema_without_modifying_files(
    spark, warehouse, tmp_path
):
    warehouse.replace_table(spark.range(2), "scratch")
    warehouse.replace_table(spark.sql("SELECT 'it''s' AS name"), "scratch")
    files_before = read_data_files(tmp_path)
    for _ in range(2):
        reopened = reopen_warehouse(
            spark, f"{warehouse.name}_again", warehouse.location
        )
        assert collect_sorted_records(reopened.scan_table("scratch")) == [
            {"name": "it's"}
        ]
    assert read_data_files(tmp_path) == files_before


def test_star_join_does_not_require_persisted_tables(spark, odd_dir):
    responses_df, cabinet_df = read_star_inputs(spark, odd_dir)
    dimensions = {
        dim.table: star.build_label_dimension(responses_df, dim)
        for dim in star.LABEL_DIMENSIONS
    }
    dimensions[star.EVENTS_TABLE] = star.dim_events(
        star.dim_events_history(responses_df, cabinet_df)
    )
    joined_df = star.star_join(star.fact_rates_by_responses(responses_df), dimensions)
    assert_same_rows(joined_df, queries.view_fact_rates_by_responses(spark, odd_dir))


@pytest.mark.parametrize(
    ("query", "column", "latest_first"),
    [
        (queries.dim_events, "held_at", True),
        (queries.fact_rates_by_responses, "timestamp", True),
        (queries.dim_instances, "instance_name", False),
    ],
)
def test_query_results_are_sorted(spark, odd_dir, query, column, latest_first):
    values = query(spark, odd_dir).toArrow()[column].drop_null().to_pylist()
    assert values == sorted(values, reverse=latest_first)


def test_sample_copy_contains_up_to_ten_source_rows(spark, data_dir):
    cabinet_df = spark.read.parquet(f"{data_dir}/cabinet.parquet")
    sample_df = queries.cabinet_sample_copy(spark, data_dir)
    assert sample_df.count() == min(10, cabinet_df.count())
    assert sample_df.exceptAll(cabinet_df).isEmpty()


def test_copy_sample_overwrites_previous_sample(spark, warehouse):
    for _ in range(2):
        warehouse.copy_sample(spark.range(50), "scratch")
    assert warehouse.scan_table("scratch").count() == 10


def test_warehouse_name_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, "a`; DROP DATABASE b", str(tmp_path))
