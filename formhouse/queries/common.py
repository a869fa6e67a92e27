"""Dates, input readers and temporary output locations shared by the built-in queries."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from formhouse.operators.discovery import (
    LoadWindows,
    find_changed_sheets,
    filter_eligible_sheets,
    select_rows_to_load,
)
from formhouse.operators.responses import enrich_responses
from formhouse.runtime import create_temp_folder
from formhouse.sinks.catalog import Warehouse
from formhouse.sinks.exports import write_csv_folder, write_json_lines
from formhouse.sinks.lake import Lake
from formhouse.sources.tables import Inputs, open_inputs

# Loads run on Mondays at 03:00.
ALL_WEEKLY_WINDOWS = LoadWindows(datetime(2022, 6, 6, 3), datetime(2025, 2, 24, 3))
WEEK_START = datetime(2025, 2, 17, 3)
DEFAULT_WEEK = LoadWindows(WEEK_START, WEEK_START)
WEEK_END = WEEK_START + DEFAULT_WEEK.length

BACKFILL_PAUSE = datetime(2023, 12, 25, 3)
LAST_DIMENSION_BUILD = datetime(2024, 6, 3, 3)
TRAINING_CUTOFF = date(2024, 7, 1)


def stored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleansed layer written by previous loads."""
    return open_inputs(spark, data_dir)["stored_responses"]


def read_star_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the star schema's inputs: the stored responses and the cabinet table."""
    inputs = open_inputs(spark, data_dir)
    return inputs["stored_responses"], inputs["cabinet"]


def read_enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted sheet rows, harmonised and enriched but not yet masked."""
    inputs = open_inputs(spark, data_dir)
    return enrich_responses(inputs["sheet_rows"], inputs.header_rules())


def get_default_week_sheets(inputs: Inputs) -> DataFrame:
    """Return the sheets that changed in the default week."""
    return find_changed_sheets(inputs["form_files"], DEFAULT_WEEK)


def get_default_week_rows(inputs: Inputs) -> DataFrame:
    """Return the rows of sheets that changed in the default week, with their load timestamp."""
    return select_rows_to_load(inputs["sheet_rows"], get_default_week_sheets(inputs))


def get_eligible_exports(inputs: Inputs) -> DataFrame:
    """Return the CSV exports of eligible response sheets."""
    eligible_ids = filter_eligible_sheets(inputs["form_files"]).selectExpr(
        "id AS sheet_id"
    )
    return inputs["sheet_exports"].join(eligible_ids, "sheet_id", "left_semi")


def stage_csv_exports(inputs: Inputs) -> str:
    """Write the exports as CSV files to a temporary folder and return its path."""
    folder = create_temp_folder(inputs.spark, "exports")
    write_csv_folder(inputs["sheet_exports"], folder)
    return folder


def stage_json_lines(lines: DataFrame) -> str:
    """Write load records as JSON Lines files to a temporary folder and return its path."""
    folder = f"{create_temp_folder(lines.sparkSession, 'records')}/lines"
    write_json_lines(lines, folder)
    return folder


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty data lake in a temporary folder on shared storage."""
    return Lake(spark, create_temp_folder(spark, "lake"))


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with a unique name to avoid collisions between runs."""
    return Warehouse(
        spark, f"formhouse_{uuid.uuid4().hex}", create_temp_folder(spark, "warehouse")
    )
