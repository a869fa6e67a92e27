"""Read a single event from the lake as a wide table with one column per question."""

from pyspark.sql import DataFrame

from formhouse.operators.headers import sanitize_column_names
from formhouse.operators.records import COLUMN_TYPES
from formhouse.operators.wide import collect_column_types, drop_empty, pivot_fields
from formhouse.schema import RAW_LAYER_SCHEMA
from formhouse.sinks.lake import Lake


def read_raw_table(lake: Lake, event_slug: str) -> DataFrame:
    """Read an event's raw responses as strings, using the column names from its forms."""
    return pivot_fields(lake.raw.read_event(event_slug).select(*RAW_LAYER_SCHEMA))


def read_cleansed_table(lake: Lake, event_slug: str) -> DataFrame:
    """Read an event's cleansed responses, pivoting extra answers and dropping empty columns."""
    responses_df = lake.cleansed.read_event(event_slug).withColumnRenamed(
        "extras", "cells"
    )
    return drop_empty(pivot_fields(sanitize_column_names(responses_df).drop("cells")))


def read_typed_table(lake: Lake, event_slug: str) -> DataFrame:
    """Read an event's JSON records with one column per field, typed as inferred at load time."""
    column_types_df = lake.column_types.read_event(event_slug).select(
        "column_name", "data_type"
    )
    column_types = collect_column_types(
        column_types_df.replace(COLUMN_TYPES, subset="data_type")
    )
    return pivot_fields(
        lake.loaded.read_event(event_slug).select("fields"), column_types
    )
