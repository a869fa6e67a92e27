"""Helpers for building small test inputs and comparing results."""

import shutil
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from formhouse import schema
from formhouse.operators.discovery import SPREADSHEET_MIME_TYPE
from formhouse.sinks.partitioned import PartitionedTable
from formhouse.sources.tables import TABLE_SCHEMAS


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], columns: schema.Schema
) -> pa.Table:
    """Build an Arrow table from dicts (missing keys become null) or tuples in column order."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schema.to_ddl(columns)))
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable, columns: schema.Schema
) -> DataFrame:
    """Build a DataFrame from rows in any format accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(rows, columns), schema.to_ddl(columns)
    )


def write_input_tables(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        parquet.write_table(
            make_arrow_table(tables.get(name, []), columns),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = make_dataframe(spark, [(text,) for text in texts], {"text": "string"})
    return df.select(function(col("text"))).toArrow().column(0).to_pylist()


def collect_sorted_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect a DataFrame's rows as dicts, sorted by the given columns, if any."""
    return (df.orderBy(*sort_columns) if sort_columns else df).toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def read_stored_responses(data_dir: str) -> list[dict]:
    """Read the ``stored_responses`` table from an input directory as dicts."""
    return parquet.read_table(f"{data_dir}/stored_responses.parquet").to_pylist()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, counting duplicates but ignoring row order."""
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert actual.schema.simpleString() == expected_schema.simpleString()
    actual_counts, expected_counts = (
        Counter(map(comparable, t.to_pylist()))
        for t in (actual.toArrow(), expected_table)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {sorted(extra, key=repr)[:2]}\n"
        f"{len(missing)} lacking rows, such as {sorted(missing, key=repr)[:2]}"
    )


def make_sheet_row(
    sheet_id: str, title: str, row_no: int, cells: Mapping | Sequence
) -> dict:
    """Build a sheet row from a dict of answers, or from ``(header, value)`` pairs and null cells."""
    pairs = cells.items() if isinstance(cells, Mapping) else cells
    structs = [pair and {"header": pair[0], "value": pair[1]} for pair in pairs]
    return {"sheet_id": sheet_id, "title": title, "row_no": row_no, "cells": structs}


def make_form_file(
    sheet_id: str, name: str, created_time: datetime, **overrides
) -> dict:
    """Build response sheet metadata, by default owned by another user and never modified."""
    timestamps = {"created_time": created_time, "modified_time": created_time}
    defaults = {"mime_type": SPREADSHEET_MIME_TYPE, "owners": [{"me": False}]}
    return {"id": sheet_id, "name": name} | defaults | timestamps | overrides


def make_response(event: str, timestamp: datetime, **answers) -> dict:
    """Build a stored response with its time columns derived from ``timestamp``."""
    default_labels = dict.fromkeys(("instansi", "program_studi", "pekerjaan"), "NA")
    time_fields = {
        "timestamp": timestamp,
        "load_timestamp": timestamp,
        "date": timestamp.date(),
    }
    return (
        {"event": event, "tahun_acara": timestamp.year}
        | time_fields
        | default_labels
        | answers
    )


def read_data_files(
    directory: Path, pattern: str = "**/*.parquet"
) -> dict[Path, bytes]:
    """Return the contents of the data files under a directory, keyed by path."""
    return {file: file.read_bytes() for file in directory.glob(pattern)}


class InjectedFailure(Exception):
    """Raised deliberately by tests to simulate a failure."""


def interrupt_next_write(monkeypatch, table: PartitionedTable) -> None:
    """Make the next write fail after deleting the old partitions but before writing the new ones."""
    original_write = table._write

    def delete_partitions_and_fail(keyed_df: DataFrame) -> None:
        monkeypatch.setattr(table, "_write", original_write)
        for partition in keyed_df.select(*table._partitions).distinct().collect():
            path_segments = [
                f"{column}={value}" for column, value in partition.asDict().items()
            ]
            shutil.rmtree(Path(table.path, *path_segments), ignore_errors=True)
        raise InjectedFailure

    monkeypatch.setattr(table, "_write", delete_partitions_and_fail)


def comparable(value):
    """Convert a row or value to a hashable form, rounding floats to ignore precision errors."""
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return round(value, 9) if isinstance(value, float) else value
