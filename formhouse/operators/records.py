"""Serialization, validation and schema inference for JSON load records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from formhouse.functions import json_text, times
from formhouse.functions.cells import cell, deduplicate_cells, get_last_value
from formhouse.functions.names import column_name, event_from_title, table_slug
from formhouse.operators.groups import prevent_recomputation, keep_latest_load
from formhouse.operators.headers import keep_last_cells
from formhouse.operators.joins import join_by_size
from formhouse.operators.responses import filter_accepted_rows
from formhouse.schema import (
    DATE_HEADER,
    LOAD_RECORDS_SCHEMA,
    ROW_KEY_COLUMNS,
    TIME_HEADER,
)

LOADED_RECORDS_SCHEMA = {
    "line_id": "bigint",
    "event_slug": "string",
    "load_timestamp": "timestamp_ntz",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "filled_fields": "bigint",
    "event": "string",
    "fields": "array<struct<name:string,key:string,value:string,quoted:boolean>>",
}
REJECTED_LINES_SCHEMA = LOAD_RECORDS_SCHEMA | {
    "event_slug": "string",
    "reject_reason": "string",
}
EXPORTED_RECORDS_SCHEMA = LOAD_RECORDS_SCHEMA | {
    "sheet_id": "string",
    "row_no": "bigint",
    "date": "date",
    "key_count": "bigint",
    "integer_count": "bigint",
}

# Maps each inferred column type to its Spark SQL type.
COLUMN_TYPES = {
    "boolean": "boolean",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


def to_json_records(rows: DataFrame) -> DataFrame:
    """Serialize sheet rows with a ``load_timestamp`` to JSON, keyed by their original headers.

    Whole numbers become JSON integers and all other values remain strings, preserving leading
    zeros. The parsed timestamp and date overwrite any cells with the same headers.
    """
    answers = F.filter(
        "cells", lambda item: ~item["header"].isin("", TIME_HEADER, DATE_HEADER)
    )
    time_cells = array(
        cell(lit(TIME_HEADER), times.format_iso_timestamp(col("timestamp"))),
        cell(lit(DATE_HEADER), col("date").cast("string")),
    )
    return (
        keep_last_cells(
            filter_accepted_rows(rows).withColumn("cells", concat(time_cells, answers))
        )
        .withColumn("as_texts", to_json(map_from_entries("cells")))
        .withColumn("record", json_text.unquote_integers(col("as_texts")))
        .withColumns(
            {
                "line_id": xxhash64(*ROW_KEY_COLUMNS, "load_timestamp"),
                "event": event_from_title(col("title")),
                "key_count": size("cells").cast("bigint"),
                "integer_count": expr(
                    "(octet_length(as_texts) - octet_length(record)) div 2"
                ),
            }
        )
        .select(*EXPORTED_RECORDS_SCHEMA)
    )


def to_sheet_rows(records: DataFrame) -> DataFrame:
    """Convert loaded records to sheet rows, with one sheet per table and ``line_id`` as row order.

    The title is the plain event name, so cleanse the result without ``decorated_titles``.
    """
    return records.select(
        col("event_slug").alias("sheet_id"),
        col("event").alias("title"),
        col("line_id").alias("row_no"),
        transform("fields", lambda field: cell(field["key"], field["value"])).alias(
            "cells"
        ),
        "load_timestamp",
    )


def get_latest_lines(records: DataFrame) -> DataFrame:
    """Return the lines of each table's latest load, deduplicated by ``line_id``."""
    return keep_latest_load(records).dropDuplicates(["line_id"])


def to_typed_cells(records: DataFrame, column_types: DataFrame) -> DataFrame:
    """Unpivot to one row per record and table column, with the value cast into ``<type>_value``."""
    table_schemas = column_types.groupBy("event_slug").agg(
        collect_list(struct("column_name", "data_type")).alias("columns")
    )
    columns_with_text = transform(
        "columns",
        lambda column: column.withField(
            "text", get_last_value(col("fields"), column["column_name"], "name")
        ),
    )
    cells = join_by_size(records, table_schemas, ["event_slug"]).select(
        "event_slug", "line_id", inline(columns_with_text)
    )
    value_columns = {
        f"{type_name}_value": when(col("data_type") == type_name, col("text")).cast(
            spark_type
        )
        for type_name, spark_type in COLUMN_TYPES.items()
    }
    return cells.withColumns(value_columns).drop("text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON record into ``members``, which is null for malformed records."""
    return lines.withColumn(
        "members", prevent_recomputation(json_text.json_members(col("record")))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into the loaded-record columns and set ``reject_reason`` on invalid ones."""
    members = col("members")
    non_null_values = array_compact(deduplicate_cells(members, "key")["value"])
    reject_reason = (
        when(members.isNull(), "malformed")
        .when(col("date").isNull(), "missing_date")
        .when(times.parse_iso_date(col("date")).isNull(), "unreadable_date")
    )
    return (
        parse_lines(lines)
        .withColumns(
            {
                "date": get_last_value(members, DATE_HEADER, "key"),
                "timestamp": get_last_value(members, TIME_HEADER, "key"),
            }
        )
        .withColumns(
            {
                "reject_reason": reject_reason,
                "date": times.parse_iso_date(col("date")),
                "timestamp": times.parse_iso_timestamp(col("timestamp")),
                "event_slug": table_slug(col("event")),
                "filled_fields": size(non_null_values).cast("bigint"),
                "fields": _members_to_fields(members),
            }
        )
        .drop("members")
    )


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the valid records from the output of :func:`validate_lines`."""
    return validated.filter(col("reject_reason").isNull()).select(
        *LOADED_RECORDS_SCHEMA
    )


def filter_invalid_lines(validated: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their ``reject_reason``, deduplicated by ``line_id``."""
    invalid = validated.filter(col("reject_reason").isNotNull())
    return invalid.select(*REJECTED_LINES_SCHEMA).dropDuplicates(["line_id"])


def infer_column_types(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values per ``keys`` and column, without sampling."""
    fields = records.select(*keys, inline(deduplicate_cells(col("fields"), "name")))
    common_type_mask = bit_and(json_text.fitting_types(col("value"), col("quoted")))
    return fields.groupBy(*keys, col("name").alias("column_name")).agg(
        json_text.narrowest_type(common_type_mask).alias("data_type"),
        count("value").alias("filled"),
    )


def infer_load_schemas(lines: DataFrame) -> DataFrame:
    """Infer the schema of each event's loads from their well-formed records."""
    parsed = parse_lines(lines.dropDuplicates(["line_id"]))
    records = parsed.withColumn("fields", _members_to_fields(col("members")))
    return infer_column_types(records, ["event", "load_timestamp"])


def _members_to_fields(members: Column) -> Column:
    return transform(
        members,
        lambda member: struct(
            column_name(member["key"]).alias("name"),
            member["key"].alias("key"),
            member["value"].alias("value"),
            member["quoted"].alias("quoted"),
        ),
    )
