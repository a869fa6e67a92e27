"""Helpers for embedding rule data in the query plan as literals."""

import json
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    try_element_at,
)

_LENGTH_BUCKETS = 64


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """Convert a nested Python value of any size to a single literal."""
    return from_json(lit(json.dumps(value)), sql_type)


def isin_with_pushdown(column: str, values: Collection[str]) -> Column:
    """Build an ``IN`` predicate over many strings that can be pushed down to the Parquet scan."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return expr(f"`{column}` IN ({literals})" if values else "false")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the system time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def map_lookup(
    key: Column, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up ``key`` in ``mapping`` by exact match, returning null if it is absent.

    Spark map lookups are linear scans, so entries are bucketed by key length and only one
    small map is searched.
    """
    buckets = [{} for _ in range(_LENGTH_BUCKETS)]
    for map_key, value in mapping.items():
        buckets[len(map_key.encode()) % _LENGTH_BUCKETS][map_key] = value
    lookup_table = nested_literal(buckets, f"array<map<string,{value_type}>>")
    return try_element_at(
        get(lookup_table, pmod(octet_length(key), _LENGTH_BUCKETS)), key
    )
