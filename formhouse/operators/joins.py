"""Joins between a large DataFrame and a smaller one whose size is only known at runtime."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length

MAX_BROADCAST_BYTES = 64 * 2**20

_HASH_ENTRY_BYTES = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame to estimate whether it is small enough to broadcast."""
    string_columns = [df[name].cast("string") for name in df.columns]
    row_bytes = octet_length(concat_ws("", *string_columns)) + _HASH_ENTRY_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def join_by_size(
    rows: DataFrame, smaller: DataFrame, keys: Collection[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``smaller`` fits, and a skew-tolerant shuffle join otherwise.

    Spark cannot predict that a filter or ``distinct`` leaves few rows, and would shuffle all of
    ``rows`` before finding out. The size check means that ``smaller`` is evaluated twice, so it
    should be cheap to compute.
    """
    if fits_broadcast(smaller):
        return rows.join(broadcast(smaller), list(keys), how)
    return join_aggregated(rows, smaller, keys, how)


def join_aggregated(
    rows: DataFrame, aggregated: DataFrame, keys: Collection[str], how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame grouped by the same ``keys``, allowing Spark to split skewed partitions.

    Spark optimizes a skewed join only if both sides come directly from a shuffle. The aggregated
    side is already partitioned by the join keys, so a rebalance hint is used to force one.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def semi_join(rows: DataFrame, other: DataFrame, keys: Collection[str]) -> DataFrame:
    """Return the rows whose ``keys`` have a match in ``other``."""
    matched = join_by_size(rows, other.select(*keys).distinct(), keys, "left_semi")
    return matched.select(*rows.columns)


def anti_join(rows: DataFrame, other: DataFrame, keys: Collection[str]) -> DataFrame:
    """Return the rows whose ``keys`` have no match in ``other``."""
    unmatched = join_by_size(rows, other.select(*keys).distinct(), keys, "left_anti")
    return unmatched.select(*rows.columns)
