"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from formhouse.runtime import materialize

Batches = Iterator[pa.RecordBatch]

ROW_STRUCT_COLUMN = "row"


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a struct alongside the helper ``columns`` to avoid name collisions."""
    helper_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select(struct("*").alias(ROW_STRUCT_COLUMN), *helper_columns)


def unwrap_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Undo :func:`wrap_rows`, keeping ``extra_columns``, which overwrite same-named fields."""
    extra_names = {name.lower() for name in extra_columns}
    names = [
        name
        for name in df.schema[ROW_STRUCT_COLUMN].dataType.names
        if name.lower() not in extra_names
    ]
    return df.select(
        *[col(ROW_STRUCT_COLUMN)[name].alias(name) for name in names], *extra_columns
    )


def null_safe_join_key(value: Column) -> Column:
    """Encode a value as a non-null string join key, so that nulls match only other nulls."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def utf8_byte_length(text: Column | str) -> Column:
    """Return the length of a string in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("bigint")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_column: str
) -> DataFrame:
    """Add ``output_column``: the sum of a non-null integer ``amount`` over all preceding rows.

    A global window would send every row through one task. Instead, the rows are range-partitioned,
    each partition computes a local prefix sum, and only the partition totals are combined. The
    sorted rows are materialised because recomputing them could sample different range boundaries.
    ``df`` is evaluated twice.
    """

    def add_local_prefix_sum(batches: Batches) -> Batches:
        running_total = 0
        for batch in batches:
            amounts = batch["_amount"].to_numpy()
            yield batch.append_column(
                "_within", pa.array(running_total + np.cumsum(amounts) - amounts)
            )
            running_total += int(amounts.sum())

    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_amount": amount.cast("bigint"), "_range": spark_partition_id()})
    )
    schema = sorted_df.withColumn("_within", col("_amount")).schema
    local_sums = materialize(sorted_df.mapInArrow(add_local_prefix_sum, schema))
    offset = F.sum("_total").over(Window.orderBy("_range")) - col("_total")
    partition_offsets = (
        local_sums.groupBy("_range")
        .agg(F.sum("_amount").alias("_total"))
        .select("_range", offset.alias("_earlier"))
    )
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    joined = local_sums.join(broadcast(partition_offsets), "_range")
    return joined.select(
        *df.columns, (col("_earlier") + col("_within")).alias(output_column)
    )
