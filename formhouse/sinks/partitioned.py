"""Partitioned Parquet tables that are overwritten by partition or by top-level folder.

A single Spark overwrite clears the target folders, and tasks then write the new files. Overwrites
are idempotent. The output is plain partitioned Parquet, compatible with any reader. Concurrent
writers to the same table are not supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    when,
)

from formhouse.operators.joins import join_by_size
from formhouse.paths import path_exists
from formhouse.runtime import empty_frame, staged
from formhouse.schema import Schema, to_ddl
from formhouse.sinks import small_files
from formhouse.sinks.journal import Journal
from formhouse.sinks.small_files import FOLDER_COLUMN

# Merge flags: whether a row is not yet stored, and whether it replaces a stored row.
IS_NEW = "_is_new"
DISPLACES = "_displaces"

# Flags a placeholder row that carries no data and only identifies a folder to overwrite.
_NAME_ONLY = "_name_only"
# Hive convention for a null or empty partition value, recognized by Spark and other readers.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# A dynamic overwrite must write a file to each folder. Readers ignore underscore-prefixed files.
_OVERWRITE_MARKER_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.output.basename": "_replaced",
    # Avoid writing a checksum file for each marker on a local or mounted filesystem.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class PartitionedTable:
    """A table at ``path``, partitioned by ``partitions`` in outermost-first order.

    Each partition key is a schema column or a path-safe string derived from the row. Reading or
    writing a subset of folders never lists the others, and runs a small, fixed number of Spark
    jobs regardless of how many folders are involved.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partitions: Mapping[str, Column],
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = dict(schema)
        self._stored = dict.fromkeys(partitions, "string") | self.schema
        self._partitions = {
            name: expr.cast(self._stored[name]) for name, expr in partitions.items()
        }
        self._top = next(iter(partitions))
        self._journal = Journal(spark, f"{path}.journal")

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return path_exists(self.spark, self.path)

    def read(self, *columns: str) -> DataFrame:
        """Read the whole table. Columns resolve by name and are null where a file lacks them.

        Pass ``columns`` to read only those columns.
        """
        if not self.exists():
            return self._nothing(columns)
        return self._scan(
            small_files.list_top_level_folders(self.spark, self.path), columns
        )

    def read_folders_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows of the top-level folders present in ``df``."""
        return self._scan(_with_partition_path(self._keys(df, [self._top])))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows of only the partitions present in ``df``."""
        return self._scan(_with_partition_path(self._keys(df, list(self._partitions))))

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        # Stage first: the input may depend on this table, which a retried task would see modified.
        with staged(self._keyed(df)) as staged_df:
            self._write(staged_df)

    def replace_partitions(self, df: DataFrame, journal_as: str | None = None) -> None:
        """Overwrite only the partitions present in ``df``.

        If ``df`` is derived from this table, it needs a ``journal_as`` label and must have been
        read after :meth:`recover`.
        """
        self._replace(self._keyed(df), journal_as)

    def merge_partitions(self, df: DataFrame, journal_as: str) -> None:
        """Like :meth:`replace_partitions`, for rows flagged with ``IS_NEW`` and ``DISPLACES``.

        A partition with no replaced rows keeps its files, and only the new rows are appended.
        Recovery overwrites whole partitions, so it never creates duplicates.
        """
        flagged_df = df.select(*self.schema, IS_NEW, DISPLACES).withColumns(
            self._partitions
        )
        self._journal.commit(flagged_df, journal_as, self._publish_changes)

    def replace_folders(
        self,
        df: DataFrame,
        also_clear_df: DataFrame | None = None,
        journal_as: str | None = None,
    ) -> None:
        """Clear the top-level folders present in ``df`` or ``also_clear_df``, then write ``df``."""
        self.recover()
        keyed_df = self._keyed(df).withColumn(_NAME_ONLY, lit(False))
        if also_clear_df is not None and self.exists():
            placeholder_df = self._keys(also_clear_df, [self._top]).withColumn(
                _NAME_ONLY, lit(True)
            )
            keyed_df = keyed_df.unionByName(placeholder_df, allowMissingColumns=True)
        self._replace(keyed_df, journal_as)

    def recover(self) -> str:
        """Complete the last journaled write if it was interrupted, and return its label."""
        return self._journal.recover(self._publish)

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema).withColumns(self._partitions)

    def _keys(self, df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        return df.select(
            *[self._partitions[name].alias(name) for name in partition_columns]
        ).distinct()

    def _nothing(self, columns: Sequence[str] = ()) -> DataFrame:
        return empty_frame(self.spark, self.schema).select(*(columns or self.schema))

    def _scan(self, folders_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        if not self.exists():
            return self._nothing(columns)
        columns = columns or list(self.schema)
        data_schema = {
            name: self.schema[name] for name in columns if name not in self._partitions
        }
        partition_exprs = {
            name: _extract_partition_value(name).cast(self._stored[name])
            for name in self._partitions
        }
        df = small_files.read_folders(folders_df, self.path, data_schema)
        return df.withColumns(partition_exprs).select(*columns)

    def _scan_folder(self, key_df: DataFrame) -> DataFrame:
        """Read a single row's top-level folder as a file scan that supports predicate pushdown."""
        folder = f"{self.path}/{_with_partition_path(self._keys(key_df, [self._top])).first()[FOLDER_COLUMN]}"
        if not path_exists(self.spark, folder):
            return self._nothing()
        reader = self.spark.read.schema(to_ddl(self._stored)).option(
            "basePath", self.path
        )
        return reader.parquet(folder).select(*self.schema)

    def _replace(self, keyed_df: DataFrame, journal_as: str | None) -> None:
        if journal_as is not None:
            self._journal.commit(keyed_df, journal_as, self._publish)
        elif self.exists():
            with staged(keyed_df) as staged_df:
                self._publish(staged_df)
        else:
            self._publish(keyed_df)

    def _publish(self, keyed_df: DataFrame) -> None:
        data_df = keyed_df.drop(IS_NEW, DISPLACES)
        partition_columns = list(self._partitions)
        if _NAME_ONLY in keyed_df.columns:
            data_df = keyed_df.filter(~col(_NAME_ONLY)).drop(_NAME_ONLY)
            partition_columns = [self._top]
        if self.exists():
            self._overwrite_folders(keyed_df.select(*partition_columns).distinct())
        self._write(data_df)

    def _publish_changes(self, flagged_df: DataFrame) -> None:
        partition_columns = list(self._partitions)
        stale_keys_df = (
            flagged_df.filter(col(DISPLACES)).select(*partition_columns).distinct()
        )
        stale_folders_df = _with_partition_path(stale_keys_df).select(
            FOLDER_COLUMN, lit(True).alias("_emptied")
        )
        output_df = flagged_df.withColumn(
            FOLDER_COLUMN, _build_partition_path(partition_columns)
        )
        output_df = join_by_size(output_df, stale_folders_df, [FOLDER_COLUMN], "left")
        if self.exists():
            self._overwrite_folders(stale_keys_df)
        self._write(
            output_df.filter(col(IS_NEW) | col("_emptied")).select(*self._stored)
        )

    def _overwrite_folders(self, keys_df: DataFrame) -> None:
        """Clear the existing folders in ``keys_df``, including subpartitions, in a single write."""
        string_keys_df = keys_df.select(
            *[col(name).cast("string") for name in keys_df.columns]
        )
        existing_df = small_files.filter_existing_folders(
            _with_partition_path(string_keys_df), self.path
        )
        writer = small_files.repartition_paths(
            existing_df, self._top
        ).write.partitionBy(*keys_df.columns)
        writer.options(**_OVERWRITE_MARKER_OPTIONS).mode("overwrite").text(self.path)

    def _write(self, keyed_df: DataFrame) -> None:
        output_df = keyed_df.withColumn(
            FOLDER_COLUMN, _build_partition_path(list(self._partitions))
        )
        small_files.write_folders(output_df.drop(*self._partitions), self.path)


def _build_partition_path(partition_columns: Sequence[str]) -> Column:
    def build_segment(name: str) -> Column:
        value = col(name).cast("string")
        return concat(
            lit(f"{name}="), when(value != "", value).otherwise(_NULL_PARTITION_VALUE)
        )

    return concat_ws("/", *map(build_segment, partition_columns))


def _with_partition_path(keys_df: DataFrame) -> DataFrame:
    return keys_df.withColumn(FOLDER_COLUMN, _build_partition_path(keys_df.columns))


def _extract_partition_value(name: str) -> Column:
    return nullif(
        regexp_extract(FOLDER_COLUMN, f"(?:^|/){name}=([^/]*)", 1),
        lit(_NULL_PARTITION_VALUE),
    )
