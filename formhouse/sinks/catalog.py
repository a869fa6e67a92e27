"""The warehouse: Parquet tables and views in a single Spark catalog database.

Each table folder holds two copies for blue/green replacement. New data is written to the inactive
copy, and the table location is then switched atomically, so readers see either the old or the new
table, never a partial write. The current version is stored alongside the copies, so the catalog
can be restored from the files alone.
"""

import re
import threading
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from formhouse.functions.times import in_months, month_bucket
from formhouse.paths import (
    children,
    qualify_path,
    read_counter,
    read_marker,
    write_counter,
    write_marker,
)
from formhouse.schema import to_ddl

MONTH_COLUMN = "month"

# Without this lock, two threads registering the same missing table could drop each other's table.
_REGISTRATION_LOCK = threading.Lock()


class Warehouse:
    """The catalog database ``name``, with external tables stored under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = _validate_identifier(name)
        self.location = qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION ?", [self.location]
        )

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.name}`.`{_validate_identifier(table)}`"

    def mark_building(self) -> None:
        """Record that a build has started replacing tables."""
        write_marker(self.spark, f"{self.location}/_BUILD", "started")

    def mark_built(self) -> None:
        """Record that the build has published all its tables and views."""
        write_marker(self.spark, f"{self.location}/_BUILD", "finished")

    def is_built(self) -> bool:
        """Return whether the latest build finished, in this session or another."""
        return read_marker(self.spark, f"{self.location}/_BUILD") == "finished"

    def register_tables(self) -> list[str]:
        """Register all stored tables in the catalog and return their names. Files are unchanged."""
        return [
            table
            for table in children(self.spark, self.location)
            if self._register(table)
        ]

    def unregister(self) -> None:
        """Drop this warehouse's tables and views from the catalog, keeping their files."""
        stored_tables = children(self.spark, self.location)
        for entry in self._ddl_session.catalog.listTables(self.name):
            if entry.tableType == "VIEW":
                self.spark.sql(f"DROP VIEW {self.full_name(entry.name)}")
            elif entry.tableType == "EXTERNAL" and entry.name in stored_tables:
                self.spark.sql(f"DROP TABLE {self.full_name(entry.name)}")

    def scan_table(self, table: str) -> DataFrame:
        """Read a table or view without its month partition column."""
        return self.spark.table(self.full_name(table)).drop(MONTH_COLUMN)

    def scan_months(self, table: str, months: Iterable[str]) -> DataFrame:
        """Read the given month partitions, each identified by the ISO date of its first day."""
        # The table may be unregistered in this session, or its file listing stale after a failed write.
        self._register(table)
        df = self.spark.table(self.full_name(table))
        return df.filter(in_months(col(MONTH_COLUMN), months)).drop(MONTH_COLUMN)

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Replace a table with ``df``, which may be derived from that same table."""
        # After a failure, the catalog may still point at the copy that is about to be overwritten.
        self._register(_validate_identifier(table))
        version = self._version(table) + 1
        copy_path = self._copy(table, version)
        self.write_copy(df, copy_path)
        write_marker(self.spark, f"{copy_path}/_columns", to_ddl(dict(df.dtypes)))
        write_counter(self.spark, f"{self.location}/{table}/_version", version)
        self._register(table)

    def replace_monthly_table(self, df: DataFrame, table: str, on: str) -> None:
        """Replace a table with ``df``, partitioned by the month of column ``on``."""
        self.replace_table(partition_by_month(df, on), table)

    def replace_months(self, df: DataFrame, table: str, on: str) -> None:
        """Overwrite the month partitions present in ``df``, in place in the active copy."""
        writer = partition_by_month(df, on).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self._copy(table, self._version(table)), "overwrite", MONTH_COLUMN
        )
        self.spark.catalog.refreshTable(self.full_name(table))

    def drop_month(self, table: str, month: str) -> None:
        """Delete all rows of a month partition, identified by the ISO date of its first day."""
        name = self.full_name(table)
        partition = f"PARTITION ({MONTH_COLUMN} = '{month}')"
        nulls = ", ".join("NULL" for _ in self.scan_table(table).columns)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {name} {partition} SELECT {nulls} WHERE false"
        )

    def forget_superseded(self, table: str) -> None:
        """Truncate the inactive copy of a table."""
        empty_df = self.spark.table(self.full_name(table)).limit(0)
        self.write_copy(empty_df, self._copy(table, self._version(table) + 1))

    def replace_view(self, query: str, view: str) -> None:
        """Create or update a view, which reflects later changes to its underlying tables."""
        name = self.full_name(view)
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")
        # CREATE OR REPLACE is not atomic: the view would briefly be missing.
        self.spark.sql(f"ALTER VIEW {name} AS {query}")

    def copy_sample(self, source_df: DataFrame, table: str, num_rows: int = 10) -> None:
        """Replace a table with a few arbitrary rows of ``source_df`` as a read/write smoke test."""
        self.replace_table(source_df.limit(num_rows), table)

    def write_copy(self, df: DataFrame, folder: str) -> None:
        """Write the data files of a table's next copy."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            folder, "overwrite", MONTH_COLUMN if MONTH_COLUMN in df.columns else None
        )

    def _version(self, table: str) -> int:
        return read_counter(self.spark, f"{self.location}/{table}/_version")

    def _copy(self, table: str, version: int) -> str:
        return f"{self.location}/{_validate_identifier(table)}/copy_{version % 2}"

    def _register(self, table: str) -> bool:
        """Point a table's catalog entry at its active copy. Return False if it has none."""
        with _REGISTRATION_LOCK:
            return self._point_at_current_copy(table)

    def _point_at_current_copy(self, table: str) -> bool:
        version = self._version(table)
        if not version:
            return False
        name = self.full_name(table)
        copy_path = self._copy(table, version)
        session = self._ddl_session
        schema = StructType.fromDDL(read_marker(self.spark, f"{copy_path}/_columns"))
        property_query = f"SHOW TBLPROPERTIES {name} ('published_columns')"
        published_ddl = (
            session.catalog.tableExists(name)
            and session.sql(property_query).first().value
        )
        if published_ddl == schema.toDDL():
            session.sql(f"ALTER TABLE {name} SET LOCATION ?", [copy_path])
        else:
            partition_clause = (
                f"PARTITIONED BY ({MONTH_COLUMN})"
                if MONTH_COLUMN in schema.names
                else ""
            )
            session.sql(f"DROP TABLE IF EXISTS {name}")
            session.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} "
                "LOCATION ? TBLPROPERTIES ('published_columns' = ?)",
                [copy_path, schema.toDDL()],
            )
        self.spark.catalog.refreshTable(name)
        return True

    @cached_property
    def _ddl_session(self) -> SparkSession:
        # Tables created here discover partitions by file listing, so a swap only changes the location.
        session = self.spark.newSession()
        session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        return session


def partition_by_month(df: DataFrame, on: str) -> DataFrame:
    """Derive ``month`` from column ``on``, then rebalance and sort for a partitioned write."""
    # Sorted files let Parquet statistics skip most of a month when filtering on a narrower range.
    monthly_df = df.withColumn(MONTH_COLUMN, month_bucket(col(on))).hint(
        "rebalance", MONTH_COLUMN
    )
    return monthly_df.sortWithinPartitions(MONTH_COLUMN, desc(on))


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"use only letters, digits and underscores in a name: {name!r}"
        )
    return name
