"""A write-ahead log for rows that are about to overwrite part of a table.

Spark overwrites a partition by deleting it and renaming the new one into place. If the new rows
were derived from the table itself, a failure between those steps would lose them. They are
therefore written to the journal first, so that the next writer can replay them.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from formhouse.paths import path_exists, read_marker, write_marker
from formhouse.runtime import empty_frame, kept_on_failure

Publisher = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Journal:
    """A journal at ``path``, with marker files for the last recorded and last published entry."""

    spark: SparkSession
    path: str

    def commit(self, df: DataFrame, label: str, publish: Publisher) -> None:
        """Journal ``df``, then publish it. The previous entry must already have been recovered."""
        with kept_on_failure(df, self.path) as entry_id:
            write_marker(self.spark, f"{self.path}/recorded", f"{entry_id} {label}")
            self._publish(entry_id, self.spark.read.schema(df.schema), publish)

    def recover(self, publish: Publisher) -> str:
        """Replay the last entry unless it is marked as published, and return its label."""
        entry_id, _, label = read_marker(self.spark, f"{self.path}/recorded").partition(
            " "
        )
        if entry_id and entry_id != read_marker(self.spark, f"{self.path}/published"):
            self._publish(entry_id, self.spark.read, publish)
        if entry_id and path_exists(self.spark, f"{self.path}/{entry_id}/*.parquet"):
            # Purge rows left by an interrupted run so they cannot survive a later erasure request.
            empty_df = empty_frame(
                self.spark, {"entry": "string", "published": "boolean"}
            )
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(f"{self.path}/{entry_id}", "overwrite", "published")
        return label

    def _publish(
        self, entry_id: str, reader: DataFrameReader, publish: Publisher
    ) -> None:
        publish(reader.parquet(f"{self.path}/{entry_id}"))
        write_marker(self.spark, f"{self.path}/published", entry_id)
