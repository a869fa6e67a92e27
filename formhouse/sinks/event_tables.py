"""Per-event tables, stored as ``event_table=<name>/date=<day>`` and fully overwritten on load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formhouse.functions.names import folder_name
from formhouse.operators.wide import drop_empty
from formhouse.schema import Schema
from formhouse.sinks.partitioned import PartitionedTable

EVENT_PARTITION_COLUMN = "event_table"


class EventTables(PartitionedTable):
    """One table per value of ``event_column``, partitioned by ``date`` if the schema has it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        event_column: str = "event_slug",
    ) -> None:
        date_partition = {"date": col("date")} if "date" in schema else {}
        super().__init__(
            spark,
            path,
            schema,
            {EVENT_PARTITION_COLUMN: folder_name(col(event_column))} | date_partition,
        )
        self._by = event_column

    def write_event_tables(self, df: DataFrame, journal_as: str | None = None) -> None:
        """Overwrite the table of every event in ``df``, leaving other events' files untouched.

        Date partitions that an overwritten event no longer has are removed.
        """
        self.replace_folders(df, journal_as=journal_as)

    def read_event(self, name: str) -> DataFrame:
        """Read one event's rows, scanning only that event's files."""
        return self._scan_folder(self.spark.sql("SELECT ?", [name]).toDF(self._by))

    def read_filled(self, name: str) -> DataFrame:
        """Read one event's rows, dropping empty columns."""
        return drop_empty(self.read_event(name))
