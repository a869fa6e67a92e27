"""Data lake layout: data layers, rejected records and load progress."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, concat_ws

from formhouse import schema
from formhouse.functions.names import folder_name
from formhouse.operators.records import LOADED_RECORDS_SCHEMA, REJECTED_LINES_SCHEMA
from formhouse.paths import path_exists, touch
from formhouse.sinks.event_tables import EventTables
from formhouse.sinks.partitioned import PartitionedTable

_REJECT_REASON_FIELD = {"reject_reason": "string"}
_NAME_COLLISIONS_SCHEMA = {
    "sheet_id": "string",
    "header": "string",
    "column_name": "string",
}
_COLUMN_TYPES_SCHEMA = {
    "event_slug": "string",
    "column_name": "string",
    "data_type": "string",
    "filled": "bigint",
}
_PROGRESS_SCHEMA = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "status": "string",
    "sitting": "bigint",
    "sheets": "bigint",
    "rows_read": "bigint",
    "rows_rejected": "bigint",
    "commit_no": "bigint",
}


@dataclass(frozen=True)
class Lake:
    """The tables under one output folder.

    Only ``cleansed`` is masked. Every other folder may contain unmasked personal data, so restrict
    access to them. A sheet's rejects and name collisions are partitioned by sheet and ``origin``
    (the ingestion route), and reflect that sheet's latest load.
    """

    spark: SparkSession
    root: str

    @property
    def raw(self) -> EventTables:
        """Responses as they were submitted."""
        return self._by_event(
            "raw", schema.RAW_LAYER_SCHEMA | schema.RAW_SOURCES_SCHEMA
        )

    @property
    def cleansed(self) -> EventTables:
        """Cleansed responses, from which the warehouse is built."""
        return self._by_event("cleansed", schema.CLEANSED_LAYER_SCHEMA)

    @property
    def loaded(self) -> EventTables:
        """Records loaded from JSON lines."""
        return self._by_event("loaded/records", LOADED_RECORDS_SCHEMA)

    @property
    def column_types(self) -> EventTables:
        """The inferred column types of each table in ``loaded``."""
        return self._by_event("loaded/columns", _COLUMN_TYPES_SCHEMA)

    @property
    def rejected_rows(self) -> PartitionedTable:
        """Sheet rows without a parseable timestamp."""
        return self._by_sheet("rejected/rows", schema.REJECTED_ROWS_SCHEMA)

    @property
    def rejected_files(self) -> PartitionedTable:
        """Malformed CSV exports."""
        return self._by_sheet(
            "rejected/files", schema.SHEET_EXPORTS_SCHEMA | _REJECT_REASON_FIELD
        )

    @property
    def rejected_lines(self) -> EventTables:
        """JSON lines that are malformed or have no parseable date."""
        return self._by_event("rejected/lines", REJECTED_LINES_SCHEMA)

    @property
    def name_collisions(self) -> PartitionedTable:
        """Headers within a sheet that map to the same column name in the raw layer."""
        return self._by_sheet("name_collisions", _NAME_COLLISIONS_SCHEMA)

    @property
    def progress(self) -> PartitionedTable:
        """Completed backfill windows."""
        partitions = {"commit_no": col("commit_no")}
        return PartitionedTable(
            self.spark, f"{self.root}/progress", _PROGRESS_SCHEMA, partitions
        )

    def mark_loaded(self, window_start: datetime) -> None:
        """Write a marker file telling downstream jobs that both layers contain this window."""
        touch(self.spark, self._signal(window_start))

    def is_loaded(self, window_start: datetime) -> bool:
        """Return whether a weekly load of this window has written both layers."""
        return path_exists(self.spark, self._signal(window_start))

    def _signal(self, window_start: datetime) -> str:
        return f"{self.root}/signals/{window_start:%Y%m%dT%H%M%S}.loaded"

    def _by_event(self, name: str, table_schema: schema.Schema) -> EventTables:
        return EventTables(self.spark, f"{self.root}/{name}", table_schema)

    def _by_sheet(self, name: str, table_schema: schema.Schema) -> PartitionedTable:
        partitions = {"sheet": folder_name(concat_ws("_", "origin", "sheet_id"))}
        full_schema = {
            **table_schema,
            "load_timestamp": "timestamp_ntz",
            "origin": "string",
        }
        return PartitionedTable(
            self.spark, f"{self.root}/{name}", full_schema, partitions
        )
