"""The input tables, stored as Parquet under one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from formhouse import schema
from formhouse.rules import Rules

TABLE_SCHEMAS = {
    "form_files": schema.FORM_FILES_SCHEMA,
    "sheet_rows": schema.SHEET_ROWS_SCHEMA,
    "sheet_exports": schema.SHEET_EXPORTS_SCHEMA,
    "load_records": schema.LOAD_RECORDS_SCHEMA,
    "stored_responses": schema.STORED_RESPONSES_SCHEMA,
    "cabinet": schema.CABINET_SCHEMA,
    "header_aliases": schema.HEADER_ALIASES_SCHEMA,
    "label_rules": schema.LABEL_RULES_SCHEMA,
    "proposed_label_rules": schema.LABEL_RULES_SCHEMA,
    "erasure_requests": schema.ERASURE_REQUESTS_SCHEMA,
}


@dataclass(frozen=True)
class Inputs:
    """Reads the tables at ``<folder>/<name>.parquet`` by name, e.g. ``inputs["cabinet"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(schema.to_ddl(TABLE_SCHEMAS[name]))
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def header_rules(self) -> Rules:
        """Load the rules without the label table, for jobs that do not normalize labels."""
        return Rules.from_tables(self["header_aliases"])

    def rules(self, **overrides) -> Rules:
        """Load the full rule set. ``overrides`` applies to settings not stored in a table."""
        return Rules.from_tables(
            self["header_aliases"], self["label_rules"], **overrides
        )


def open_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Open the input tables under ``folder``."""
    return Inputs(spark, str(folder))
