"""Data quality and privacy audit queries."""

from pyspark.sql import DataFrame, SparkSession

from formhouse.audits import headers, ingest, labels, loads, privacy, warehouse
from formhouse.operators import records, responses
from formhouse.operators.headers import harmonize_headers
from formhouse.plans.warehouse import build_warehouse
from formhouse.queries import cleansing, common
from formhouse.rules import Rules
from formhouse.sources.tables import open_inputs


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event and table name for each sheet title, flagging table name collisions."""
    return ingest.list_event_tables(open_inputs(spark, data_dir)["sheet_rows"])


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet's row count into rejected, duplicate and retained rows."""
    inputs = open_inputs(spark, data_dir)
    return ingest.reconcile_ingest_counts(
        inputs["form_files"], inputs["sheet_rows"], inputs.header_rules()
    )


def cross_sheet_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets with rows dropped as duplicates of rows in another sheet of the same event."""
    return ingest.find_cross_sheet_duplicates(
        common.read_enriched_rows(spark, data_dir)
    )


def ambiguous_response_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets whose dates may have been parsed with day and month swapped."""
    return ingest.find_ambiguous_response_dates(
        open_inputs(spark, data_dir)["sheet_rows"]
    )


def stale_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify event tables against the file listing as current, stale, missing or orphaned."""
    inputs = open_inputs(spark, data_dir)
    stored_df = responses.ensure_event_slug(inputs["stored_responses"])
    return ingest.audit_event_table_freshness(inputs["form_files"], stored_df)


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sheet's headers to column names, flagging names that a load could not use."""
    return headers.column_name_problems(open_inputs(spark, data_dir)["sheet_rows"])


def header_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the header rules map each header in use."""
    inputs = open_inputs(spark, data_dir)
    return headers.header_coverage(inputs["sheet_rows"], inputs.header_rules())


def suggest_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped headers that closely match a known alias."""
    aliases_df = open_inputs(spark, data_dir)["header_aliases"]
    return headers.suggest_header_aliases(header_coverage(spark, data_dir), aliases_df)


def rating_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sheet's ratings as blank, non-numeric, out of range, fractional or valid."""
    inputs = open_inputs(spark, data_dir)
    return headers.rating_validation(inputs["sheet_rows"], inputs.header_rules())


def question_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each standard question's response rate per event, among those who were asked it."""
    inputs = open_inputs(spark, data_dir)
    return headers.question_response_rates(inputs["sheet_rows"], inputs.header_rules())


def label_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses and spellings that each label rule rewrites."""
    inputs = open_inputs(spark, data_dir)
    rules = inputs.rules()
    label_counts_df = labels.count_raw_labels(
        harmonize_headers(inputs["sheet_rows"], rules), rules
    )
    return labels.count_label_rule_hits(label_counts_df, inputs["label_rules"], rules)


def outdated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored institution and program labels that the current rules would change."""
    inputs = open_inputs(spark, data_dir)
    return labels.find_outdated_labels(inputs["stored_responses"], inputs.rules())


def label_rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of the proposed label rules without applying them."""
    inputs = open_inputs(spark, data_dir)
    proposed_rules = Rules.from_tables(
        inputs["header_aliases"], inputs["proposed_label_rules"]
    )
    return labels.assess_label_rule_changes(
        inputs["stored_responses"], inputs["sheet_rows"], inputs.rules(), proposed_rules
    )


def approx_frequent_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which raw institution and program spellings are frequent enough to need a rule."""
    return labels.estimate_frequent_spellings(
        cleansing.harmonize_headers(spark, data_dir)
    )


def personal_data_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per event, the cleansed rows that still expose personal data."""
    return privacy.find_personal_data_leaks(common.stored_responses(spark, data_dir))


def mask_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different people's responses that become duplicates because masked values collide."""
    return privacy.find_mask_collisions(common.read_enriched_rows(spark, data_dir))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per event, masked responses identifiable by institution, program and intake year."""
    return privacy.assess_reidentification_risk(
        common.stored_responses(spark, data_dir)
    )


def diff_event_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records added and removed by each reload of an event."""
    return loads.diff_event_loads(open_inputs(spark, data_dir)["load_records"])


def load_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that are added, removed or change type between an event's loads."""
    records_df = open_inputs(spark, data_dir)["load_records"]
    return loads.detect_load_schema_drift(records.infer_load_schemas(records_df))


def warehouse_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per event, the fact rows that the reporting view's joins drop or duplicate."""
    return warehouse.audit_warehouse_joins(*common.read_star_inputs(spark, data_dir))


def warehouse_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and count its duplicate, unused, orphaned and null keys."""
    temp_warehouse = common.create_temp_warehouse(spark)
    build_warehouse(
        *common.read_star_inputs(spark, data_dir), temp_warehouse, store_histories=False
    )
    return warehouse.check_warehouse_key_integrity(temp_warehouse)
