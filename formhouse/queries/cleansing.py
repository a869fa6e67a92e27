"""Queries that run each cleansing stage over a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formhouse.audits.labels import count_raw_labels
from formhouse.operators import headers, responses
from formhouse.operators.discovery import add_load_timestamp
from formhouse.operators.labels import clean_label, clean_profession
from formhouse.plans.ingest import set_aside_rows
from formhouse.queries import common
from formhouse.rules import Rules
from formhouse.schema import CLEANSED_RESPONSES_SCHEMA, ROW_KEY_COLUMNS
from formhouse.sources.tables import Inputs, open_inputs


def parse_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's parsed timestamp and its format, or the reason it was quarantined."""
    inputs = open_inputs(spark, data_dir)
    _quarantine_rejected_rows(inputs)
    parsed = responses.parse_response_times(inputs["sheet_rows"])
    return parsed.select(
        *ROW_KEY_COLUMNS, "timestamp", "date", "layout", "reject_reason"
    )


def harmonize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to the 17 standard columns, keeping unmapped answers as extras."""
    inputs = open_inputs(spark, data_dir)
    return headers.harmonize_headers(inputs["sheet_rows"], inputs.header_rules()).drop(
        "title"
    )


def enrich_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the event, date, year, email domain and intake year of each accepted row."""
    derived_columns = ("tahun_acara", "email_domain", "tahun_angkatan_peserta")
    enriched = common.read_enriched_rows(spark, data_dir)
    return enriched.select(
        *ROW_KEY_COLUMNS, "event", "timestamp", "date", *derived_columns
    )


def mask_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's masked name, email and student number."""
    masked = responses.mask_personal_data(harmonize_headers(spark, data_dir))
    return masked.select(*ROW_KEY_COLUMNS, "nama_lengkap", "email", "npm")


def dedupe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate same-day submissions and return each retained row with its number of copies."""
    inputs = open_inputs(spark, data_dir)
    deduplicated = responses.dedupe_responses(
        inputs["sheet_rows"], inputs.header_rules()
    )
    return deduplicated.select(*ROW_KEY_COLUMNS, "event", "timestamp", "copies")


def clean_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw institution label with its cleaned value and response count."""
    return _count_cleaned_spellings(spark, data_dir, "instansi")


def clean_degree_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw degree programme label with its cleaned value and response count."""
    return _count_cleaned_spellings(spark, data_dir, "program_studi")


def clean_professions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw profession with its reporting category and response count."""
    professions = harmonize_headers(spark, data_dir).groupBy("pekerjaan").count()
    cleaned = clean_profession(
        professions.withColumn("typed", col("pekerjaan")), Rules()
    )
    return cleaned.selectExpr("typed", "pekerjaan AS cleaned", "count AS responses")


def cleanse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse all sheet rows, quarantining those without a valid timestamp."""
    inputs = open_inputs(spark, data_dir)
    _quarantine_rejected_rows(inputs)
    cleansed = responses.cleanse_responses(inputs["sheet_rows"], inputs.rules())
    return cleansed.select(*CLEANSED_RESPONSES_SCHEMA)


def mask_comment_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask email addresses and phone numbers in the comments of stored responses."""
    return responses.mask_comment_contacts(common.stored_responses(spark, data_dir))


def _count_cleaned_spellings(
    spark: SparkSession, data_dir: str, field: str
) -> DataFrame:
    inputs = open_inputs(spark, data_dir)
    rules = inputs.rules()
    label_counts = count_raw_labels(
        headers.harmonize_headers(inputs["sheet_rows"], rules), rules, [field]
    )
    cleaned = label_counts.withColumn(
        "cleaned", clean_label(col("typed"), field, rules)
    )
    return cleaned.groupBy("typed", "cleaned").agg(
        F.sum("responses").alias("responses")
    )


def _quarantine_rejected_rows(inputs: Inputs) -> None:
    rows = add_load_timestamp(inputs["sheet_rows"], common.WEEK_END)
    set_aside_rows(rows, rows, common.create_temp_lake(inputs.spark))
