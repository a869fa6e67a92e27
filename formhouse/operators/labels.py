"""Standardization of institution, degree programme and profession labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from formhouse.functions.recode import apply_rules, map_values
from formhouse.functions.text import normalize_text, title_case
from formhouse.rules import Rules

INSTITUTION, DEGREE_PROGRAM = LABEL_FIELDS = ("instansi", "program_studi")


def clean_label(raw_label: Column, field: str, rules: Rules) -> Column:
    """Normalize a free-text label, apply its field's rules in order, and convert to title case.

    Domain-specific rules read the row's ``email_domain`` column.
    """
    domain = col("email_domain")
    return title_case(
        apply_rules(normalize_text(raw_label), domain, rules.for_field(field))
    )


def clean_institution(responses: DataFrame, rules: Rules) -> DataFrame:
    """Standardize the spellings and abbreviations in ``instansi``."""
    return responses.withColumn(
        INSTITUTION, clean_label(col(INSTITUTION), INSTITUTION, rules)
    )


def clean_degree_program(responses: DataFrame, rules: Rules) -> DataFrame:
    """Standardize the spellings in ``program_studi``."""
    cleaned = clean_label(col(DEGREE_PROGRAM), DEGREE_PROGRAM, rules)
    return responses.withColumn(DEGREE_PROGRAM, cleaned)


def clean_profession(responses: DataFrame, rules: Rules) -> DataFrame:
    """Recode ``pekerjaan``. Its values come from a fixed list, so they need no normalization."""
    return responses.withColumn(
        "pekerjaan", map_values(col("pekerjaan"), rules.professions)
    )
