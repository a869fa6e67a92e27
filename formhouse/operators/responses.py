"""Transform sheet rows into raw and cleansed responses.

Cleansing takes one scan and one shuffle. Step order matters: email-derived columns are computed
before masking, and deduplication runs before label normalization, so responses that spell a label
differently are not treated as duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    sha2,
    to_json,
    trim,
    unhex,
    when,
    zip_with,
)

from formhouse.functions import people, times
from formhouse.functions.cells import cell, get_last_value
from formhouse.functions.names import event_from_title, table_slug
from formhouse.functions.text import title_case
from formhouse.operators.groups import prevent_recomputation, dedupe_keep_last
from formhouse.operators.headers import (
    drop_blank_headers,
    harmonize_headers,
    sanitize_column_names,
)
from formhouse.operators.joins import semi_join, anti_join
from formhouse.operators.labels import (
    clean_degree_program,
    clean_institution,
    clean_profession,
)
from formhouse.rules import Rules
from formhouse.schema import COMMENT_COLUMN, ROW_KEY_COLUMNS, TIME_HEADER

# Deduplication ignores these columns and the row position. The date and event must still match.
DEDUPE_IGNORED_COLUMNS = ("timestamp", "title")
DEDUPE_KEY = "repeat_key"


def parse_response_times(df: DataFrame) -> DataFrame:
    """Add ``timestamp``, ``date`` and ``layout``, or a ``reject_reason`` if parsing fails.

    Already parsed input is returned unchanged, so a job can parse once and pass the result to
    any operator in this module.
    """
    if "reject_reason" in df.columns:
        return df
    time_text = col("_time_text")
    timestamp = col("timestamp")
    reject_reason = when(time_text != "", "unreadable").otherwise("missing")
    return (
        df.withColumn("_time_text", trim(get_last_value(col("cells"), TIME_HEADER)))
        .withColumn(
            "timestamp", prevent_recomputation(times.parse_timestamp(time_text))
        )
        .withColumns(
            {
                "date": times.response_date(timestamp),
                "layout": times.time_layout(time_text),
                "reject_reason": when(timestamp.isNull(), reject_reason),
            }
        )
        .drop("_time_text")
    )


def filter_rejected_rows(df: DataFrame) -> DataFrame:
    """Return rows with a missing or invalid timestamp, with their cells and ``reject_reason``."""
    parsed_df = parse_response_times(df)
    return parsed_df.filter(col("timestamp").isNull()).drop(
        "timestamp", "date", "layout"
    )


def filter_accepted_rows(df: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp, including the parsed ``timestamp`` and ``date``."""
    parsed_df = parse_response_times(df)
    return parsed_df.filter(col("timestamp").isNotNull()).drop(
        "layout", "reject_reason"
    )


def with_event(df: DataFrame, decorated: bool = True) -> DataFrame:
    """Add ``event``, the title-cased event name extracted from the sheet title."""
    return df.withColumn("event", title_case(_event_name(decorated)))


def with_event_slug(df: DataFrame, decorated: bool = True) -> DataFrame:
    """Add ``event_slug``, the name of the sheet's target table."""
    return df.withColumn("event_slug", table_slug(_event_name(decorated)))


def to_raw_responses(df: DataFrame, decorated: bool = True) -> DataFrame:
    """Convert accepted rows to the raw layer schema: unmasked ``fields`` with sanitized names."""
    answer_cells = F.filter("cells", lambda item: item["header"] != TIME_HEADER)
    accepted_df = drop_blank_headers(filter_accepted_rows(df)).withColumn(
        "cells", answer_cells
    )
    source_cols = {"event_name": _event_name(decorated), "headers": col("cells.header")}
    sanitized_df = with_event_slug(sanitize_column_names(accepted_df), decorated)
    return sanitized_df.withColumns(source_cols).drop("title", "cells")


def from_raw_responses(raw_df: DataFrame) -> DataFrame:
    """Convert raw layer rows back to parsed sheet rows, with ``event`` and an undecorated title."""
    restored_cols = {
        "title": col("event_name"),
        "cells": zip_with("headers", "fields.value", cell),
        "reject_reason": lit(None).cast("string"),
    }
    sheet_rows_df = raw_df.withColumns(restored_cols).drop(
        "event_name", "headers", "fields"
    )
    return with_event(sheet_rows_df, decorated=False)


def enrich_responses(df: DataFrame, rules: Rules) -> DataFrame:
    """Harmonize the accepted rows' headers and add event, year, email domain and intake year."""
    accepted_df = filter_accepted_rows(df).withColumnRenamed("timestamp", "_submitted")
    submitted_at = col("_submitted")
    email = col("email")
    derived_cols = {
        "timestamp": submitted_at,
        "tahun_acara": times.response_year(submitted_at),
        "email_domain": people.email_domain(email),
        "tahun_angkatan_peserta": people.intake_year(email, rules.student_domain),
    }
    harmonized_df = with_event(
        harmonize_headers(accepted_df, rules), rules.decorated_titles
    )
    return harmonized_df.withColumns(derived_cols).drop("_submitted")


def mask_personal_data(responses_df: DataFrame) -> DataFrame:
    """Mask the name, email and student number. Comments and extra answers are left unmasked."""
    return responses_df.withColumns(
        {
            "nama_lengkap": people.mask_name(col("nama_lengkap")),
            "email": people.mask_email(col("email")),
            "npm": people.mask_id(col("npm")),
        }
    )


def mask_comment_contacts(responses_df: DataFrame) -> DataFrame:
    """Mask contact details in comments. Not part of cleansing; call it before sharing comments."""
    return responses_df.withColumn(
        COMMENT_COLUMN, people.mask_contacts(col(COMMENT_COLUMN))
    )


def dedupe_responses(df: DataFrame, rules: Rules) -> DataFrame:
    """Enrich, mask and drop same-day duplicates, keeping the last with a count in ``copies``.

    Any extra columns of ``df`` are also compared, so rows from different loads are never
    duplicates.
    """
    masked_df = mask_personal_data(enrich_responses(df, rules))
    return dedupe_keep_last(
        masked_df, DEDUPE_IGNORED_COLUMNS, ROW_KEY_COLUMNS, copies=count("*")
    )


def with_dedupe_key(masked_df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Add ``repeat_key``, a hash of the :func:`dedupe_responses` key columns except ``ignore``."""
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    key_exprs = [
        f"{name} + 0 AS {name}" if dtype == "double" else name
        for name, dtype in masked_df.dtypes
        if name not in (*DEDUPE_IGNORED_COLUMNS, *ROW_KEY_COLUMNS, *ignore)
    ]
    digest = sha2(to_json(expr(f"struct({', '.join(key_exprs)})")), 256)
    return masked_df.withColumn(DEDUPE_KEY, unhex(digest))


def floats_to_ints(df: DataFrame, fill: int = 0) -> DataFrame:
    """Truncate floating-point columns to bigint, replacing null and NaN with ``fill``."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {
            name: expr(f"coalesce(try_cast(`{name}` AS bigint), {fill:d})")
            for name in float_cols
        }
    )


def normalize_answers(responses_df: DataFrame, rules: Rules) -> DataFrame:
    """Prepare masked responses for storage by normalizing labels and casting floats to integers."""
    for clean_fn in (clean_profession, clean_degree_program, clean_institution):
        responses_df = clean_fn(responses_df, rules)
    normalized_df = floats_to_ints(responses_df).fillna(0, "tahun_angkatan_peserta")
    return with_event_slug(normalized_df, rules.decorated_titles).drop("title")


def cleanse_responses(df: DataFrame, rules: Rules) -> DataFrame:
    """Harmonize, enrich, mask, deduplicate and normalize labels. The output has no nulls."""
    return normalize_answers(dedupe_responses(df, rules).drop("copies"), rules)


def ensure_event_slug(responses_df: DataFrame) -> DataFrame:
    """Add ``event_slug`` to cleansed responses that were stored without one."""
    return responses_df.withColumn(
        "event_slug", prevent_recomputation(table_slug(col("event")))
    )


def split_reloaded(
    stored_df: DataFrame, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those the incoming load leaves unchanged and those it replaces."""
    return (
        anti_join(stored_df, incoming_df, ["event_slug"]),
        semi_join(stored_df, incoming_df, ["event_slug"]),
    )


def _event_name(decorated: bool) -> Column:
    return event_from_title(col("title")) if decorated else col("title")
