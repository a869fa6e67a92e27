"""Audits of gaps in PII masking. They report counts and never return personal values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    struct,
    to_json,
    when,
)

from formhouse.functions.names import surrogate_key
from formhouse.functions.people import EMAIL_HINT_PATTERN, PHONE_NUMBER_PATTERN
from formhouse.functions.text import normalize_answer, has_text_content
from formhouse.operators.groups import sum_or_zero
from formhouse.operators.responses import (
    DEDUPE_KEY,
    mask_personal_data,
    with_dedupe_key,
)
from formhouse.schema import COMMENT_COLUMN, MIN_ANONYMITY_GROUP_SIZE, ROW_KEY_COLUMNS

_QUASI_IDENTIFIERS = (
    "instansi",
    "program_studi",
    "pekerjaan",
    "tahun_angkatan_peserta",
)


def find_personal_data_leaks(cleansed: DataFrame) -> DataFrame:
    """Count comments containing contact details and values too short to mask, per event."""
    name = col("nama_lengkap")
    student_number = col("npm")
    comment = col(COMMENT_COLUMN)
    leak_flags = {
        "email_comments": comment.contains("@") & comment.rlike(EMAIL_HINT_PATTERN),
        "phone_comments": comment.rlike(PHONE_NUMBER_PATTERN),
        "readable_names": ~name.contains("*") & has_text_content(name),
        "readable_numbers": ~student_number.contains("*") & student_number.rlike(r"\d"),
    }
    return (
        cleansed.withColumns(leak_flags)
        .groupBy("event")
        .agg(
            count("*").alias("responses"),
            *[count_if(flag).alias(flag) for flag in leak_flags],
            count_if(greatest(*leak_flags)).alias("exposed_rows"),
        )
    )


def find_mask_collisions(enriched: DataFrame) -> DataFrame:
    """Find duplicate groups containing different people whose rows match only after masking."""
    pii_values = array(
        *[normalize_answer(col(name)) for name in ("nama_lengkap", "email", "npm")]
    )
    masked = mask_personal_data(
        enriched.withColumn("identity", surrogate_key(to_json(pii_values)))
    )
    return (
        with_dedupe_key(masked, ignore=["identity"])
        .groupBy(DEDUPE_KEY)
        .agg(
            F.max(struct(*ROW_KEY_COLUMNS, "event", "date")).alias("survivor"),
            count("*").alias("copies"),
            count_distinct("identity").alias("identities"),
        )
        .filter("identities > 1")
        .select("survivor.*", "copies", "identities")
    )


def assess_reidentification_risk(
    cleansed: DataFrame, min_group_size: int = MIN_ANONYMITY_GROUP_SIZE
) -> DataFrame:
    """Count the responses per event that are identifiable from unmasked quasi-identifiers alone.

    For example, an organizer who knows the attendees can identify the only 2021 pharmacy student.
    ``unique_rows`` counts rows with a unique combination of quasi-identifiers. ``exposed_rows``
    counts rows in groups smaller than ``min_group_size``, which violate k-anonymity.
    """
    group_size = col("count")
    return (
        cleansed.groupBy("event", *_QUASI_IDENTIFIERS)
        .count()
        .groupBy("event")
        .agg(
            F.sum(group_size).alias("responses"),
            count_if(group_size == 1).alias("unique_rows"),
            sum_or_zero(when(group_size < min_group_size, group_size)).alias(
                "exposed_rows"
            ),
        )
        .withColumn("exposed_share", expr("exposed_rows / responses"))
    )
