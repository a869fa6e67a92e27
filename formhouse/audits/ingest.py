"""Ingestion audits that check every sheet and row is accounted for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, month, when

from formhouse.operators import responses
from formhouse.operators.discovery import filter_eligible_sheets, is_eligible
from formhouse.operators.groups import with_group_aggregates
from formhouse.rules import Rules
from formhouse.runtime import materialize


def list_event_tables(sheet_rows: DataFrame) -> DataFrame:
    """List each sheet title with its event and table slug, flagging slug collisions."""
    sheet_counts = sheet_rows.groupBy("title", "sheet_id").count()
    title_counts = sheet_counts.groupBy("title").agg(
        count("*").alias("sheets"), F.sum("count").alias("responses")
    )
    event_tables = materialize(
        responses.with_event_slug(responses.with_event(title_counts))
    )
    flagged = with_group_aggregates(
        event_tables, ["event_slug"], slug_shared=count("*") > 1
    )
    return flagged.select(
        "title", "event", "event_slug", "sheets", "responses", "slug_shared"
    )


def reconcile_ingest_counts(
    files: DataFrame, sheet_rows: DataFrame, rules: Rules
) -> DataFrame:
    """Break down each sheet's row count into rejected, duplicate and retained rows."""
    reject_reason = col("reject_reason")
    read_counts = (
        responses.parse_response_times(sheet_rows)
        .groupBy("sheet_id")
        .agg(
            count("*").alias("rows_read"),
            count_if(reject_reason == "missing").alias("missing_time"),
            count_if(reject_reason == "unreadable").alias("unreadable_time"),
        )
    )
    masked = responses.mask_personal_data(responses.enrich_responses(sheet_rows, rules))
    dedupe_groups = responses.with_dedupe_key(masked).groupBy(responses.DEDUPE_KEY)
    deduped = dedupe_groups.agg(F.max("sheet_id").alias("sheet_id"))
    retained_counts = deduped.groupBy("sheet_id").agg(count("*").alias("rows_kept"))
    listed_sheets = files.select(
        col("id").alias("sheet_id"), is_eligible().alias("eligible")
    )
    eligible = col("eligible")
    status = (
        when(eligible, "eligible").when(~eligible, "ineligible").otherwise("unlisted")
    )
    return (
        read_counts.join(retained_counts, "sheet_id", "left")
        .join(listed_sheets, "sheet_id", "full")
        .filter(eligible | col("rows_read").isNotNull())
        .fillna(0)
        .select(
            "sheet_id",
            status.alias("listing"),
            *("rows_read", "missing_time", "unreadable_time"),
            expr(
                "rows_read - missing_time - unreadable_time - rows_kept AS repeats_removed"
            ),
            "rows_kept",
        )
    )


def find_cross_sheet_duplicates(enriched: DataFrame) -> DataFrame:
    """Count each sheet's ``rows`` dropped as duplicates of rows in a later sheet, ``kept_in``.

    This explains why a sheet retains few rows and identifies form copies that can be retired.
    """
    masked = responses.with_dedupe_key(responses.mask_personal_data(enriched))
    key_counts = materialize(
        masked.groupBy(responses.DEDUPE_KEY, "event", "sheet_id").count()
    )
    return (
        with_group_aggregates(
            key_counts, [responses.DEDUPE_KEY], kept_in=F.max("sheet_id")
        )
        .filter("sheet_id != kept_in")
        .groupBy("event", "sheet_id", "kept_in")
        .agg(F.sum("count").alias("rows"))
    )


def find_ambiguous_response_dates(sheet_rows: DataFrame) -> DataFrame:
    """Count ambiguous, month-first and day-first dates for each sheet that has ambiguous dates.

    Ambiguous dates are always parsed month-first. The ``verdict`` is ``misread`` if most of the
    sheet's unambiguous dates are day-first, ``mixed`` if some are, ``unconfirmed`` if it has no
    unambiguous dates, and ``safe`` otherwise.
    """
    day = F.day("date")
    is_month_first = col("layout") == "month_first"
    format_counts = (
        responses.parse_response_times(sheet_rows)
        .groupBy("sheet_id")
        .agg(
            count_if(is_month_first & (day <= 12) & (day != month("date"))).alias(
                "ambiguous"
            ),
            count_if(is_month_first & (day > 12)).alias("month_first"),
            count_if(col("layout") == "day_first").alias("day_first"),
        )
    )
    verdict = (
        when(col("day_first") > col("month_first"), "misread")
        .when(col("day_first") > 0, "mixed")
        .when(col("month_first") == 0, "unconfirmed")
        .otherwise("safe")
    )
    return format_counts.filter("ambiguous > 0").withColumn("verdict", verdict)


def audit_event_table_freshness(files: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Classify each event table as current, stale, missing or orphaned (no source sheet)."""
    sheets = responses.with_event_slug(
        filter_eligible_sheets(files).withColumnRenamed("name", "title")
    )
    source_stats = sheets.groupBy("event_slug").agg(
        count("*").alias("sheets"),
        F.max(greatest("created_time", "modified_time")).alias("last_change"),
    )
    table_stats = cleansed.groupBy("event_slug").agg(
        count("*").alias("stored_rows"), F.max("load_timestamp").alias("last_load")
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("sheets") == 0, "orphan")
        .when(col("last_change") > col("last_load"), "stale")
        .otherwise("current")
    )
    return (
        source_stats.join(table_stats, "event_slug", "full")
        .fillna(0)
        .withColumn("status", status)
    )
