"""Audience composition and retention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    trunc,
    try_divide,
    when,
)

from formhouse.functions.names import surrogate_key
from formhouse.functions.people import usable_address
from formhouse.functions.ratings import valid_rating_or_null
from formhouse.functions.text import normalize_answer
from formhouse.functions.times import month_bucket, response_year
from formhouse.operators.groups import (
    prevent_recomputation,
    top_n_per_group,
    sum_or_zero,
    append_null_row,
    with_group_aggregates,
)
from formhouse.operators.joins import join_aggregated
from formhouse.operators.star import LABEL_NAME_COLUMNS
from formhouse.runtime import materialize
from formhouse.schema import (
    NA,
    OVERALL_RATING_COLUMN,
    ROW_KEY_COLUMNS,
    REVISIT_COLUMN,
    REVISIT_ANSWERS,
)

FIRST_INTAKE_YEAR = 2000

# 2^14 HyperLogLog registers give a relative standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def audience_cube(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Build a cube of reach and satisfaction over the three audience dimensions; null means all."""
    rating = valid_rating_or_null("overall_event_rates")
    # Pre-aggregate by audience and event because the cube expands each row into eight.
    audience_stats = facts.groupBy(*LABEL_NAME_COLUMNS, "event_name").agg(
        count("*").alias("rows"),
        count(rating).alias("ratings"),
        F.sum(rating).alias("points"),
    )
    return (
        append_null_row(
            join_aggregated(audience_stats, events.select("event_name"), ["event_name"])
        )
        .cube(*LABEL_NAME_COLUMNS)
        .agg(
            sum_or_zero("rows").alias("responses"),
            count_distinct("event_name").alias("events"),
            sum_or_zero("ratings").alias("rated"),
            try_divide(F.sum("points"), F.sum("ratings")).alias("mean_overall"),
            (grouping_id() == 2 ** len(LABEL_NAME_COLUMNS) - 1).alias("is_total"),
        )
        .filter("responses > 0 OR is_total")
        .drop("is_total")
    )


def top_institutions_per_event(cleansed: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each event's top institutions by response count, with their share of responses."""
    with_institution = cleansed.filter(~col("instansi").isin("", NA, NA.title()))
    counts = with_institution.groupBy("event", "instansi").agg(
        count("*").alias("responses")
    )
    event_totals = counts.groupBy("event").agg(F.sum("responses").alias("audience"))
    top_institutions = top_n_per_group(
        counts, ["event"], [desc("responses"), "instansi"], top_n
    )
    return top_institutions.join(event_totals, "event").selectExpr(
        "event", "position", "instansi", "responses", "responses / audience AS share"
    )


def intake_cohort_report(cleansed: DataFrame) -> DataFrame:
    """Aggregate attendance and ratings by year, intake and programme. Invalid intakes become null."""
    intake = col("tahun_angkatan_peserta")
    valid_intake = when(intake.between(FIRST_INTAKE_YEAR, col("tahun_acara")), intake)
    cohorts = cleansed.groupBy(
        "tahun_acara", valid_intake.alias("intake_year"), "program_studi"
    ).agg(
        count("*").alias("responses"),
        count_distinct("event").alias("events"),
        avg(valid_rating_or_null(OVERALL_RATING_COLUMN)).alias("mean_overall"),
    )
    with_year_total = with_group_aggregates(
        materialize(cohorts), ["tahun_acara"], year=F.sum("responses")
    )
    return with_year_total.withColumn("year_share", expr("responses / year")).drop(
        "year"
    )


def returning_respondents(enriched: DataFrame) -> DataFrame:
    """Compute quarterly retention, assigning cohorts by the quarter of the first response."""
    # Deduplicating to one row per respondent and quarter bounds the window partition size.
    active_counts = (
        _with_respondent_key(enriched)
        .select("respondent", trunc("date", "quarter").alias("quarter"))
        .distinct()
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("respondent")))
        .groupBy("cohort", "quarter")
        .agg(count("*").alias("respondents"))
    )
    cohort_size = F.max("respondents").over(Window.partitionBy("cohort"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("respondents") / cohort_size}
    )


def revisit_follow_through(enriched: DataFrame) -> DataFrame:
    """Compute the share of visits followed by a later one, by year and stated revisit intent.

    A visit is a respondent's first response to an event. Unrecognised answers are grouped as null.
    """
    normalized_answer = normalize_answer(col(REVISIT_COLUMN))
    answer = when(normalized_answer.isin(*REVISIT_ANSWERS), normalized_answer).alias(
        "answer"
    )
    first_response = F.min(struct("date", "timestamp", *ROW_KEY_COLUMNS, answer))
    visits = materialize(
        _with_respondent_key(enriched)
        .groupBy(surrogate_key(col("respondent")).alias("person"), "event")
        .agg(
            first_response["date"].alias("day"),
            first_response["answer"].alias("answer"),
        )
    )
    return (
        with_group_aggregates(visits, ["person"], last_visit=F.max("day"))
        .groupBy(response_year(col("day")).alias("year"), "answer")
        .agg(count("*").alias("visits"), expr("count_if(last_visit > day) AS returned"))
        .withColumn("return_share", expr("returned / visits"))
    )


def approx_distinct_respondents(enriched: DataFrame) -> DataFrame:
    """Estimate distinct respondents per month, merging HLL sketches for yearly and grand totals."""
    monthly_sketches = (
        _with_respondent_key(enriched)
        .groupBy(month_bucket(col("date")).alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("respondent", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    level = (
        when(grouping("year") == 1, "total")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    return (
        append_null_row(monthly_sketches.withColumn("year", trunc("month", "year")))
        .rollup("year", "month")
        .agg(
            level.alias("level"),
            sum_or_zero("rows").alias("responses"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("respondents"),
        )
        .filter("responses > 0 OR level = 'total'")
        .select(
            "level",
            coalesce("month", "year").alias("period"),
            "responses",
            "respondents",
        )
    )


def _with_respondent_key(enriched: DataFrame) -> DataFrame:
    respondent = prevent_recomputation(usable_address(col("email")))
    return enriched.withColumn("respondent", respondent).dropna(subset="respondent")
