"""Queries that build the reports for event organisers."""

from pyspark.sql import DataFrame, SparkSession

from formhouse.operators import star
from formhouse.queries.cleansing import harmonize_headers
from formhouse.queries.common import (
    read_enriched_rows,
    read_star_inputs,
    stored_responses,
)
from formhouse.reports import audience, comments, events, timing
from formhouse.sources.tables import open_inputs


def event_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's mean ratings and the share of respondents who would attend again."""
    return events.event_scorecard(*_build_facts_and_events(spark, data_dir))


def cabinet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reach and satisfaction by cabinet and quarter, with subtotals and a grand total."""
    return events.cabinet_rollup(*_build_facts_and_events(spark, data_dir))


def top_events_by_cabinet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cabinet's five highest-rated events."""
    return events.top_events_by_cabinet(*_build_facts_and_events(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rating histogram for each event and question."""
    return events.rating_distribution(stored_responses(spark, data_dir))


def rating_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the internal consistency of each event's rating questions."""
    return events.rating_reliability(stored_responses(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly response volume and satisfaction, with a three-month moving average."""
    facts = star.project_denormalized_columns(
        stored_responses(spark, data_dir)
    ).distinct()
    return events.monthly_rating_trend(facts)


def speaker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each speaker's ratings across events."""
    return events.speaker_scorecard(open_inputs(spark, data_dir)["sheet_rows"])


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of reach and satisfaction by institution, programme and profession."""
    return audience.audience_cube(*_build_facts_and_events(spark, data_dir))


def top_institutions_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's top three institutions by response count."""
    return audience.top_institutions_per_event(stored_responses(spark, data_dir))


def intake_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance and satisfaction by event year, intake year and programme."""
    return audience.intake_cohort_report(stored_responses(spark, data_dir))


def returning_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly retention for cohorts of first-time respondents."""
    return audience.returning_respondents(read_enriched_rows(spark, data_dir))


def revisit_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stated revisit intent with actual responses to later events."""
    return audience.revisit_follow_through(read_enriched_rows(spark, data_dir))


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct respondents per month, per year and overall."""
    return audience.approx_distinct_respondents(read_enriched_rows(spark, data_dir))


def response_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's daily and cumulative response counts."""
    return timing.response_delay_curve(stored_responses(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response delay, per year and overall."""
    return timing.approx_delay_quantiles(stored_responses(spark, data_dir))


def comment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's top ten comment keywords, with the commenters' mean rating."""
    return comments.comment_keywords(stored_responses(spark, data_dir))


def comment_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of three comments per event and satisfaction band."""
    return comments.comment_review_sample(stored_responses(spark, data_dir))


def extra_answer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent answers to each non-standard question."""
    return comments.extra_answer_summary(harmonize_headers(spark, data_dir))


def _build_facts_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stored, cabinet = read_star_inputs(spark, data_dir)
    return star.build_denormalized_facts(stored), star.dim_events(
        star.dim_events_history(stored, cabinet)
    )
