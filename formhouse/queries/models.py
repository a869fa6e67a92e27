"""Queries that run the record linkage, scoring and prediction models."""

from pyspark.sql import DataFrame, SparkSession

from formhouse.models import (
    adjusted_scores,
    identities,
    profiles,
    revisits,
    sentiment,
    spellings,
    topics,
)
from formhouse.queries.cleansing import harmonize_headers
from formhouse.queries.common import TRAINING_CUTOFF, stored_responses


def respondent_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve respondent identities by linking responses on email address or student number."""
    return identities.resolve_respondent_identities(harmonize_headers(spark, data_dir))


def institution_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster institution spellings, proposing each cluster's most frequent one as canonical."""
    return spellings.cluster_spellings(stored_responses(spark, data_dir), "instansi")


def adjusted_event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event scores adjusted for the rating bias of respondents' institutions."""
    return adjusted_scores.compute_adjusted_event_scores(
        stored_responses(spark, data_dir)
    )


def overall_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each of the six other ratings contributes to the overall rating."""
    return profiles.fit_overall_rating_drivers(stored_responses(spark, data_dir))


def respondent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into four segments by rating pattern."""
    return profiles.segment_respondents(stored_responses(spark, data_dir))


def revisit_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the revisit probability of recent respondents, training on earlier responses."""
    return revisits.predict_revisits(stored_responses(spark, data_dir), TRAINING_CUTOFF)


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of recent comments, training on earlier rated comments."""
    return sentiment.predict_comment_sentiment(
        stored_responses(spark, data_dir), TRAINING_CUTOFF
    )


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from positive and negative comments, with each event's topic shares."""
    return topics.extract_comment_topics(stored_responses(spark, data_dir))
