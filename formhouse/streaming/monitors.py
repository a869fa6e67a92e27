"""Streaming jobs that monitor ratings and response activity per event."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    try_divide,
)

from formhouse.functions.ratings import MAX_DISSATISFIED_RATING, valid_rating_or_null
from formhouse.functions.times import response_date
from formhouse.operators.groups import sum_or_zero
from formhouse.schema import OVERALL_RATING_COLUMN, STORED_RESPONSES_SCHEMA
from formhouse.streaming.base import SummaryJob

ALERT_MIN_RATED = 10
ALERT_LOW_SHARE = 0.25

_DAY_KEY_FIELDS = {"event": "string", "day": "date"}
_TOTAL_FIELDS = dict.fromkeys(
    ("responses", "rated", "low_ratings", "rating_sum"), "bigint"
)
_BURSTS_SCHEMA = {
    "event": "string",
    "first_response": "timestamp_ntz",
    "last_response": "timestamp_ntz",
    "responses": "bigint",
}


class DailyRatingStream(SummaryJob):
    """Aggregates response counts and overall ratings by event and day, and flags low-rated days."""

    source_schema = STORED_RESPONSES_SCHEMA

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = self._log("daily_ratings", _DAY_KEY_FIELDS | _TOTAL_FIELDS)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        rating = valid_rating_or_null(OVERALL_RATING_COLUMN)
        return batch_df.groupBy(
            "event", response_date(col("timestamp")).alias("day")
        ).agg(
            count("*").alias("responses"),
            count(rating).alias("rated"),
            count_if(rating <= MAX_DISSATISFIED_RATING).alias("low_ratings"),
            sum_or_zero(rating).alias("rating_sum"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_DAY_KEY_FIELDS).agg(
            *[F.sum(name).alias(name) for name in _TOTAL_FIELDS]
        )

    def result(self) -> DataFrame:
        rated = col("rated")
        alert = (rated >= ALERT_MIN_RATED) & (
            col("low_ratings") >= rated * ALERT_LOW_SHARE
        )
        derived_columns = {
            "mean_overall": try_divide("rating_sum", rated),
            "alert": alert,
        }
        return super().result().withColumns(derived_columns).drop("rating_sum")


class BurstStream(SummaryJob):
    """Sessionizes each event's responses into bursts. A late row may merge two bursts.

    A gap of more than ``gap_minutes`` ends a burst. Responses are pre-aggregated into time
    buckets of at most that length, so no burst can end inside a bucket. The rows per event in
    the window sort are therefore bounded by elapsed time, not by the number of responses.
    """

    source_schema = STORED_RESPONSES_SCHEMA

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, root)
        self.gap_minutes = gap_minutes
        self.table = self._log("bursts", _BURSTS_SCHEMA)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        timestamp = col("timestamp")
        time_bucket = floor(
            (hour(timestamp) * 60 + minute(timestamp)) / self.gap_minutes
        )
        return batch_df.groupBy("event", response_date(timestamp), time_bucket).agg(
            F.min(timestamp).alias("first_response"),
            F.max(timestamp).alias("last_response"),
            count("*").alias("responses"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy("event").orderBy("first_response")
        previous_end = F.max("last_response").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = make_dt_interval(mins=lit(self.gap_minutes))
        return (
            df.withColumn("opens", col("first_response") - previous_end > gap)
            .withColumn("burst", count_if("opens").over(window))
            .groupBy("event", "burst")
            .agg(
                F.min("first_response").alias("first_response"),
                F.max("last_response").alias("last_response"),
                F.sum("responses").alias("responses"),
            )
        )
