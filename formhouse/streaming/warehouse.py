"""Streaming jobs that load cleansed responses into the event dimension and the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, collect_set, explode, lit

from formhouse.functions.times import month_bucket
from formhouse.operators import star
from formhouse.operators.joins import fits_broadcast
from formhouse.rules import EVENT_SERIES
from formhouse.runtime import cached
from formhouse.schema import STORED_RESPONSES_SCHEMA
from formhouse.streaming.base import StreamJob, SummaryJob


class EventDimensionStream(SummaryJob):
    """Maintains the event dimension, including when a late response changes an event's first day.

    Each stored row retains the year used to look up its cabinet, so it can be re-aggregated
    from just its first and last dates instead of all the underlying responses.
    """

    source_schema = STORED_RESPONSES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cabinet: DataFrame,
        series: Sequence[str] = EVENT_SERIES,
    ) -> None:
        super().__init__(spark, root)
        self.cabinet = cabinet
        self.series = series
        self.table = self._log(
            star.EVENTS_TABLE, star.EVENT_SCHEMA | {"tahun_acara": "bigint"}
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return self._dimension(star.get_event_days(batch_df, self.series))

    def combine(self, df: DataFrame) -> DataFrame:
        boundary_dates = explode(array("held_at", "last_responded_feedback_at")).alias(
            "insert_date"
        )
        return self._dimension(
            df.select("event_name", boundary_dates, "tahun_acara").distinct()
        )

    def result(self) -> DataFrame:
        return super().result().select(*star.EVENT_SCHEMA)

    def _dimension(self, event_days_df: DataFrame) -> DataFrame:
        return star.dim_events(star.join_cabinet(event_days_df, self.cabinet))


class FactStream(StreamJob):
    """Appends each batch's new facts to the fact table, which is partitioned by month.

    A batch is deduplicated against the stored facts in its own months and time range. For a
    small batch, only the stored facts with a matching timestamp are shuffled.
    """

    source_schema = STORED_RESPONSES_SCHEMA

    def __init__(
        self, spark: SparkSession, root: str, series: Sequence[str] = EVENT_SERIES
    ) -> None:
        super().__init__(spark, root)
        self.series = series
        self.table = self._log(
            star.FACT_TABLE, star.FACT_SCHEMA, monthly_on="timestamp"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            star.project_fact_columns(batch_df, self.series).distinct()
        ) as incoming_df:
            new_df = incoming_df.subtract(
                self.stored_around(incoming_df.select("timestamp"))
            )
            self.table.add(star.with_average_columns(new_df), batch_id)

    def stored_around(self, timestamps_df: DataFrame) -> DataFrame:
        """Return a superset of the stored facts that match the given ``timestamp`` values."""
        timestamp = col("timestamp")
        months, *bounds = timestamps_df.agg(
            collect_set(month_bucket(timestamp).cast("string")),
            F.min(timestamp).cast("string"),
            F.max(timestamp).cast("string"),
        ).first()
        in_range = timestamp.between(
            *[lit(bound).cast("timestamp_ntz") for bound in bounds]
        )
        existing_df = (
            self.table.read_months(months).filter(in_range).select(*star.FACT_KEYS)
        )
        if fits_broadcast(timestamps_df):
            return existing_df.join(broadcast(timestamps_df), "timestamp", "left_semi")
        return existing_df
