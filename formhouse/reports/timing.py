"""Reports on response delay, measured from each event's first response."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    datediff,
    expr,
    inline,
    lit,
    percentile_approx,
)

from formhouse.operators.groups import with_group_aggregates

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def response_delay_curve(cleansed: DataFrame) -> DataFrame:
    """Return each event's daily response counts, with the running total and cumulative share."""
    daily_counts = cleansed.groupBy("event", "date").agg(count("*").alias("responses"))
    event_window = Window.partitionBy("event")
    running_total = F.sum("responses").over(event_window.orderBy("date"))
    return daily_counts.select(
        "event",
        "date",
        datediff("date", F.min("date").over(event_window))
        .cast("bigint")
        .alias("days_after"),
        "responses",
        running_total.alias("cumulative"),
        (running_total / F.sum("responses").over(event_window)).alias(
            "cumulative_share"
        ),
    )


def approx_delay_quantiles(
    cleansed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate yearly percentiles of seconds since an event's first response; a null year means all."""
    response_times = cleansed.select("event", "tahun_acara", "timestamp")
    # Subtracting wall-clock timestamps keeps the interval independent of time zone and DST.
    delay = expr("bigint(timestamp - opened)")
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        with_group_aggregates(response_times, ["event"], opened=F.min("timestamp"))
        .rollup("tahun_acara")
        .agg(
            count("*").alias("responses"),
            percentile_approx(delay, quantiles, _QUANTILE_ACCURACY).alias(
                "delay_seconds"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)).cast("array<bigint>"))
        .select(
            "tahun_acara",
            "responses",
            inline(arrays_zip("percentile", "delay_seconds")),
        )
        .select("tahun_acara", "percentile", "responses", "delay_seconds")
    )
