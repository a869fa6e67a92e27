"""Backfill multiple load windows.

Loading week by week would scan the sheets once per window and cleanse events that a later window
overwrites. Instead, a backfill finds each event's latest load within a batch of windows, loads
only that, and checkpoints the batch once its writes complete.
"""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from formhouse.operators.discovery import (
    LoadWindows,
    find_changed_sheets,
    select_rows_to_load,
)
from formhouse.operators.groups import keep_latest_load
from formhouse.operators.joins import anti_join
from formhouse.operators.responses import with_event_slug
from formhouse.plans.ingest import parsed_once, set_aside, write_layers
from formhouse.rules import Rules
from formhouse.runtime import materialize, run_concurrently
from formhouse.sinks.lake import Lake

log = logging.getLogger(__name__)

_SHEET_KEYS = ["sheet_id", "title"]


def backfill(
    files: DataFrame,
    sheet_rows: DataFrame,
    windows: LoadWindows,
    rules: Rules,
    lake: Lake,
    windows_per_commit: int | None = None,
    stop_after: datetime | None = None,
) -> None:
    """Load ``windows``, resuming from the first one missing from the lake's progress table.

    A smaller ``windows_per_commit`` means more scans of the sheets but less rework after a failure.
    ``stop_after`` is the start of the last window to load in this run.
    """
    # Safe to collect: the progress table has only one row per window.
    completed = lake.progress.read("window_start", "sitting", "commit_no").collect()
    run_no = max((row.sitting for row in completed), default=0) + 1
    commit_no = max((row.commit_no for row in completed), default=0)
    pending = _get_pending_windows(
        windows, {row.window_start for row in completed}, stop_after
    )
    batch_size = windows_per_commit or len(windows)
    for offset in range(0, len(pending), batch_size):
        starts = pending[offset : offset + batch_size]
        window_range = replace(windows, first=starts[0], last=starts[-1])
        commit_no += 1
        progress_df = _load_window_range(
            files, sheet_rows, window_range, rules, lake
        ).withColumns(
            {"sitting": lit(run_no).cast("bigint"), "commit_no": lit(commit_no)}
        )
        new_progress_df = progress_df.join(
            lake.progress.read(), "window_start", "left_anti"
        )
        lake.progress.replace_partitions(new_progress_df)
        log.info(
            "loaded the windows from %s to %s", window_range.first, window_range.last
        )


def backfill_report(lake: Lake) -> DataFrame:
    """Return each recorded window's load metrics and its current cleansed layer row count."""
    grouped = (
        lake.cleansed.read("load_timestamp").toDF("window_end").groupBy("window_end")
    )
    current_counts_df = grouped.agg(count("*").alias("rows_current"))
    report_df = lake.progress.read().join(current_counts_df, "window_end", "left")
    return report_df.fillna(0, "rows_current").drop("window_end", "commit_no")


def _get_pending_windows(
    windows: LoadWindows, completed: set[datetime], stop_after: datetime | None
) -> list[datetime]:
    """Return the window starts from the first incomplete window onward.

    Later windows are rerun even if complete, so that their data still takes precedence.
    """
    starts = [
        start for start in windows.starts() if stop_after is None or start <= stop_after
    ]
    first_pending = next(
        (index for index, start in enumerate(starts) if start not in completed),
        len(starts),
    )
    return starts[first_pending:]


def _load_window_range(
    files: DataFrame,
    sheet_rows: DataFrame,
    window_range: LoadWindows,
    rules: Rules,
    lake: Lake,
) -> DataFrame:
    """Write the same layers as sequential weekly loads and return a progress record per window."""
    sheets = materialize(
        find_changed_sheets(files, window_range).select("sheet_id", "window_end")
    )
    # A sheet has the same rows in every window that lists it, so load only its latest window.
    latest_windows_df = sheets.groupBy("sheet_id").agg(
        F.max("window_end").alias("window_end")
    )
    with parsed_once(select_rows_to_load(sheet_rows, latest_windows_df)) as parsed_df:
        row_counts_df = parsed_df.groupBy(*_SHEET_KEYS, "load_timestamp").agg(
            count("*").alias("rows_read"), count("reject_reason").alias("rows_rejected")
        )
        loads_df = materialize(with_event_slug(row_counts_df, rules.decorated_titles))
        if not sheets.isEmpty():
            run_concurrently(
                lake.spark,
                partial(
                    write_layers,
                    _drop_superseded_rows(parsed_df, loads_df),
                    rules,
                    lake,
                ),
                partial(set_aside, parsed_df, latest_windows_df, lake),
            )
    return _build_progress_records(window_range, sheets, loads_df)


def _drop_superseded_rows(rows: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Keep the rows of each event's latest load. Rows with a null title have no event and are dropped.

    Uses an anti join because few sheets are superseded, so that list stays small enough to
    broadcast at data volumes where the list of retained sheets would not.
    """
    # A load in which every row is rejected does not supersede earlier loads.
    latest_df = keep_latest_load(loads_df.filter("rows_read > rows_rejected"))
    superseded_df = materialize(
        loads_df.select(*_SHEET_KEYS).join(latest_df, _SHEET_KEYS, "left_anti")
    )
    return anti_join(rows.filter(col("title").isNotNull()), superseded_df, _SHEET_KEYS)


def _build_progress_records(
    windows: LoadWindows, sheets: DataFrame, loads_df: DataFrame
) -> DataFrame:
    sheet_counts_df = sheets.groupBy("window_end").agg(count("*").alias("sheets"))
    row_counts_df = (
        sheets.join(loads_df, "sheet_id")
        .groupBy("window_end")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.sum("rows_rejected").alias("rows_rejected"),
        )
    )
    return (
        windows.to_frame(loads_df.sparkSession)
        .join(sheet_counts_df, "window_end", "left")
        .join(row_counts_df, "window_end", "left")
        .fillna(0)
        .withColumn("status", when(col("sheets") > 0, "loaded").otherwise("skipped"))
    )
