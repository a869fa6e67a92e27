"""Discovery of new and modified response sheets for incremental loads."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    datediff,
    explode,
    floor,
    get,
    lit,
    lower,
    make_dt_interval,
    when,
)

from formhouse.functions.constants import isin_with_pushdown, timestamp_ntz_literal
from formhouse.operators.joins import join_by_size

# MIME type that the file service reports for spreadsheets.
SPREADSHEET_MIME_TYPE = "application/vnd.google-apps.spreadsheet"

# Spreadsheets with this substring in their name hold results rather than responses.
OUTPUT_MARKER = "output"

_MAX_PUSHED_IDS = 1_000


@dataclass(frozen=True)
class LoadWindows:
    """Consecutive load windows, identified by start time. Both window bounds are inclusive."""

    first: datetime
    last: datetime
    days: int = 7

    def __post_init__(self) -> None:
        if (
            self.days < 1
            or self.last < self.first
            or (self.last - self.first) % self.length
        ):
            raise ValueError(
                f"the last start must be whole windows after the first: {self}"
            )

    def __len__(self) -> int:
        return (self.last - self.first) // self.length + 1

    @property
    def length(self) -> timedelta:
        """The interval between consecutive window starts."""
        return timedelta(days=self.days)

    def starts(self) -> list[datetime]:
        """Return the window start times in chronological order."""
        return [self.first + index * self.length for index in range(len(self))]

    def bounds(self, index: Column) -> dict[str, Column]:
        """Return ``window_start`` and ``window_end`` for the window at a zero-based index."""
        start = timestamp_ntz_literal(self.first) + make_dt_interval(
            (index * self.days).cast("int")
        )
        return {
            "window_start": start,
            "window_end": start + make_dt_interval(lit(self.days)),
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per window."""
        indices = spark.range(len(self), numPartitions=1)
        return indices.withColumns(self.bounds(col("id"))).drop("id")


def is_owned_by_loader() -> Column:
    """Return whether a file's first owner is the loader's account, or null if unknown."""
    return get("owners", 0)["me"]


def is_eligible() -> Column:
    """Return whether a file is a response spreadsheet owned by another account. Never null."""
    return (
        (col("mime_type") == SPREADSHEET_MIME_TYPE)
        & ~lower("name").contains(OUTPUT_MARKER)
        & is_owned_by_loader().eqNullSafe(False)
    )


def filter_eligible_sheets(files: DataFrame) -> DataFrame:
    """Filter a file listing to eligible response spreadsheets."""
    return files.filter(is_eligible())


def join_file_listing(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Left join file metadata on ``sheet_id`` and flag matched rows as ``listed``."""
    listing = files.select(
        col("id").alias("sheet_id"),
        lit(True).alias("listed"),
        "name",
        "mime_type",
        is_owned_by_loader().alias("owned_by_me"),
        "created_time",
        "modified_time",
    )
    return manifest.join(listing, "sheet_id", "left").fillna(False, "listed")


def filter_changed_in_window(
    files: DataFrame, start: datetime, days: int = 7
) -> DataFrame:
    """Keep the files created or modified in the given window."""
    return files.filter(
        _is_changed_between(
            timestamp_ntz_literal(start),
            timestamp_ntz_literal(start + timedelta(days=days)),
        )
    )


def find_changed_sheets(files: DataFrame, windows: LoadWindows) -> DataFrame:
    """Return one row per window and eligible sheet created or modified in that window.

    A creation or modification timestamp can fall only in the window derived from its date or in
    the previous one. Candidate windows are therefore computed per file, which avoids a join.
    """
    in_range = filter_changed_in_window(
        filter_eligible_sheets(files), windows.first, len(windows) * windows.days
    )
    window_indices = [
        floor(datediff(time_column, lit(windows.first.date())) / windows.days)
        for time_column in ("created_time", "modified_time")
    ]
    candidates = array_distinct(
        array(*window_indices, *[index - 1 for index in window_indices])
    )
    start = col("window_start")
    end = col("window_end")
    index = col("number")
    change_type = when(col("created_time").between(start, end), "created").otherwise(
        "modified"
    )
    return (
        in_range.withColumn("number", explode(candidates))
        .withColumns(windows.bounds(index))
        .filter(index.between(0, len(windows) - 1) & _is_changed_between(start, end))
        .select(
            start, end, col("id").alias("sheet_id"), "name", change_type.alias("change")
        )
    )


def add_load_timestamp(rows: DataFrame, window_end: datetime) -> DataFrame:
    """Set ``load_timestamp`` to the window end, not the current time, for deterministic reruns."""
    return rows.withColumn("load_timestamp", timestamp_ntz_literal(window_end))


def select_rows_to_load(sheet_rows: DataFrame, changed_sheets: DataFrame) -> DataFrame:
    """Return all rows of the sheets from :func:`find_changed_sheets`, once per window.

    ``load_timestamp`` is set to the window end. If there are few sheet IDs, they are also pushed
    down to the scan so that it can skip the data of other sheets.
    """
    loads = changed_sheets.select("sheet_id", col("window_end").alias("load_timestamp"))
    ids = [row.sheet_id for row in loads.select("sheet_id").take(_MAX_PUSHED_IDS + 1)]
    if len(ids) <= _MAX_PUSHED_IDS:
        return sheet_rows.filter(isin_with_pushdown("sheet_id", ids)).join(
            broadcast(loads), "sheet_id"
        )
    return join_by_size(sheet_rows, loads, ["sheet_id"])


def _is_changed_between(start: Column, end: Column) -> Column:
    return col("created_time").between(start, end) | col("modified_time").between(
        start, end
    )
