"""The star schema: four dimensions with history tables, the fact table and the reporting view.

A history table has one row per member per day on which it appears. Rows per member are therefore
bounded by the number of days, so window partitions stay small even for very frequent values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lower,
)

from formhouse.functions.names import canonical_event, repair_na, surrogate_key
from formhouse.functions.ratings import valid_rating_or_null
from formhouse.functions.times import response_date
from formhouse.operators.groups import prevent_recomputation
from formhouse.rules import EVENT_SERIES
from formhouse.schema import ASPECTS, COMMENT_COLUMN, RATING_COLUMNS, REVISIT_COLUMN


@dataclass(frozen=True)
class LabelDimension:
    """A dimension whose members are the values of one cleansed column."""

    name: str
    member: str
    source: str
    title_cased: bool

    @property
    def table(self) -> str:
        """The dimension's table name."""
        return f"dim_{self.name}"

    @property
    def name_column(self) -> str:
        """The column that holds the member name."""
        return f"{self.member}_name"

    def label(self) -> Column:
        """Return the expression that derives the member name from a cleansed response."""
        return repair_na(col(self.source)) if self.title_cased else col(self.source)


INSTANCES = LabelDimension("instances", "instance", "instansi", True)
DEGREE_PROGRAMS = LabelDimension(
    "degree_programs", "degree_program", "program_studi", True
)
PROFESSIONS = LabelDimension("professions", "profession", "pekerjaan", False)
LABEL_DIMENSIONS = (INSTANCES, DEGREE_PROGRAMS, PROFESSIONS)

# The cleansed columns required to build the star schema.
SOURCE_COLUMNS = (
    "event",
    "timestamp",
    "date",
    "tahun_acara",
    "tahun_angkatan_peserta",
    *[dimension.source for dimension in LABEL_DIMENSIONS],
    COMMENT_COLUMN,
    REVISIT_COLUMN,
    *RATING_COLUMNS.values(),
)

EVENTS_TABLE = "dim_events"
FACT_TABLE = "fact_rates_by_responses"
REPORTING_VIEW = "view_fact_rates_by_responses"
DIMENSION_TABLES = (EVENTS_TABLE, *(dimension.table for dimension in LABEL_DIMENSIONS))

LABEL_NAME_COLUMNS = tuple(dimension.name_column for dimension in LABEL_DIMENSIONS)
RATE_COLUMNS = tuple(f"{aspect}_rates" for aspect in ASPECTS)
AVERAGE_COLUMNS = tuple(f"avg_{rate}" for rate in RATE_COLUMNS)
_MEMBERS = ("event", *(dimension.member for dimension in LABEL_DIMENSIONS))
FOREIGN_KEYS = {
    table: f"{member}_id" for table, member in zip(DIMENSION_TABLES, _MEMBERS)
}

FACT_KEYS = {
    "timestamp": "timestamp_ntz",
    **dict.fromkeys(FOREIGN_KEYS.values(), "binary"),
    "student_year": "bigint",
    "revisit_expectation": "string",
    "feedback_comments": "string",
    **dict.fromkeys(RATE_COLUMNS, "bigint"),
}
FACT_SCHEMA = FACT_KEYS | dict.fromkeys(AVERAGE_COLUMNS, "double")
EVENT_SCHEMA = {
    "id": "binary",
    "event_name": "string",
    "cabinet": "string",
    "held_at": "date",
    "last_responded_feedback_at": "date",
}

# The view is published as SQL. It has no broadcast hints because dimensions grow with the data;
# Spark picks the join strategy based on their size.
STAR_JOIN_SQL = f"""
SELECT f.timestamp, e.event_name, e.cabinet, e.held_at, {", ".join(LABEL_NAME_COLUMNS)},
       f.feedback_comments, f.revisit_expectation, {", ".join(RATE_COLUMNS + AVERAGE_COLUMNS)}
FROM {{{FACT_TABLE}}} f
JOIN {{dim_events}} e ON f.event_id = e.id
JOIN {{dim_instances}} i ON f.instance_id = i.id
JOIN {{dim_degree_programs}} d ON f.degree_program_id = d.id
JOIN {{dim_professions}} p ON f.profession_id = p.id
"""


def history_table_name(table: str) -> str:
    """Return the name of a dimension's history table."""
    return f"{table}_history"


def get_member_dates(cleansed_df: DataFrame) -> DataFrame:
    """Return the distinct dates of each event and label, so one scan feeds all history tables."""
    source_cols = ["event", *[dimension.source for dimension in LABEL_DIMENSIONS]]
    return cleansed_df.unpivot(
        ["date", "tahun_acara"], source_cols, "source", "value"
    ).distinct()


def filter_member_dates(member_dates_df: DataFrame, source_col: str) -> DataFrame:
    """Filter :func:`get_member_dates` to one source column, for use in place of the responses."""
    return member_dates_df.filter(col("source") == source_col).withColumnRenamed(
        "value", source_col
    )


def build_dimension_history(
    cleansed_df: DataFrame, dimension: LabelDimension
) -> DataFrame:
    """Build one row per member and date. A null name is kept as a member with a null id."""
    name_col = dimension.name_column
    member_dates_df = cleansed_df.select(
        dimension.label().alias(name_col), col("date").alias("insert_date")
    )
    return _with_surrogate_key(member_dates_df.distinct(), name_col)


def latest_per_key(
    history_df: DataFrame, key_col: str, date_col: str = "insert_date"
) -> DataFrame:
    """Aggregate a history to one row per member, with its latest date as ``last_modified_at``."""
    return history_df.groupBy("id", key_col).agg(
        F.max(date_col).alias("last_modified_at")
    )


def build_label_dimension(
    cleansed_df: DataFrame, dimension: LabelDimension
) -> DataFrame:
    """Build a dimension directly from the responses, for when its history is not stored."""
    grouped = cleansed_df.groupBy(dimension.label().alias(dimension.name_column))
    return _with_surrogate_key(
        grouped.agg(F.max("date").alias("last_modified_at")), dimension.name_column
    )


def build_date_spans(
    history_df: DataFrame, key_col: str, max_gap_days: int = 90
) -> DataFrame:
    """Collapse a history into date ranges, splitting at gaps longer than ``max_gap_days``."""
    insert_date = col("insert_date")
    window = Window.partitionBy("id", key_col).orderBy(insert_date)
    return (
        history_df.withColumn(
            "returns",
            datediff(insert_date, lag(insert_date).over(window)) > max_gap_days,
        )
        .withColumn("span", count_if("returns").over(window) + 1)
        .groupBy("id", key_col, "span")
        .agg(
            F.min(insert_date).alias("valid_from"),
            F.max(insert_date).alias("valid_to"),
            count("*").alias("days_seen"),
        )
    )


def get_event_days(
    cleansed_df: DataFrame, series: Sequence[str] = EVENT_SERIES
) -> DataFrame:
    """Return the distinct ``event_name``, ``insert_date`` and ``tahun_acara`` combinations."""
    # Deduplicate first so the event name is computed once per day rather than once per response.
    days_df = cleansed_df.select("event", "date", "tahun_acara").distinct()
    event_days_df = days_df.select(
        _event_name(series), col("date").alias("insert_date"), "tahun_acara"
    )
    return event_days_df.distinct()


def join_cabinet(event_days_df: DataFrame, cabinet_df: DataFrame) -> DataFrame:
    """Add the event ``id`` and inner join ``cabinet`` on year, giving one row per match."""
    lookup_df = cabinet_df.select(
        col("name").alias("cabinet"), col("end_year").alias("tahun_acara")
    )
    return _with_surrogate_key(
        event_days_df.join(lookup_df, "tahun_acara"), "event_name"
    )


def dim_events_history(
    cleansed_df: DataFrame, cabinet_df: DataFrame, series: Sequence[str] = EVENT_SERIES
) -> DataFrame:
    """Build the event history: each event's response dates, with that year's cabinet."""
    history_df = join_cabinet(get_event_days(cleansed_df, series), cabinet_df)
    return history_df.select("id", "event_name", "cabinet", "insert_date")


def with_first_last_seen(
    history_df: DataFrame, key_col: str, date_col: str = "insert_date"
) -> DataFrame:
    """Keep all rows on each key's earliest date, adding ``first_seen`` and ``last_seen``."""
    window = Window.partitionBy(key_col)
    date_bounds = {
        "first_seen": F.min(date_col).over(window),
        "last_seen": F.max(date_col).over(window),
    }
    return (
        history_df.withColumns(date_bounds)
        .filter(col(date_col) == col("first_seen"))
        .drop(date_col)
    )


def dim_events(history_df: DataFrame) -> DataFrame:
    """Return each event's first and last response dates, one row per cabinet on the first date."""
    renames = {"first_seen": "held_at", "last_seen": "last_responded_feedback_at"}
    return with_first_last_seen(history_df, "event_name").withColumnsRenamed(renames)


def project_denormalized_columns(
    cleansed_df: DataFrame, series: Sequence[str] = EVENT_SERIES
) -> DataFrame:
    """Select the columns that define the fact grain, with member names for the four dimensions."""
    return cleansed_df.select(
        "timestamp",
        _event_name(series),
        *[
            dimension.label().alias(dimension.name_column)
            for dimension in LABEL_DIMENSIONS
        ],
        col("tahun_angkatan_peserta").alias("student_year"),
        col(REVISIT_COLUMN).alias("revisit_expectation"),
        col(COMMENT_COLUMN).alias("feedback_comments"),
        *[
            col(RATING_COLUMNS[aspect]).alias(rate)
            for aspect, rate in zip(ASPECTS, RATE_COLUMNS)
        ],
    )


def project_fact_columns(
    cleansed_df: DataFrame, series: Sequence[str] = EVENT_SERIES
) -> DataFrame:
    """Select the 15 columns that define the fact grain, with surrogate keys instead of names."""
    foreign_keys = {
        f"{member}_id": surrogate_key(col(f"{member}_name")) for member in _MEMBERS
    }
    return (
        project_denormalized_columns(cleansed_df, series)
        .withColumns(foreign_keys)
        .select(*FACT_KEYS)
    )


def average_ratings(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and compute each measure's average as ``avg_<measure>``.

    A measure that is also a grouping key is only cast to double, so it adds no shuffle data.
    """
    avg_exprs = [
        (col(name).cast("double") if name in keys else avg(name)).alias(f"avg_{name}")
        for name in measures
    ]
    return df.groupBy(*keys).agg(*avg_exprs)


def fact_rates_by_responses(
    cleansed_df: DataFrame, series: Sequence[str] = EVENT_SERIES
) -> DataFrame:
    """Build one fact row per distinct response. Zero and out-of-range ratings are preserved."""
    return average_ratings(
        project_fact_columns(cleansed_df, series), list(FACT_KEYS), RATE_COLUMNS
    )


def fact_rates_by_day(fact_df: DataFrame) -> DataFrame:
    """Compute average ratings per event and ``day``, ignoring out-of-range ratings."""
    day = response_date(col("timestamp"))
    ratings_df = fact_df.withColumns(
        {"day": day} | {rate: valid_rating_or_null(rate) for rate in RATE_COLUMNS}
    )
    return average_ratings(ratings_df, ["event_id", "day"], RATE_COLUMNS)


def with_average_columns(fact_df: DataFrame) -> DataFrame:
    """Add average columns to already deduplicated facts, where each average equals the rating."""
    avg_exprs = {
        avg_col: col(rate).cast("double")
        for rate, avg_col in zip(RATE_COLUMNS, AVERAGE_COLUMNS)
    }
    return fact_df.withColumns(avg_exprs).select(*FACT_SCHEMA)


def star_join(fact_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to ``dimensions``, keyed by table name. Null join keys never match."""
    return fact_df.sparkSession.sql(
        STAR_JOIN_SQL, **{FACT_TABLE: fact_df}, **dimensions
    )


def build_denormalized_facts(
    cleansed_df: DataFrame, series: Sequence[str] = EVENT_SERIES
) -> DataFrame:
    """Build facts with names instead of keys, equal to the reporting view before the event join.

    The view's other three joins only resolve surrogate keys back to names and drop null names.
    Reports start from this result and join the event dimension after aggregating.
    """
    return (
        project_denormalized_columns(cleansed_df, series)
        .dropna(subset=list(LABEL_NAME_COLUMNS))
        .distinct()
    )


def sort_table(df: DataFrame, table: str) -> DataFrame:
    """Sort a warehouse table for display: events and facts latest first, labels by name."""
    sort_keys = {EVENTS_TABLE: desc("held_at"), FACT_TABLE: desc("timestamp")}
    sort_keys |= {
        dimension.table: asc(dimension.name_column) for dimension in LABEL_DIMENSIONS
    }
    # Tie-breakers make the order deterministic and let Spark split a skewed date or timestamp.
    return df.orderBy(sort_keys[table], *df.columns) if table in sort_keys else df


def with_hex_keys(df: DataFrame) -> DataFrame:
    """Convert the 16-byte binary keys to lowercase hex strings."""
    key_cols = [name for name, dtype in df.dtypes if dtype == "binary"]
    return df.withColumns({name: lower(F.hex(name)) for name in key_cols})


def _event_name(series: Sequence[str]) -> Column:
    return prevent_recomputation(canonical_event(col("event"), series)).alias(
        "event_name"
    )


def _with_surrogate_key(df: DataFrame, name_col: str) -> DataFrame:
    return df.select(surrogate_key(col(name_col)).alias("id"), "*")
