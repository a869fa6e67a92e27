"""Tests that loading many small events does not run a Spark job per event. All data is synthetic."""

import uuid
from datetime import date, datetime

import pytest

from formhouse import schema
from formhouse.operators import joins
from formhouse.operators.discovery import LoadWindows
from formhouse.plans import backfill as backfill_plan
from formhouse.plans.backfill import backfill
from formhouse.queries.common import DEFAULT_WEEK, WEEK_END, WEEK_START
from formhouse.rules import Rules
from formhouse.sinks.event_tables import EventTables
from formhouse.sinks.lake import Lake
from tests.support import (
    make_form_file,
    make_dataframe,
    make_sheet_row,
    read_data_files,
)

EVENTS = [f"e{number}" for number in range(150)]
COLUMNS = {"event_slug": "string", "date": "date", "version": "bigint"}
NEW_YEAR = datetime(2025, 1, 1, 8)


def count_spark_jobs(spark, action):
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def read_event_days(table):
    return sorted((row.event_slug, row.date.day) for row in table.read().collect())


def test_resumed_backfill_overwrites_events_in_bulk(spark, lake):
    sheets = [(f"{event}-{day}", event, day) for event in EVENTS for day in (1, 2)]
    files = [
        make_form_file(s, e, WEEK_START + DEFAULT_WEEK.length * (day - 0.5))
        for s, e, day in sheets
    ]
    rows = [
        make_sheet_row(s, e, 1, {"Timestamp": f"1/{day}/2025 8:00:00"})
        for s, e, day in sheets
    ]
    inputs = make_dataframe(spark, files, schema.FORM_FILES_SCHEMA), make_dataframe(
        spark, rows, schema.SHEET_ROWS_SCHEMA
    )
    backfill_args = (*inputs, LoadWindows(WEEK_START, WEEK_END), Rules(), lake)
    backfill(*backfill_args, stop_after=WEEK_START)

    assert 0 < count_spark_jobs(spark, lambda: backfill(*backfill_args)) < len(EVENTS)
    assert (
        read_event_days(lake.raw)
        == read_event_days(lake.cleansed)
        == sorted((e, 2) for e in EVENTS)
    )


def test_backfill_drops_superseded_sheets_with_broadcast_join(
    spark, tmp_path, monkeypatch, capsys
):
    def fake_write_layers(df, *_):
        df.explain()
        written_sheet_ids.extend(row.sheet_id for row in df.collect())

    session = spark.newSession()
    written_sheet_ids = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(backfill_plan, "write_layers", fake_write_layers)
    modified_at = WEEK_END + DEFAULT_WEEK.length / 2
    sheets = [
        ("old", "e0", WEEK_START),
        *[(event, event, modified_at) for event in EVENTS],
    ]
    files_df = make_dataframe(
        session, [make_form_file(*sheet) for sheet in sheets], schema.FORM_FILES_SCHEMA
    )
    rows = [
        make_sheet_row(s, e, 1, {"Timestamp": "1/1/2025 8:00:00"}) for s, e, _ in sheets
    ]
    rows_df = make_dataframe(session, rows, schema.SHEET_ROWS_SCHEMA)
    backfill(
        files_df,
        rows_df,
        LoadWindows(WEEK_START, WEEK_END),
        Rules(),
        Lake(session, str(tmp_path)),
    )

    assert sorted(written_sheet_ids) == sorted(EVENTS)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_with_null_partition_values_are_written_and_overwritten(spark, tmp_path):
    tables = EventTables(spark, str(tmp_path / "tables"), COLUMNS)
    write_methods = tables.append, tables.replace_partitions, tables.replace_folders
    for version, write in enumerate(write_methods):
        rows = [("a", None, version), (None, date(2024, 1, 1), version)]
        write(make_dataframe(spark, rows, COLUMNS))
        for stored_df in (
            tables.read(),
            spark.read.parquet(tables.path).select(*COLUMNS),
        ):
            assert stored_df.orderBy("date").collect() == rows


def test_table_with_few_files_is_not_auto_broadcast(spark, tmp_path, capsys):
    tables = EventTables(spark, str(tmp_path / "tables"), COLUMNS)
    tables.write_event_tables(
        make_dataframe(spark, [("a", date(2024, 1, 1), 1)], COLUMNS)
    )
    joined_df = tables.read().join(tables.read(), "version")
    assert len(joined_df.collect()) == 1
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out.partition("Initial Plan")[2]


def test_reloading_many_events_drops_stale_partitions_in_few_jobs(spark, tmp_path):
    def load_events(events, *days):
        rows = [(event, date(2024, 1, day), 1) for event in events for day in days]
        tables.write_event_tables(make_dataframe(spark, rows, COLUMNS))

    tables = EventTables(spark, str(tmp_path / "tables"), COLUMNS)
    load_events([*EVENTS, "other"], 1, 2)
    other_event_files = read_data_files(tmp_path, "tables/*=other/*/*.parquet")

    assert 0 < count_spark_jobs(spark, lambda: load_events(EVENTS, 2)) < 15
    assert read_event_days(tables) == sorted(
        [("other", 1), *[(e, 2) for e in [*EVENTS, "other"]]]
    )
    assert len(list(tmp_path.glob("tables/*/date=2024-01-01"))) == 1
    assert (
        len(other_event_files) == 2
        and other_event_files.items() <= read_data_files(tmp_path).items()
    )
    assert tables.read("date").count() == len(EVENTS) + 2
