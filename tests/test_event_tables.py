"""Tests for overwriting all of an event's partitions on load."""

from datetime import date

import pytest

from formhouse.sinks.event_tables import EventTables
from tests.odd_tables import EVENTS
from tests.support import (
    InjectedFailure,
    make_dataframe,
    interrupt_next_write,
    read_data_files,
)

COLUMNS = {"event_slug": "string", "date": "date", "version": "bigint"}


def make_event_rows(events, days, version):
    return [(event, date(2024, 1, day), version) for event in events for day in days]


def write_event_rows(tables, rows):
    tables.write_event_tables(make_dataframe(tables.spark, rows, COLUMNS))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def tables(spark, tmp_path):
    event_tables = EventTables(spark, str(tmp_path / "tables"), COLUMNS)
    write_event_rows(event_tables, make_event_rows(EVENTS, [1, 2, 2], 1))
    return event_tables


def test_load_overwrites_loaded_events_and_preserves_others(tables):
    unchanged_rows = make_event_rows(EVENTS[:-3], [1, 2, 2], 1)
    for days in ([2, 3], [2, 3], [4], [3]):
        new_rows = make_event_rows([*EVENTS[-3:], "new"], days, 2)
        write_event_rows(tables, new_rows)
        assert collect_sorted_rows(tables.read()) == sorted(unchanged_rows + new_rows)
        assert collect_sorted_rows(
            tables.spark.read.parquet(tables.path).select(*COLUMNS)
        ) == collect_sorted_rows(tables.read())
    assert collect_sorted_rows(tables.read_event("")) == make_event_rows([""], [3], 2)
    assert collect_sorted_rows(tables.read_event("unknown")) == []


def test_empty_load_is_noop(tables):
    write_event_rows(tables, [])
    assert collect_sorted_rows(tables.read()) == sorted(
        make_event_rows(EVENTS, [1, 2, 2], 1)
    )


def test_retry_recovers_from_partial_write(tables, monkeypatch):
    new_rows = make_event_rows(EVENTS[:1], [1, 2, 3], 2)
    interrupt_next_write(monkeypatch, tables)
    with pytest.raises(InjectedFailure):
        write_event_rows(tables, new_rows)
    assert collect_sorted_rows(tables.read_event(EVENTS[0])) == []
    write_event_rows(tables, new_rows)
    assert collect_sorted_rows(tables.read()) == sorted(
        make_event_rows(EVENTS[1:], [1, 2, 2], 1) + new_rows
    )


def test_retry_removes_stale_date_partitions(tables, tmp_path, monkeypatch):
    def fail(*_):
        raise InjectedFailure

    new_rows = make_event_rows(["2024"], [2], 2) + make_event_rows(["new"], [1], 2)
    with monkeypatch.context() as patched, pytest.raises(InjectedFailure):
        patched.setattr(tables, "_overwrite_folders", fail)
        write_event_rows(tables, new_rows)
    write_event_rows(tables, new_rows)
    unchanged_rows = make_event_rows(set(EVENTS) - {"2024"}, [1, 2, 2], 1)
    assert collect_sorted_rows(tables.read()) == sorted(unchanged_rows + new_rows)
    assert [partition.name for partition in tmp_path.glob("tables/*=2024/date=*")] == [
        "date=2024-01-02"
    ]


def test_single_event_load_and_read_skip_other_events_files(spark, tmp_path):
    tables = EventTables(spark, str(tmp_path / "tables"), COLUMNS)
    write_event_rows(
        tables,
        make_event_rows([f"e{n}" for n in range(520)], [1], 1)
        + make_event_rows(["a"], [1, 2], 1),
    )
    other_files = read_data_files(
        tmp_path, "tables/event_table=e*/date=2024-01-01/*.parquet"
    )
    write_event_rows(tables, make_event_rows(["a"], [2], 2))

    assert (
        len(other_files) == 520
        and other_files.items() <= read_data_files(tmp_path).items()
    )
    [event_file] = read_data_files(tmp_path).keys() - other_files.keys()
    assert tables.read_event("a").inputFiles() == [f"file://{event_file}"]


def test_read_prunes_unrequested_partitions(tables, tmp_path):
    for file in tmp_path.glob("tables/*/date=2024-01-02/*.parquet"):
        file.write_text("damaged on purpose, so that reading it fails the test")
    expected = make_event_rows(EVENTS, [1], 1)
    assert collect_sorted_rows(
        tables.read_partitions_of(make_dataframe(tables.spark, expected, COLUMNS))
    ) == sorted(expected)
