"""Tests for the load jobs, from source sheets to the reporting view. All personal data is synthetic."""

from datetime import date, timedelta

import pytest

from formhouse import schema
from formhouse.functions import times
from formhouse.operators.discovery import LoadWindows
from formhouse.plans.backfill import backfill
from formhouse.queries import sql
from formhouse.rules import LabelRule, Rules
from tests.odd_tables import CABINET_ROWS, MONDAY
from tests.support import (
    InjectedFailure,
    make_form_file,
    make_dataframe,
    make_sheet_row,
)

WEEK = timedelta(weeks=1)
RULES = Rules(
    aliases={
        "Alamat Surel": "Email",
        "Nama Tim": "Nama Lengkap",
        "Skor MC": "Performa MC",
    },
    label_rules=(
        LabelRule(1, "instansi", "text", "univ ", "universitas "),
        LabelRule(2, "instansi", "regex", ".*unvela.*", "universitas velandra"),
    ),
)
WEBINAR_CSV = """\
Timestamp,Alamat Surel,Nama Lengkap,NPM,Instansi,Pekerjaan,\
Pemaparan materi oleh A,Pemaparan materi oleh B,Bukti Follow,No HP,No. HP
6/7/2022 9:05:03,1900001@student.unvela.example,Ani Contoh,1900001,UNVELA,Mahasiswa,4,5,x,1,2
6/7/2022 9:06:10,1900001@student.unvela.example,Ani Contoh,1900001,UNVELA,Mahasiswa,4,5,y,1,2
kemarin,cici@mail.example
6/8/2022 10:00:00,budi@mail.example,Budi,-,Univ. Wiradelma,Dosen,3,4,z
"""
EXHIBITION_CSV = (
    "Timestamp,Nama Tim,Nama Karya,Skor MC\n1/10/2023 13:00:00,Tim Satu,Robot,4\n"
)


@pytest.fixture
def sheets(spark):
    """Build five weeks of sheets covering initial loads, reloads, unchanged events and invalid timestamps."""
    sheet_specs = {
        "a1": (
            "Kelas A",
            MONDAY + WEEK / 2,
            ["1/1/2025 8:00:00", "1/2/2025 8:00:00", ""],
        ),
        "b1": ("Kelas B", MONDAY + WEEK, ["1/3/2025 8:00:00", "1/3/2025 9:00:00"]),
        "a2": ("KELAS A", MONDAY + WEEK * 3.5, ["1/2/2025 9:00:00"]),
        "b2": ("Kelas B", MONDAY + WEEK * 4.5, ["besok"]),
    }
    files = [
        make_form_file(sheet_id, title, created)
        for sheet_id, (title, created, _) in sheet_specs.items()
    ]
    rows = [
        make_sheet_row(
            sheet_id,
            title,
            row_no,
            {"Timestamp": timestamp, "Nama Lengkap": "Ani Contoh"},
        )
        for sheet_id, (title, _, timestamps) in sheet_specs.items()
        for row_no, timestamp in enumerate(timestamps, 1)
    ]
    return make_dataframe(spark, files, schema.FORM_FILES_SCHEMA), make_dataframe(
        spark, rows, schema.SHEET_ROWS_SCHEMA
    )


def read_positions(table):
    return sorted(map(tuple, table.read().select(*schema.ROW_KEY_COLUMNS).collect()))


def raise_injected_failure(*_):
    raise InjectedFailure


@pytest.mark.parametrize(
    ("job", "when"), [(backfill, LoadWindows(MONDAY, MONDAY + 4 * WEEK))]
)
def test_load_reads_and_parses_each_row_once(
    spark, sheets, lake, monkeypatch, job, when
):
    (files_df, rows_df), rows_read, parse_calls = (
        sheets,
        spark.sparkContext.accumulator(0),
        [],
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    original_parse = times.parse_timestamp
    monkeypatch.setattr(
        times,
        "parse_timestamp",
        lambda col: parse_calls.append(col) or original_parse(col),
    )
    job(files_df, rows_df.mapInArrow(count_rows, rows_df.schema), when, RULES, lake)
    assert (rows_read.value, len(parse_calls)) == (rows_df.count(), 1)
