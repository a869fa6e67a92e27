"""Tests for the column functions. All names and addresses are synthetic."""

import json
from datetime import date, datetime
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import split

from formhouse.functions import names, people, ratings, text, times
from tests.odd_tables import EVENTS
from tests.support import apply_column_function

EXAMPLES = {
    names.event_from_title: {
        "Feedback Lokakarya - UI/UX (Responses)": "Lokakarya - UI/UX",
        "\N{NO-BREAK SPACE}feedback Kelas (Jawaban)\t": "feedback Kelas",
    },
    names.table_slug: {
        "Kelas - UI/UX": "kelas_ui_ux",
        "Let's Go (Part-2)": "lets_go_part-2",
    },
    names.column_name: {
        "No. HP (WA)": "no_hp_wa",
        "UI - UX_score": "ui__uxscore",
        "é🎉\nA": "\na",
    },
    names.repair_na: {"Na": "NA", "na": "na", None: None},
    names.surrogate_key: {
        "NA": bytes.fromhex("d4cd0dabcf4caa22ad92fab40844c786"),
        None: None,
    },
    people.email_domain: {
        "a@b@Mail.example": "Mail.example",
        "plain": "plain",
        None: "NA",
    },
    people.mask_id: {
        "1900001": "19****1",
        "123": "123",
        "NA": "NAA",
        "-": "--",
        None: "NA",
    },
    people.mask_name: {
        "Ani Contoh": "A********h",
        "A": "AA",
        "🎉é🎉": "🎉*🎉",
        "": "NA",
    },
    people.mask_email: {
        "budi@mail.example": "b**i",
        "@mail.example": "NA",
        "none": "n**e",
    },
    people.usable_address: {" A@B.example ": "a@b.example", "a@b@c": None, "@b": None},
    people.usable_student_number: {
        " 001234 ": "001234",
        "12345": None,
        "123456\n": None,
    },
    ratings.parse_rating: {
        " 4.0 ": 4,
        "-1.5": -1.5,
        "4,5": None,
        "NaN": None,
        "1e1": None,
    },
    text.title_case: {"let's UI/UX 2nd": "Let'S Ui/Ux 2Nd", "k3v  ÉCOLE": "K3V  École"},
    text.word_case: {
        "Let'S Ui/Ux 3D": "Let's Ui/Ux 3d",
        "a\tb=c --  d- ": "A\tB=c --  D- ",
    },
    text.normalize_text: {" S1 - Sains_Data!": "s1 sains data", "Édu": "du", "-": ""},
    text.distinct_words: {"Seru, SERU sekali2": ["seru", "sekali"], None: None},
    times.parse_timestamp: {
        "06/07/2023 9:05:03": datetime(2023, 6, 7, 9, 5, 3),
        "13/7/2023 23:00:00": datetime(2023, 7, 13, 23),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2/29/2023 1:00:00": None,
        "1/1/2023 24:00:00": None,
    },
    times.time_layout: {
        "1/2/2023 3:04:05": "month_first",
        "13/2/2023 3:04:05": "day_first",
    },
    times.month_bucket: {"2024-02-29": date(2024, 2, 1)},
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert apply_column_function(spark, function, EXAMPLES[function]) == list(
        EXAMPLES[function].values()
    )


def test_intake_year_is_parsed_from_either_end_of_email_local_part(spark):
    local_parts = ["1900001", "kira.tol21042", "kir", "kiratol"]
    emails = [f"{local_part}@student.example" for local_part in local_parts] + [
        "1900001@mail.example"
    ]
    intake_year = partial(people.intake_year, student_domain="student.example")
    assert apply_column_function(spark, intake_year, emails) == [
        2019,
        2021,
        20,
        None,
        None,
    ]


def test_canonical_event_maps_sessions_to_series_name(spark):
    canonicalize = partial(names.canonical_event, series=["Pekan Data"])
    assert apply_column_function(
        spark, canonicalize, ["pra-PEKAN DATA 2", "pekan riset"]
    ) == [
        "Pekan Data",
        "Pekan Riset",
    ]


def test_mean_rating_rounds_half_to_even(spark):
    answers = ["4;5", "3;4", "2;;bagus", "x"]
    means = apply_column_function(
        spark, lambda col: ratings.mean_rating(split(col, ";")), answers
    )
    assert means == [4, 4, 2, None]


def test_folder_names_are_short_safe_and_distinct(spark):
    events = [*EVENTS, "plain_name", "Plain_Name", "plain name"]
    folders = apply_column_function(spark, names.folder_name, events)
    assert len({folder.lower() for folder in folders}) == len(events)
    assert all(
        f.replace("_", "").replace(".", "").isalnum() and len(f) < 200 for f in folders
    )
    assert "plain_name" in folders


def test_title_case_matches_python_str_title_on_short_strings(spark):
    texts = ["".join(chars) for chars in product("aÉ- 3'\n🎉", repeat=5)]
    assert apply_column_function(spark, text.title_case, texts) == [
        value.title() for value in texts
    ]
