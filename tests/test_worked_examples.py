"""Test audit and report queries on small synthetic datasets against hand-calculated results."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from hashlib import md5

import pytest

from formhouse.queries.catalogue import QUERIES
from formhouse.schema import COMMENT_COLUMN, OVERALL_RATING_COLUMN, REVISIT_COLUMN
from tests.odd_tables import MONDAY, ONE_MICROSECOND
from tests.support import (
    comparable,
    make_form_file,
    collect_sorted_records,
    make_response,
    make_sheet_row,
    write_input_tables,
)

BASE_TIME = datetime(2024, 1, 5, 8)
RAW_TIMESTAMP = "1/5/2024 8:00:00"
WEEK = timedelta(weeks=1)
TALK_HEADER_PREFIX = "Pemaparan materi oleh"
SPEAKER_RATING_COLUMN = "Kepuasan terhadap Pemateri"
CABINET_ROWS = [("Alfa", 2023), ("Beta", 2023), (None, 2024)]


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a helper that runs the query the test is named after and asserts its rows, ignoring order."""

    def assert_query_result(tables, *expected, columns="*"):
        query = QUERIES[request.node.name.removeprefix("test_")]
        actual = collect_sorted_records(
            query(spark, write_input_tables(tmp_path, tables)).select(columns.split())
        )
        assert Counter(map(comparable, actual)) == Counter(map(comparable, expected))

    return assert_query_result


def make_rated_responses(event, ratings, start=BASE_TIME, **answers):
    """Build one response per overall rating, with timestamps one second apart."""
    timestamps = (start + timedelta(seconds=second) for second in range(len(ratings)))
    return [
        make_response(event, ts, **answers, **{OVERALL_RATING_COLUMN: rating})
        for ts, rating in zip(timestamps, ratings)
    ]


def make_sheet_rows(sheet_id, *rows, title="Kelas"):
    return [
        make_sheet_row(sheet_id, title, row_no, cells)
        for row_no, cells in enumerate(rows, 1)
    ]


def make_weekly_load_records(*weekly_batches):
    """Build the load_records rows for a single event from one list of records per week."""
    lines = [
        (MONDAY + week * WEEK, record)
        for week, batch in enumerate(weekly_batches)
        for record in batch
    ]
    return [(line_id, "Kelas", *line) for line_id, line in enumerate(lines)]


def md5_key(name):
    return md5(name.encode()).hexdigest()


def test_cleanse_json_loads(check):
    record_template = (
        '{"Date": "2024-01-05", "Timestamp": "2024-01-05T08:00:00", "Performa MC": %s}'
    )
    no_timestamp_record = '{"Date": "2024-01-05"}'
    lines = make_weekly_load_records(
        [record_template % 1],
        [
            record_template % 4,
            record_template % '"4.0"',
            record_template % "null",
            no_timestamp_record,
        ],
    )
    check(
        {"load_records": lines + lines},
        ("kelas", 2, 4, "NA"),
        ("kelas", 3, 0, "NA"),
        columns="sheet_id row_no performa_mc pekerjaan",
    )


def test_infer_load_schemas(check):
    first_record = json.dumps(
        {"A": 2**63 - 1, "B": 2**63, "C": 1, "D": None, "E": "2024-02-29"}
    )
    lines = make_weekly_load_records(
        [first_record, '{"a": "x", "A!": 1, "C": "", "F": true}', '{"G": 1']
    )
    check(
        {"load_records": lines + lines[:1]},
        *[("a", "bigint", 2), ("b", "double", 1), ("c", "string", 2)],
        *[("d", "string", 0), ("e", "date", 1), ("f", "boolean", 1)],
        columns="column_name data_type filled",
    )


def test_dim_instances_spans(check):
    days = [BASE_TIME + timedelta(days=offset) for offset in (0, 0, 90, 181)]
    rows = [make_response("E", day, instansi="Na") for day in days] + [
        make_response("E", BASE_TIME, instansi=None)
    ]
    check(
        {"stored_responses": rows},
        (md5_key("NA"), "NA", 1, date(2024, 1, 5), date(2024, 4, 4), 2),
        (md5_key("NA"), "NA", 2, date(2024, 7, 4), date(2024, 7, 4), 1),
        (None, None, 1, date(2024, 1, 5), date(2024, 1, 5), 1),
    )


def test_fact_rates_by_day(check):
    rows = (
        make_rated_responses("e", [1, 4, 0, 6, None])
        + make_rated_responses("E", [1])
        + make_rated_responses("E", [0], BASE_TIME + WEEK)
    )
    check(
        {"stored_responses": rows},
        (md5_key("E"), date(2024, 1, 5), 2.5, None),
        (md5_key("E"), date(2024, 1, 12), None, None),
        columns="event_id day avg_overall_event_rates avg_mc_rates",
    )


def test_ingest_reconciliation(check):
    valid_row = {"Timestamp": RAW_TIMESTAMP}
    rows = make_sheet_rows(
        "a",
        valid_row,
        {"Timestamp": " "},
        {"Timestamp": "besok"},
        valid_row | {"NPM": "1"},
    )
    file_names = {
        "a": "Kelas",
        "b": "Kelas OUTPUT",
        "empty": "Kelas",
        "other": "output",
    }
    check(
        {
            "sheet_rows": rows
            + make_sheet_rows("b", valid_row, valid_row)
            + make_sheet_rows("c", {}),
            "form_files": [
                make_form_file(*file, MONDAY) for file in file_names.items()
            ],
        },
        ("a", "eligible", 4, 1, 1, 1, 1),
        ("b", "ineligible", 2, 0, 0, 1, 1),
        ("c", "unlisted", 1, 1, 0, 0, 0),
        ("empty", "eligible", 0, 0, 0, 0, 0),
    )


def test_cross_sheet_repeats(check):
    duplicate_row = {"Timestamp": "1/5/2024 23:59:59"}
    next_day_row = {"Timestamp": "1/6/2024 0:00:00"}
    rows = (
        make_sheet_rows("a", duplicate_row, duplicate_row, next_day_row)
        + make_sheet_rows("b", duplicate_row)
        + make_sheet_rows("c", duplicate_row, duplicate_row)
    )
    rows += make_sheet_rows("d", duplicate_row, title="Lain")
    check({"sheet_rows": rows}, ("Kelas", "a", "c", 2), ("Kelas", "b", "c", 1))


def test_ambiguous_response_dates(check):
    days_by_sheet = {
        "a": ["1/12", "13/1"],
        "b": ["1/2", "13/1", "1/13"],
        "c": ["1/2", "3/3", "0/0"],
        "d": ["1/2", "1/13"],
        "e": ["3/3", "13/1"],
    }
    rows_by_sheet = {
        sheet_id: [
            {"Timestamp": f"{day}/2024 8:00:00"} for day in days_by_sheet[sheet_id]
        ]
        for sheet_id in days_by_sheet
    }
    check(
        {
            "sheet_rows": [
                row
                for sheet_id in days_by_sheet
                for row in make_sheet_rows(sheet_id, *rows_by_sheet[sheet_id])
            ]
        },
        *[("a", 1, 0, 1, "misread"), ("b", 1, 1, 1, "mixed")],
        *[("c", 1, 0, 0, "unconfirmed"), ("d", 1, 1, 0, "safe")],
    )


def test_stale_event_tables(check):
    files = [
        make_form_file("1", "Feedback A", BASE_TIME),
        make_form_file("2", "a", BASE_TIME - WEEK),
    ]
    files += [
        make_form_file("3", "B", BASE_TIME + ONE_MICROSECOND, modified_time=BASE_TIME),
        make_form_file("4", "C", BASE_TIME),
    ]
    check(
        {
            "form_files": [*files, make_form_file("5", "D", BASE_TIME, owners=None)],
            "stored_responses": [make_response(event, BASE_TIME) for event in "AABD"],
        },
        ("a", 2, BASE_TIME, 2, BASE_TIME, "current"),
        ("b", 1, BASE_TIME + ONE_MICROSECOND, 1, BASE_TIME, "stale"),
        ("c", 1, BASE_TIME, 0, None, "missing"),
        ("d", 0, None, 1, BASE_TIME, "orphan"),
    )


def test_header_coverage(check):
    cells = [(None, "x"), ("", ""), None, ("Surel", None), ("nomor", "1"), ("NPM", " ")]
    cells += [
        (f"{TALK_HEADER_PREFIX} Ana", "4"),
        (f"{TALK_HEADER_PREFIX} Nino", "4"),
        ("npm", "1"),
    ]
    check(
        {
            "sheet_rows": make_sheet_rows("a", cells)
            + make_sheet_rows("b", [("NPM", "1"), ("NPM", "")]),
            "header_aliases": [("Surel", "Email"), ("nomor", "NPM")],
        },
        ("", "blank", None, 1, 2, 1),
        ("Surel", "alias", "Email", 1, 1, 0),
        ("nomor", "dropped", None, 1, 1, 1),
        ("NPM", "standard", "NPM", 2, 3, 2),
        (f"{TALK_HEADER_PREFIX} Ana", "speaker", SPEAKER_RATING_COLUMN, 1, 1, 1),
        (f"{TALK_HEADER_PREFIX} Nino", "dropped", None, 1, 1, 1),
        ("npm", "extra", None, 1, 1, 1),
    )


def test_suggest_header_aliases(check):
    cells = dict.fromkeys(
        ["KAMPUS, asal?", "Asal", "Asal kota", "?!", "Asal Prodi"], "x"
    )
    check(
        {
            "sheet_rows": make_sheet_rows("a", cells, cells)
            + make_sheet_rows("b", {"Asal": None}),
            "header_aliases": [
                ("Asal Prodi", "Program Studi"),
                ("Asal Kampus", "Instansi"),
            ],
        },
        ("KAMPUS, asal?", "Asal Kampus", "Instansi", 1.0, 1),
        ("Asal", "Asal Kampus", "Instansi", 0.5, 2),
    )


def test_rating_validation(check):
    answers = [None, "  ", "4,5", "NaN", "0.9", "5.5", "55", "3.5", "1", "4.0", " 5 "]
    cells = [("Skor MC", answer) for answer in answers] + [("Performa MC", "2")]
    cells += [
        (f"{TALK_HEADER_PREFIX} Ana", "0"),
        (f"{TALK_HEADER_PREFIX} Nino", "4"),
        ("NPM", "4"),
    ]
    check(
        {
            "sheet_rows": make_sheet_rows("a", cells),
            "header_aliases": [("Skor MC", "Performa MC")],
        },
        ("a", "Performa MC", 2, 2, 3, 1, 4),
        ("a", SPEAKER_RATING_COLUMN, 0, 0, 1, 0, 0),
    )


def test_question_response_rates(check):
    rows = make_sheet_rows(
        "a", {"Email": "x", "Kota": "y"}, {"Email": " "}, {"Email": None}, {}
    )
    rows += make_sheet_rows("b", {"Surel": "x", "NPM": ""}, title="Feedback kelas")
    check(
        {"sheet_rows": rows, "header_aliases": [("Surel", "Email")]},
        ("Kelas", "Email", 4, 2, 0.5),
        ("Kelas", "NPM", 1, 0, 0.0),
    )


def test_label_rule_hits(check):
    raw_labels = ["Univ. A", "univ b", "UNIV b", "univ b", "UNIV b", "x"]
    rules = [
        (1, "instansi", "text", "univ ", "universitas "),
        (2, "instansi", "exact", "universitas a", "ua"),
        (3, "instansi", "exact", "x", "x"),
        (4, "instansi", "exact", "x", "y", "other.example"),
        (5, "pekerjaan", "exact", "na", "y"),
    ]
    check(
        {
            "sheet_rows": make_sheet_rows(
                "a", *[{"Instansi": label} for label in raw_labels]
            ),
            "label_rules": rules,
        },
        *[(1, "instansi", 5, 3, "UNIV b"), (2, "instansi", 1, 1, "Univ. A")],
        *[
            (3, "instansi", 0, 0, None),
            (4, "instansi", 0, 0, None),
            (5, "pekerjaan", 0, 0, None),
        ],
    )


def test_outdated_labels(check):
    stored_labels = [
        ("A", "Ugt", "ugt.example"),
        ("B", "Ugt", "ugt.example"),
        ("B", "Ugt", None),
    ]
    rows = [
        make_response(
            event, BASE_TIME, instansi=label, email_domain=domain, program_studi=None
        )
        for event, label, domain in [
            *stored_labels,
            stored_labels[0],
            ("A", "Akademi", None),
        ]
    ]
    rules = [(1, "instansi", "exact", "ugt", "universitas gita", "ugt.example")]
    check(
        {"stored_responses": rows, "label_rules": rules},
        ("instansi", "Ugt", "Universitas Gita", 3, 2),
    )


def test_label_rule_change_impact(check):
    stored_labels = [
        ("A", "Lama", None),
        ("B", "Lama", None),
        ("A", "Ugt", "ugt.example"),
    ]
    stored_labels += [
        ("A", "Ugt", None),
        ("A", "NA", None),
        ("A", "TETAP!", None),
        ("A", None, None),
    ]
    raw_rows = [
        {"Timestamp": RAW_TIMESTAMP, "Instansi": label}
        for label in ("L.", "L.", "lama", "Baru")
    ]
    check(
        {
            "stored_responses": [
                make_response(event, BASE_TIME, instansi=label, email_domain=domain)
                for event, label, domain in stored_labels
            ],
            "sheet_rows": make_sheet_rows("a", *raw_rows, {"Instansi": "lama"}),
            "label_rules": [(1, "instansi", "exact", "l", "lama")],
            "proposed_label_rules": [
                (1, "instansi", "exact", "lama", "baru"),
                (7, "instansi", "exact", "ugt", "NA", "ugt.example"),
            ],
        },
        ("stored", "instansi", "Lama", "Baru", 2, 2, True, True),
        ("stored", "instansi", "Ugt", "NA", 1, 1, False, False),
        ("sheets", "instansi", "Lama", "L", 1, 1, True, True),
        ("sheets", "instansi", "Lama", "Baru", 1, 1, True, False),
    )


def test_mask_collisions(check):
    names = ["Kira", "Kora", "KIRa", "Budi", "BUDi"]
    rows = make_sheet_rows(
        "a", *[{"Timestamp": RAW_TIMESTAMP, "Nama Lengkap": name} for name in names]
    )
    check({"sheet_rows": rows}, ("a", 3, "Kelas", BASE_TIME.date(), 3, 2))


def test_reidentification_risk(check):
    labels = ["Crowd"] * 5 + ["Few"] * 4 + [None]
    rows = [make_response("A", BASE_TIME, instansi=label) for label in labels] + [
        make_response("B", BASE_TIME)
    ] * 5
    check({"stored_responses": rows}, ("A", 10, 1, 5, 0.5), ("B", 5, 0, 0, 0.0))


def test_diff_event_loads(check):
    unchanged_record = '{"Date": "a"}'
    removed_record = '{"Date": "a", "Date": "b"}'
    lines = make_weekly_load_records(
        [unchanged_record, removed_record, '{"Date": 5}'],
        ["{cut"],
        [unchanged_record, unchanged_record, unchanged_record, '{"Date":"a"}'],
    )
    check(
        {"load_records": lines + lines[:1]},
        ("Kelas", MONDAY, None, 3, 3, 0, 0),
        ("Kelas", MONDAY + 2 * WEEK, MONDAY, 4, 3, 2, 1),
    )


def test_load_schema_drift(check):
    lines = make_weekly_load_records(
        ['{"A": 1, "B": 1, "C": null}'], [None], ['{"a": 1.0, "C": "x", "D": null}']
    )
    latest_load_time = MONDAY + 2 * WEEK
    check(
        {"load_records": lines},
        ("Kelas", latest_load_time, "a", MONDAY, "retyped", "bigint", "double"),
        ("Kelas", latest_load_time, "b", MONDAY, "dropped", "bigint", None),
        ("Kelas", latest_load_time, "d", MONDAY, "added", None, "string"),
    )


@pytest.fixture
def unevenly_joined():
    """Return input tables with events covering no cabinet match, two matches, null labels and a clean join."""
    rows = [
        make_response("Lost", BASE_TIME.replace(year=2025)),
        make_response("Twice", BASE_TIME.replace(year=2023)),
    ]
    rows += [
        make_response("Part", BASE_TIME),
        make_response("Part", BASE_TIME, instansi=None, pekerjaan=None),
    ]
    rows += [make_response("Whole", BASE_TIME), make_response("WHOLE", BASE_TIME)]
    return {"stored_responses": rows, "cabinet": CABINET_ROWS}


def test_warehouse_join_audit(check, unevenly_joined):
    check(
        unevenly_joined,
        *[("Lost", 1, 0, 0, 0, "lost"), ("Twice", 1, 0, 2, 2, "multiplied")],
        *[("Part", 2, 1, 1, 1, "partial"), ("Whole", 1, 0, 1, 1, "complete")],
    )


def test_warehouse_key_integrity(check, unevenly_joined):
    check(
        unevenly_joined,
        *[("dim_events", 3, 1, 0, 1, 0), ("dim_instances", 1, 0, 0, 0, 1)],
        *[("dim_degree_programs", 1, 0, 0, 0, 0), ("dim_professions", 1, 0, 0, 0, 1)],
    )


def test_event_scorecard(check):
    answers = [(5, " YA "), (2, "Mungkin"), (0, "tidak"), (6, "ya"), (None, "NA")]
    rows = [
        make_response(
            "A", BASE_TIME, **{OVERALL_RATING_COLUMN: rating, REVISIT_COLUMN: revisit}
        )
        for rating, revisit in answers
    ]
    check(
        {
            "stored_responses": rows * 2
            + make_rated_responses("B", [0], BASE_TIME - WEEK),
            "cabinet": CABINET_ROWS,
        },
        ("A", None, date(2024, 1, 5), 5, None, None, 3.5, None, None, None, None, 0.5),
        ("B", "Alfa", date(2023, 12, 29), 1, *[None] * 8),
        ("B", "Beta", date(2023, 12, 29), 1, *[None] * 8),
    )


def test_cabinet_rollup(check):
    rows = make_rated_responses(
        "A", [3, 4], datetime(2024, 3, 31, 23, 59, 59), instansi="X"
    )
    rows += make_rated_responses(
        "B", [0], datetime(2024, 4, 1), instansi="Na"
    ) + make_rated_responses("C", [5], BASE_TIME - WEEK)
    check(
        {"stored_responses": rows, "cabinet": CABINET_ROWS},
        ("quarter", None, date(2024, 1, 1), 2, 1, 1, 3.5, 0.5),
        ("quarter", None, date(2024, 4, 1), 1, 1, 0, None, None),
        ("cabinet", None, None, 3, 2, 1, 3.5, 0.5),
        *[
            ("quarter", name, date(2023, 10, 1), 1, 1, 0, 5.0, 1.0)
            for name in ("Alfa", "Beta")
        ],
        *[("cabinet", name, None, 1, 1, 0, 5.0, 1.0) for name in ("Alfa", "Beta")],
        ("total", None, None, 5, 3, 1, 4.25, 0.75),
    )


def test_top_events_by_cabinet(check):
    ratings = {
        "Few": [5] * 9 + [0],
        "Many": [4] * 11,
        "Best": [5] * 9 + [4],
        "Last": [1] * 10,
    }
    ratings |= dict.fromkeys("CBA", [4] * 10)
    rows = [
        row
        for event_ratings in ratings.items()
        for row in make_rated_responses(*event_ratings)
    ]
    check(
        {"stored_responses": rows, "cabinet": CABINET_ROWS},
        *[
            (None, 1, "Best", 10, 4.9),
            (None, 2, "Many", 11, 4.0),
            (None, 3, "A", 10, 4.0),
        ],
        *[(None, 4, "B", 10, 4.0), (None, 5, "C", 10, 4.0)],
    )


def test_rating_distribution(check):
    expected_buckets = [
        (1, 1, 0.25),
        (2, 0, 0.0),
        (3, 0, 0.0),
        (4, 0, 0.0),
        (5, 3, 0.75),
    ]
    check(
        {
            "stored_responses": make_rated_responses("A", [5, 5, 1, 0, 6, None])
            + make_rated_responses("A", [5])
            + make_rated_responses("a", [0])
        },
        *[("A", "overall_event", *bucket) for bucket in expected_buckets],
    )


def test_monthly_rating_trend(check):
    rows = make_rated_responses("A", [1, 2, 0]) * 2 + make_rated_responses(
        "A", [5, 4], datetime(2024, 3, 31, 23, 59, 59)
    )
    check(
        {"stored_responses": rows},
        (date(2024, 1, 1), 3, 2, 1.5, None, 1.5),
        (date(2024, 2, 1), 0, 0, None, 1.5, 1.5),
        (date(2024, 3, 1), 1, 1, 5.0, None, 8 / 3),
        (date(2024, 4, 1), 1, 1, 4.0, 5.0, 4.5),
    )


def test_speaker_scorecard(check):
    cells = [
        (f"{TALK_HEADER_PREFIX} Nino", answer)
        for answer in ("5", " 4.00 ", "3.5", "4.", "6", None)
    ]
    cells += [
        (f"{TALK_HEADER_PREFIX}  ", "5"),
        (f"Tamu: {TALK_HEADER_PREFIX} Ana", "5"),
        (f"{TALK_HEADER_PREFIX} nino", "1"),
    ]
    check(
        {
            "sheet_rows": make_sheet_rows("a", cells)
            + make_sheet_rows("b", {f"{TALK_HEADER_PREFIX}  Nino ": "3"})
        },
        ("Nino", 2, 3, 4.0, 2 / 3),
        ("nino", 1, 1, 1.0, 0.0),
    )


def test_audience_cube(check):
    rows = (
        make_rated_responses("A", [4, 1], instansi="")
        + make_rated_responses("B", [0])
        + make_rated_responses("B", [5], pekerjaan=None)
    )
    institution_totals = [
        ("", 2, 1, 2, 2.5),
        ("NA", 1, 1, 0, None),
        (None, 3, 2, 2, 2.5),
    ]
    other_dimensions = [("NA", "NA"), ("NA", None), (None, "NA"), (None, None)]
    check(
        {"stored_responses": rows, "cabinet": CABINET_ROWS},
        *[
            (institution, *labels, *measures)
            for institution, *measures in institution_totals
            for labels in other_dimensions
        ],
    )


def test_top_institutions_per_event(check):
    rows = [
        make_response("A", BASE_TIME, instansi=name)
        for name in [*"zzaZB", None, "", "Na", "NA"]
    ]
    check(
        {"stored_responses": [*rows, make_response("B", BASE_TIME)]},
        *[("A", 1, "z", 2, 0.4), ("A", 2, "B", 1, 0.2), ("A", 3, "Z", 1, 0.2)],
    )


def test_intake_cohort_report(check):
    responses = [
        ("A", 2000, 1),
        ("A", 2024, 0),
        ("A", 2025, 2),
        ("B", 20, 5),
        ("B", None, 6),
    ]
    rows = [
        make_response(
            event,
            BASE_TIME,
            tahun_angkatan_peserta=intake_year,
            program_studi=None,
            **{OVERALL_RATING_COLUMN: rating},
        )
        for event, intake_year, rating in responses
    ]
    check(
        {"stored_responses": rows},
        (2024, 2000, None, 1, 1, 1.0, 0.2),
        (2024, 2024, None, 1, 1, None, 0.2),
        (2024, None, None, 3, 2, 3.5, 0.6),
    )


def test_returning_respondents(check):
    visits = [
        ("a@x", "3/31"),
        (" A@X ", "4/1"),
        ("a@x", "4/2"),
        ("b@x", "1/1"),
        ("c@x", "4/1"),
    ]
    visits += [("b@x", "0/0"), ("a@b@x", "1/1"), (None, "1/1")]
    rows = [
        {"Email": email, "Timestamp": f"{day}/2024 8:00:00"} for email, day in visits
    ]
    q1_start = date(2024, 1, 1)
    q2_start = date(2024, 4, 1)
    check(
        {"sheet_rows": make_sheet_rows("a", *rows)},
        *[
            (q1_start, q1_start, 2, 2, 1.0),
            (q1_start, q2_start, 1, 2, 0.5),
            (q2_start, q2_start, 1, 1, 1.0),
        ],
    )


def test_revisit_follow_through(check):
    def make_visit(email, day, answer):
        timestamp = f"1/{day}/2024 8:00:00"
        return {
            "Email": email,
            "Timestamp": timestamp,
            "Keikutsertaan Lanjutan": answer,
        }

    rows = make_sheet_rows(
        "a",
        make_visit("a@x", 1, " YA"),
        make_visit("a@x", 2, "Tidak"),
        make_visit("b@x", 1, "Ya"),
    )
    rows += make_sheet_rows(
        "b", make_visit("a@x", 3, None), make_visit("b@x", 1, "Tidak"), title="Lain"
    )
    check(
        {"sheet_rows": rows},
        *[(2024, "ya", 2, 1, 0.5), (2024, "tidak", 1, 0, 0.0), (2024, None, 1, 0, 0.0)],
    )


def test_response_delay_curve(check):
    rows = [make_response("A", BASE_TIME)] * 3 + [
        make_response("A", BASE_TIME + WEEK),
        make_response("a", BASE_TIME + WEEK),
    ]
    check(
        {"stored_responses": rows},
        ("A", date(2024, 1, 5), 0, 3, 3, 0.75),
        ("A", date(2024, 1, 12), 7, 1, 4, 1.0),
        ("a", date(2024, 1, 12), 0, 1, 1, 1.0),
    )


def test_rating_reliability(check):
    def make_responses(event, *rating_pairs):
        return [
            make_response(
                event, BASE_TIME, performa_mc=mc, **{OVERALL_RATING_COLUMN: overall}
            )
            for overall, mc in rating_pairs
        ]

    # Each question has variance 2/3 and their sum has variance 2, so Cronbach's alpha is 2 * (1 - 2/3).
    rows = make_responses("A", (1, 1), (2, 3), (3, 2), (5, 0)) + make_responses(
        "B", (4, 4), (4, 4)
    )
    check(
        {"stored_responses": rows + make_responses("C", (4, None))},
        ("A", ["overall_event", "mc"], 3, 2 / 3, 1 / 3),
        ("B", ["overall_event", "mc"], 2, None, 1.0),
    )


def test_comment_keywords(check):
    rare_words = [letter * 4 for letter in "abcdefghij"]
    comments = [
        ("SERU, seru4kan!", 5),
        ("éééé seru", 2),
        (" ".join(rare_words), 0),
        (None, 1),
    ]
    check(
        {
            "stored_responses": [
                make_response(
                    "A",
                    BASE_TIME,
                    **{COMMENT_COLUMN: comment, OVERALL_RATING_COLUMN: rating},
                )
                for comment, rating in comments
            ]
        },
        ("A", 1, "seru", 2, 3.5),
        *[("A", rank, word, 1, None) for rank, word in enumerate(rare_words[:9], 2)],
    )
