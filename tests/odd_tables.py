"""Generate small input tables from random combinations of edge-case values, with a fixed seed.

All names, addresses, numbers and malformed text are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from formhouse.schema import RATING_COLUMNS, RATING_HEADERS
from tests.support import make_form_file, make_response, make_sheet_row

MONDAY = datetime(2025, 2, 17, 3)
ONE_MICROSECOND = timedelta(microseconds=1)

EVENTS = [
    "Let's UI/UX - 2nd (Day 1)",
    "LET'S ui/ux - 2ND (day 1)",
    "Lets UI UX 2nd Day 1",
    "pra-TALKSHOW lentora fest day 2",
    "Talkshow Lentora Fest",
    "Café 100% [a=b] {x,y} *?\\:#🎉",
    "_hidden",
    "..",
    "2024",
    "__HIVE_DEFAULT_PARTITION__",
    "tab\tand\nbreak",
    "sangat panjang " * 25 + "sekali",
    "",
]
TITLES = [f"Feedback {event} (Responses)" for event in EVENTS] + [
    "\u00a0Feedback Feedback Kelas (Jawaban)\t",
    "FeedFeedback back feedback (Resp(Jawaban)onses)",
]
TIMESTAMPS = [
    *["2/17/2025 9:05:03", "02/17/2025 09:06:00", "17/2/2025 23:59:59"] * 4,
    *[
        "2025-02-18T00:00:00",
        " 2024-12-31 23:59:59 ",
        "3/10/2024 2:30:00",
        "6/7/2022 0:00:00",
    ]
    * 2,
    *[
        "2/29/2024 1:02:03",
        "2/29/2023 1:02:03",
        "13/13/2024 1:00:00",
        "1/1/2024 24:00:00",
    ],
    *[
        "1/1/2024 1:00:60",
        "1/1/0000 1:00:00",
        "2024-1-01 01:00:00",
        "1/1/2024 1:00:00\n",
    ],
    *["10/10/1582 1:00:00", "1/1/0001 0:00:00", "12/31/9999 23:59:59"],
    *["٢/١/2024 1:00:00", "kemarin", " ", "", None],
]
EMAILS = [
    *["21042@student.unvela.example", "kira.tol21042@student.unvela.example"],
    *[
        "kir@student.unvela.example",
        "k1ra@student.unvela.example",
        "7kir@student.unvela.example",
    ],
    *[
        "kira@mhs.ugt.example",
        " KIRA@mhs.ugt.example ",
        "kora@mhs.ugt.example",
        "a@b@c.example",
    ],
    *["@x.example", "student.unvela", "🎉@x.example", "x@", "", None],
]
NAMES = ["Kira Tol", "kira tol", "Kora Tel", "A", "Ab", "🎉é🎉", " ", "NA", "", None]
STUDENT_IDS = ["1900001", "1911111", " 0012345 ", "12345", "123", "-", "", None]
LABELS = [
    *[
        "Univ. Velandra",
        "UNVELA",
        "ombarawi",
        "Ombarawi!",
        "buku saku",
        "k3v",
        "Édu  kasi",
        "123",
    ],
    *["S1 - Sain Dat", "tk", "a", "b", "-", "NA", "", None],
]
PROFESSIONS = ["Guru", "guru", "Dosen", "Dosen ", "Lainnya", "Na", "NA", "", None]
RATINGS = [
    *[
        "1",
        "2",
        "3",
        "4",
        "5",
        "4.0",
        " 5.00 ",
        "3.5",
        "2.5",
        "-0",
        "0",
        "-1.9",
        "55",
        "007",
    ],
    *[
        "4,5",
        "NaN",
        "1e1",
        "+4",
        "4.",
        ".5",
        "4\n",
        "1234567890",
        "bagus",
        "  ",
        "",
        None,
    ],
]
COMMENTS = [
    *[
        "Materinya JELAS, materinya seru!",
        "suaranya buruk\nsekali",
        'kata "kunci" \\ éééé ÉÉÉÉ',
    ],
    *[
        "hubungi kira@surel.example",
        "0000-1111 2222",
        "12 34  56789",
        "👍",
        "-",
        "NA",
        "",
        None,
    ],
    *['{"nilai":"5"}', "nilai:", "9" * 18, "9" * 19, "0-" * 9_000],
    "panjang " * 3_000 + "penutup",
]
REVISIT_ANSWERS = ["Ya", " ya ", "Mungkin", "TIDAK", "ya\t", "NA", "", None]

ALIASES = {
    "Alamat Surel": "Email",
    "Nilai materi?": "Tingkat Kemenarikan Topik",
    "Nilai Materi?": "Kepuasan terhadap Pemateri",
    "Waktu  Kirim": "Timestamp",
    "Nama Karya": "Nama Lengkap",
    "nomor induk": "NPM",
    "Pemaparan materi oleh Pewara": "Performa MC",
}
LABEL_RULES = [
    (9, "instansi", "exact", "ombarawi", "NA", None),
    (1, "instansi", "text", "univ ", "universitas ", None),
    (
        2,
        "instansi",
        "regex",
        "(.*unvela.*|.*vela[nm](d?).*)",
        "universitas velandra",
        None,
    ),
    (3, "instansi", "exact", "ombarawi", "ugt", "mhs.ugt.example"),
    (4, "instansi", "regex", "uku|aku", "$1\\0", None),
    (5, "instansi", "exact", "a", "b", None),
    (6, "instansi", "exact", "b", "a", None),
    (7, "instansi", "fuzzy", "k3v", "never", None),
    (8, "instansi", "exact", "k3v", "k3v", None),
    (10, "instansi", "text", "k", "", "x.example"),
    (20, "program_studi", "regex", ".*sain(s?) dat(a?)$", "sains data", None),
    (21, "program_studi", "exact", "", "NA", None),
    (22, "program_studi", "exact", "NA", "tanpa jawaban", None),
    (23, "program_studi", "regex", "t[k]", "Teknik KOMPUTER", "student.unvela.example"),
    (30, "pekerjaan", "exact", "guru", "never", None),
]
ERASURE_REQUESTS = [
    (1, datetime(2025, 2, 17, 9, 5, 3), " Kira@MHS.ugt.example", None),
    (2, datetime(2022, 1, 1), "kira@mhs.ugt.example", "123"),
    (3, datetime(2025, 2, 18), "a@b@c.example", "0012345"),
    (4, datetime(2030, 1, 1), "NA", ""),
]
CABINET_ROWS = [
    *[("Alfa", 2022), ("Beta", 2022), ("Gama", 2024), ("Gama", 2024)],
    *[(None, 2023), ("Nol", None)],
]
ANSWERS_BY_QUESTION = {
    **dict.fromkeys(["Email", "Alamat Surel", "email"], EMAILS),
    **dict.fromkeys(["Nama Lengkap", "Nama Karya"], NAMES),
    **dict.fromkeys(["NPM", "nomor induk", "No. HP (WA)", "No HP WA"], STUDENT_IDS),
    **dict.fromkeys(
        ["Instansi", "Program Studi", "Teknologi", "Ｚ", "🎉", "", None], LABELS
    ),
    **dict.fromkeys(
        [*RATING_HEADERS.values(), "Nilai materi?", "Nilai Materi?"], RATINGS
    ),
    **{
        f"Pemaparan materi oleh {speaker}": RATINGS
        for speaker in ("Ana", " Ana ", "Nino", "Pewara", "")
    },
    **dict.fromkeys(["Tamu (Pemaparan materi oleh)", "MATERI, nilai\nlain"], RATINGS),
    **dict.fromkeys(["Waktu  Kirim", "Date", "timestamp"], TIMESTAMPS),
    "Pekerjaan": PROFESSIONS,
    "Kritik dan Saran": COMMENTS,
    "Keikutsertaan Lanjutan": REVISIT_ANSWERS,
}
CSV_FILES = [
    '\ufeff"Timestamp",Email,,Email\r\n1/2/2024 3:04:05,a@x.example,"x""y\r\nz",b@x.example\r\n',
    'Timestamp,NPM\r1/2/2024 3:04:05\r\r\n\n"1/2/2024 3:04:06",a"b\\,surplus\n""\n,\n \n',
    "\n\nInstansi,Timestamp\nunvela,2024-01-02T03:04:05\nunvela,2024-01-02T03:04:06\n🎉,nanti",
    "\ufeff\ufeffTimestamp\n1/2/2024 3:04:05\u2028\n",
    f'Timestamp,Kritik dan Saran\n1/2/2024 3:04:05,"{"""a""b,""" * 9_000}"',
    'Timestamp,Email\n1/2/2024 3:04:05,"cut off',
    'Timestamp,Email\n1/2/2024 3:04:05,"text" after\n',
    *["Timestamp,Email\n", "\ufeff", "\n", "", None],
]
JSON_VALUES = {
    "Timestamp": [
        '"2024-03-10T02:30:00"',
        '"2024-03-10T02:30:00"',
        '"2024-03-10 02:30:00"',
        "5",
    ],
    "Skor": ["4", "-0", "9223372036854775807", "null"],
    "S_kor!": ["4.0", "1e2", "9223372036854775808"],
    "Hadir": ["true", "false", "null"],
    "Lain": [
        '"4"',
        '""',
        '"true"',
        '{"Date":"2020-01-01"}',
        "[1]",
        '"\\u00e9\\"s"',
        "null",
    ],
    "D\\u0061te": ['"2024-03-12"', "null"],
    "date": ['"2024-02-29"'],
    "?": ["1"],
}
JSON_DATES = (
    ['"2024-03-10"'] * 4
    + ['"2024-03-11"'] * 2
    + ['"2023-02-29"', '"2024-3-1"', "20240310"]
)
MALFORMED_RECORDS = [
    *[
        '{"Date":"2024-03-10"',
        '{"Date":"2024-03-10"} x',
        '{"Date":"2024-03-10"},{"end":0}',
    ],
    *['[{"Date":"2024-03-10"}]', "{'Date':'2024-03-10'}", '{"Date":"2024-03-10",}'],
    *[
        '{"Date":"2024-03-10","a":NaN}',
        '{"Date":"2024-03-10","a":01}',
        '"text"',
        "null",
        "",
        None,
    ],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Return the rows for every input table, keyed by table name."""
    random = Random(seed)
    sheets = {
        f"{prefix}{n}": title
        for n, title in enumerate(TITLES)
        for prefix in ("s", "É/ ")
    }
    export_ids = [
        "",
        "..",
        "é+/" * 40,
        "a.csv",
        *[f"_f/{n}%2F[é]" for n in range(len(CSV_FILES))],
    ]
    exports = [
        (sheet_id, random.choice(TITLES), text)
        for sheet_id, text in zip(export_ids, CSV_FILES)
    ]
    listed_files = list(sheets.items())[:-1] + [export[:2] for export in exports[:-2]]
    return {
        "form_files": [
            _generate_form_file(random, *file)
            for file in [*listed_files, ("no rows", TITLES[0])]
        ],
        "sheet_rows": [
            row
            for sheet in sheets.items()
            for row in _generate_sheet_rows(random, *sheet)
        ],
        "sheet_exports": exports,
        "load_records": _generate_load_records(random),
        "stored_responses": _generate_stored_responses(random),
        "cabinet": CABINET_ROWS,
        "header_aliases": list(ALIASES.items()),
        "label_rules": LABEL_RULES,
        "proposed_label_rules": LABEL_RULES[2:],
        "erasure_requests": ERASURE_REQUESTS,
    }


def _generate_form_file(random: Random, sheet_id: str, title: str) -> dict:
    boundaries = [
        MONDAY - timedelta(weeks=weeks) for weeks in (-2, -1, 0, 0, 0, 59, 141)
    ]
    created, modified = (
        random.choice(boundaries) + random.randint(-1, 1) * ONE_MICROSECOND
        for _ in range(2)
    )
    edge_cases = [{"name": f"OutPut {title}"}, {"mime_type": "image/png"}] + [
        {"owners": owners}
        for owners in (None, [], [None], [{"me": None}], [{"me": True}, {"me": False}])
    ]
    overrides = random.choice(edge_cases) if random.random() < 0.2 else {}
    return make_form_file(sheet_id, title, created, modified_time=modified) | overrides


def _generate_sheet_rows(random: Random, sheet_id: str, title: str) -> list[dict]:
    headers = random.choices(list(ANSWERS_BY_QUESTION), k=24)
    near_duplicates = [
        [("Nama Lengkap", name), ("Performa MC", "4")] for name in NAMES[:3]
    ]
    answers = [
        [(h, random.choice(ANSWERS_BY_QUESTION[h])) for h in headers] for _ in range(8)
    ] + near_duplicates
    answers += [
        [("Nama Lengkap", "Kira Tol"), ("Performa MC", n)] for n in ("4.0", "0", "-0")
    ]
    rows = []
    for row_no in range(1, 21):
        timestamp_count = random.choice([1] * 8 + [0, 2])
        timestamp_cells = [
            ("Timestamp", random.choice(TIMESTAMPS)) for _ in range(timestamp_count)
        ]
        cells = timestamp_cells + random.choice(answers) + [None] * random.randint(0, 1)
        rows.append(
            make_sheet_row(
                sheet_id, title, row_no, cells if random.random() < 0.97 else []
            )
        )
    return rows


def _generate_load_records(random: Random) -> list[tuple]:
    lines = []
    for line_id in range(400):
        keys = random.choices(list(JSON_VALUES), k=random.randint(0, 3))
        fields = [f'"{key}": {random.choice(JSON_VALUES[key])}' for key in keys]
        record = (
            " {" + ",".join([f'"Date":{random.choice(JSON_DATES)}', *fields]) + "}\n"
        )
        if random.random() < 0.2:
            record = random.choice([*MALFORMED_RECORDS, json.dumps({})])
        loaded_at = MONDAY + random.choice(
            [ONE_MICROSECOND, *[timedelta(weeks=n) for n in range(4)]]
        )
        lines.append((line_id, random.choice(EVENTS), loaded_at, record))
    return lines + random.sample(lines, 40)


def _generate_stored_responses(random: Random) -> list[dict]:
    start_times = [datetime(year, 12, 31, 22) for year in (2021, 2022, 2023, 2024)]
    start_times += [datetime(2024, 3, 10, 1), datetime(2024, 11, 3)]
    institutions = [
        *[
            "Universitas Velandra",
            "universitas velandra",
            "Universitas Velandre",
            "Na",
            "NA",
            "",
        ],
        *[
            "Universitas Velandr",
            "Univeritas Velandr",
            "Akademi",
            "akademi",
            "Akademi 🎉",
            None,
        ],
    ]
    rows = []
    for event in [*EVENTS[1:], "Hanya Tersimpan"]:
        event_times = random.sample(start_times, random.randint(1, 3))
        for _ in range(random.choice([2, 40, 80])):
            offset = (
                timedelta(minutes=30 * random.randint(0, 9))
                + random.randint(0, 1) * ONE_MICROSECOND
            )
            rating_values = [1, 2, 3, 4, 5] * 8 + [0, -1, 55, None]
            choices = dict.fromkeys(RATING_COLUMNS.values(), rating_values) | {
                "nama_lengkap": ["K**a", "AA", "NA", "é", None],
                "email": ["k**a", "NA", None],
                "npm": ["19***1", "123", "NAA", None],
                "instansi": institutions,
                "program_studi": ["Sains Data", "Na", "NA", "", None],
                "pekerjaan": PROFESSIONS,
                "kritik_dan_saran": COMMENTS,
                "keikutsertaan_lanjutan": REVISIT_ANSWERS,
                "tahun_angkatan_peserta": [2021, 2024, 1999, 20, 0, None],
            }
            answers = {name: random.choice(values) for name, values in choices.items()}
            if random.random() < 0.1:
                answers |= {
                    "date": min(event_times).date(),
                    "tahun_acara": random.choice(start_times).year,
                }
            rows.append(
                make_response(event, random.choice(event_times) + offset, **answers)
            )
    return rows + random.sample(rows, 40)
