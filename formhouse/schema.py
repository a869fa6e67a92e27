"""Standard form headers and the schemas of all input and output tables.

A schema is an ordered mapping from column name to Spark SQL type. That keeps schemas easy to
extend with ``|`` and lets ``df.select(*schema)`` put columns in their stored order.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

NA = "NA"
LOWEST_RATING, HIGHEST_RATING = 1, 5

# The 17 standard headers that every form is mapped onto. Ratings are keyed by their aspect.
TIME_HEADER = "Timestamp"
TEXT_HEADERS = (
    "Nama Lengkap",
    "Email",
    "NPM",
    "Instansi",
    "Program Studi",
    "Pekerjaan",
    "Nama Karya",
    "Kritik dan Saran",
    "Keikutsertaan Lanjutan",
)
RATING_HEADERS = {
    "speaker": "Kepuasan terhadap Pemateri",
    "management": "Kepuasan terhadap Manajemen",
    "overall_event": "Kepuasan terhadap Keseluruhan Acara",
    "topic": "Tingkat Kemenarikan Topik",
    "duration": "Kepuasan terhadap Durasi",
    "mc": "Performa MC",
    "moderator": "Performa Moderator",
}
STANDARD_HEADERS = (TIME_HEADER, *TEXT_HEADERS, *RATING_HEADERS.values())
DATE_HEADER = "Date"


def column_of(header: str) -> str:
    """Convert a standard header to its snake_case column name."""
    return header.lower().replace(" ", "_")


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


TEXT_COLUMNS = tuple(column_of(header) for header in TEXT_HEADERS)
RATING_COLUMNS = {
    aspect: column_of(header) for aspect, header in RATING_HEADERS.items()
}
OVERALL_RATING_COLUMN = RATING_COLUMNS["overall_event"]
COMMENT_COLUMN = "kritik_dan_saran"
REVISIT_COLUMN = "keikutsertaan_lanjutan"

# The answers to "would you come again?", lower-cased: yes, maybe and no.
REVISIT_ANSWERS = ("ya", "mungkin", "tidak")
REVISIT_YES = "ya"

# k-anonymity threshold: a value shared by fewer people could identify an individual.
MIN_ANONYMITY_GROUP_SIZE = 5

# The order in which the warehouse and its reports list the ratings.
ASPECTS = (
    "speaker",
    "management",
    "overall_event",
    "duration",
    "topic",
    "mc",
    "moderator",
)

# Identifies and orders responses across all sheets. "Last" always refers to this ordering.
ROW_KEY_COLUMNS = ("sheet_id", "row_no")

CELLS_TYPE = "array<struct<header:string,value:string>>"

FORM_FILES_SCHEMA = {
    "id": "string",
    "name": "string",
    "mime_type": "string",
    "owners": "array<struct<me:boolean>>",
    "created_time": "timestamp_ntz",
    "modified_time": "timestamp_ntz",
}
SHEET_ROWS_SCHEMA = {
    "sheet_id": "string",
    "title": "string",
    "row_no": "bigint",
    "cells": CELLS_TYPE,
}
SHEET_EXPORTS_SCHEMA = {"sheet_id": "string", "title": "string", "content": "string"}
LOAD_RECORDS_SCHEMA = {
    "line_id": "bigint",
    "event": "string",
    "load_timestamp": "timestamp_ntz",
    "record": "string",
}
CABINET_SCHEMA = {"name": "string", "end_year": "bigint"}
HEADER_ALIASES_SCHEMA = {"alias": "string", "standard_header": "string"}
LABEL_RULES_SCHEMA = {
    "rule_no": "bigint",
    "field": "string",
    "kind": "string",
    "pattern": "string",
    "replacement": "string",
    "email_domain": "string",
}
ERASURE_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "email": "string",
    "npm": "string",
}

_ANSWER_FIELDS = dict.fromkeys(TEXT_COLUMNS, "string") | dict.fromkeys(
    RATING_COLUMNS.values(), "bigint"
)
_DERIVED_FIELDS = {
    "tahun_acara": "bigint",
    "email_domain": "string",
    "tahun_angkatan_peserta": "bigint",
}

STORED_RESPONSES_SCHEMA = {
    "timestamp": "timestamp_ntz",
    **_ANSWER_FIELDS,
    "load_timestamp": "timestamp_ntz",
    "date": "date",
    "event": "string",
    **_DERIVED_FIELDS,
}
CLEANSED_RESPONSES_SCHEMA = {
    "sheet_id": "string",
    "row_no": "bigint",
    "event": "string",
    "event_slug": "string",
    "timestamp": "timestamp_ntz",
    "date": "date",
    **_ANSWER_FIELDS,
    **_DERIVED_FIELDS,
    "extras": CELLS_TYPE,
}
CLEANSED_LAYER_SCHEMA = CLEANSED_RESPONSES_SCHEMA | {"load_timestamp": "timestamp_ntz"}
RAW_LAYER_SCHEMA = {
    "sheet_id": "string",
    "row_no": "bigint",
    "event_slug": "string",
    "timestamp": "timestamp_ntz",
    "date": "date",
    "load_timestamp": "timestamp_ntz",
    "fields": "array<struct<name:string,value:string>>",
}
# The original event name and headers are stored so that raw rows can be cleansed again.
RAW_SOURCES_SCHEMA = {"event_name": "string", "headers": "array<string>"}
REJECTED_ROWS_SCHEMA = SHEET_ROWS_SCHEMA | {"reject_reason": "string"}
