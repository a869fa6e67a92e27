"""Unit tests for individual operators."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import count

from formhouse.audits.privacy import find_personal_data_leaks
from formhouse.functions.people import mask_contacts
from formhouse.operators import discovery, groups, headers, responses, star, wide
from formhouse.reports.comments import extra_answer_summary
from formhouse.rules import Rules
from formhouse.schema import (
    FORM_FILES_SCHEMA,
    ROW_KEY_COLUMNS,
    RATING_HEADERS,
    RAW_LAYER_SCHEMA,
    SHEET_ROWS_SCHEMA,
    STANDARD_HEADERS,
    column_of,
)
from formhouse.sources.tables import open_inputs
from tests.odd_tables import MONDAY, ONE_MICROSECOND
from tests.support import (
    assert_same_rows,
    make_form_file,
    apply_column_function,
    make_dataframe,
    collect_sorted_records,
    make_sheet_row,
)


def test_harmonize_headers_matches_chained_transforms(spark, odd_dir):
    inputs = open_inputs(spark, odd_dir)
    df = inputs["sheet_rows"]
    rules = inputs.header_rules()
    chained_df = (
        df.transform(headers.drop_blank_headers)
        .transform(headers.drop_headers_matching, rules.junk_patterns)
        .transform(headers.rename_headers, rules.aliases)
        .transform(headers.keep_last_cells)
        .transform(
            headers.collapse_rating_columns,
            rules.talk_marker,
            RATING_HEADERS["speaker"],
        )
        .transform(headers.ensure_columns)
    )
    columns = [*ROW_KEY_COLUMNS, *map(column_of, STANDARD_HEADERS)]
    harmonized_df = headers.harmonize_headers(df, rules)
    assert_same_rows(harmonized_df.select(columns), chained_df.select(columns))


def test_cleansing_is_independent_of_partitioning_and_leaves_no_nulls(spark, odd_dir):
    inputs = open_inputs(spark, odd_dir)
    df, rules = inputs["sheet_rows"], inputs.rules()
    cleansed = responses.cleanse_responses(df, rules).toArrow()
    assert_same_rows(responses.cleanse_responses(df.repartition(7), rules), cleansed)
    assert not any(column.null_count for column in cleansed.columns)


def test_load_window_bounds_are_inclusive(spark):
    end = MONDAY + timedelta(days=3)
    timestamps = {
        "before": MONDAY - ONE_MICROSECOND,
        "start": MONDAY,
        "end": end,
        "after": end + ONE_MICROSECOND,
    }
    files_df = make_dataframe(
        spark,
        [make_form_file(name, name, ts) for name, ts in timestamps.items()],
        FORM_FILES_SCHEMA,
    )
    changed_files_df = discovery.filter_changed_in_window(files_df, MONDAY, days=3)
    assert {row["id"] for row in collect_sorted_records(changed_files_df)} == {
        "start",
        "end",
    }
    changed_sheets_df = discovery.find_changed_sheets(
        files_df, discovery.LoadWindows(MONDAY, end, days=3)
    )
    assert {
        (row["window_start"], row["name"])
        for row in collect_sorted_records(changed_sheets_df)
    } == {
        *[(MONDAY, "start"), (MONDAY, "end")],
        *[(end, "end"), (end, "after")],
    }


def test_misaligned_load_windows_are_rejected():
    with pytest.raises(ValueError):
        discovery.LoadWindows(datetime(2025, 1, 6), datetime(2025, 1, 14))


def test_dedupe_keeps_last_row_by_position_even_if_older(spark):
    columns = {"answer": "string", "seen": "bigint", "place": "bigint"}
    df = make_dataframe(spark, [(None, 9, 1), (None, 5, 2), ("", 7, 3)], columns)
    deduped_df = groups.dedupe_keep_last(df, ["seen"], ["place"], copies=count("*"))
    assert deduped_df.orderBy("place").collect() == [(None, 5, 2, 2), ("", 7, 3, 1)]


def test_floats_to_ints_truncates_toward_zero_and_fills_null_and_nan(spark):
    df = make_dataframe(
        spark, [(-1.9,), (4.9,), (None,), (float("nan"),)], {"rating": "double"}
    )
    assert responses.floats_to_ints(df, fill=-7).collect() == [
        (-1,),
        (4,),
        (-7,),
        (-7,),
    ]


def test_average_ratings_returns_exact_mean_at_coarser_grain(spark):
    df = make_dataframe(
        spark, [("a", 2), ("a", 5), ("a", None)], {"event": "string", "rate": "bigint"}
    )
    assert star.average_ratings(df, ["event"], ["rate"]).collect() == [("a", 3.5)]


def test_union_sheets_matches_columns_by_name_and_coerces_types(spark):
    first_df = make_dataframe(
        spark, [(1, 4, "x")], {"No. HP": "bigint", "score": "bigint", "a": "string"}
    )
    second_df = make_dataframe(
        spark, [(3.5, "-")], {"score": "double", "No. HP": "string"}
    )
    assert wide.union_sheets([first_df, second_df]).collect() == [
        ("1", 4.0, "x"),
        ("-", 3.5, None),
    ]


def test_drop_empty_removes_all_null_columns_and_rows(spark):
    df = make_dataframe(
        spark, [("", None), (None, None)], {"No. HP": "string", "unused": "bigint"}
    )
    assert collect_sorted_records(wide.drop_empty(df)) == [{"No. HP": ""}]


def test_unpivot_handles_duplicate_blank_and_dotted_column_names(spark):
    answers_df = spark.sql("SELECT 's', 'T', 1L, 4, 'x', 5")
    renamed_df = answers_df.toDF("sheet_id", "title", "row_no", "No. HP", "", "No. HP")
    assert wide.unpivot_to_sheet_rows(renamed_df).first().cells == [
        ("No. HP", "4"),
        ("", "x"),
        ("No. HP", "5"),
    ]


def test_pivot_fields_avoids_column_name_collisions(spark):
    fields = [{"name": name, "value": name.upper()} for name in ("date", "date_", "")]
    df = make_dataframe(
        spark,
        [("kept", fields)],
        {"date": "string", "fields": RAW_LAYER_SCHEMA["fields"]},
    )
    expected = {"date": "kept", "": "", "date__": "DATE", "date_": "DATE_"}
    assert collect_sorted_records(wide.pivot_fields(df)) == [expected]


def test_masked_comments_contain_no_contact_details(spark, data_dir):
    masked_df = responses.mask_comment_contacts(
        open_inputs(spark, data_dir)["stored_responses"]
    )
    assert (
        find_personal_data_leaks(masked_df)
        .filter("email_comments + phone_comments > 0")
        .isEmpty()
    )


def test_mask_contacts_masks_only_emails_and_phone_numbers(spark):
    # All email addresses and phone numbers are synthetic.
    expected = {
        "bagus,hubungi:a@b.example,terima": "bagus,hubungi:[email],terima",
        "(dé.wi+1@surel.example). Oke": "([email]). Oke",
        "WA (0800) 0000 1111, atau 0800.0000.1111.": "WA [phone], atau [phone].",
        "+62 (800) 0000-1111 ya (080000001111)": "[phone] ya ([phone])",
        "sejak 12-10-2024 080000001111": "sejak 12-10-2024 [phone]",
    }
    unchanged = [
        "12-10-2024 19.00",
        "01.10.2024 09.00",
        "2024-10-12 19.00-21.00",
        "Rp100.000.000",
    ]
    expected |= {
        text: text for text in [*unchanged, "jam 7 @ aula", "12345678", "", None]
    }
    assert apply_column_function(spark, mask_contacts, expected) == list(
        expected.values()
    )


def test_answer_summary_suppresses_answers_repeated_by_single_respondent(spark):
    # All addresses and answers are synthetic.
    answers = [{"Email": "one@x.example", "Kota": "Jalan Contoh 1"}] * 9
    answers += [{"Email": f"{n}@x.example", "Kota": "Ombarawi"} for n in range(5)]
    df = make_dataframe(
        spark,
        [make_sheet_row("s", "T", *row) for row in enumerate(answers)],
        SHEET_ROWS_SCHEMA,
    )
    summary_df = extra_answer_summary(headers.harmonize_headers(df, Rules()))
    assert [row.answer for row in summary_df.collect()] == ["ombarawi"]
