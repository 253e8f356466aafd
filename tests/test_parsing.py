"""Tests for tokenization, type conversions and record layouts. The malformed text is synthetic."""

import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkworks.functions import dates, text, values
from sparkworks.plans.sizing import small_table
from sparkworks.sources import layouts
from sparkworks.sources.records import (
    MalformedLineError,
    read_adjacency,
    read_delimited,
    read_matrix,
    read_points,
)
from tests.support import (
    assert_rows,
    make_line_rows,
    create_lines_df,
    split_words,
    write_folder,
)


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = small_table(spark, [(value,) for value in inputs], f"value {data_type}")
    return [result for (result,) in df.select(column_fn("value")).collect()]


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(" \t\r\n\f\x0b\x00 a|é🌾"), min_size=20, max_size=40))
def test_words_and_trim_match_python_reference(spark, texts):
    assert evaluate(spark, text.words, texts) == [split_words(value) for value in texts]
    trimmed = [re.sub(r"\A[\x00- ]+|[\x00- ]+\Z", "", value) for value in texts]
    assert evaluate(spark, text.trim, texts) == trimmed


def test_space_pieces_drops_only_trailing_empty_tokens(spark):
    cases = {
        " a  b ": ["", "a", "", "b"],
        "a\tb": ["a\tb"],
        "": [""],
        "   ": None,
        None: None,
    }
    assert_cases(spark, text.space_pieces, cases)


def test_integer_parsing(spark):
    invalid = dict.fromkeys(
        ["", " 5", "5\n", "1.0", "1e3", "+-1", "+", "٣", "1" * 19, None]
    )
    assert_cases(
        spark, values.to_integer, {"007": 7, "+7": 7, "9" * 18: 10**18 - 1, **invalid}
    )


def test_number_parsing(spark):
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "4,5", "1d", "0x1p3", ".", "1e", " 1"]
    )
    assert_cases(
        spark, values.to_number, {"5.": 5.0, ".5": 0.5, "-1.5E-03": -0.0015, **invalid}
    )


def test_date_parsing(spark):
    invalid = dict.fromkeys(
        ["02/30/2024", "2/29/2023", "1/5/24", "1/1/0000", "1/1/2024 x"]
    )
    valid = {"2/29/2024": date(2024, 2, 29), "01/08/2015": date(2015, 1, 8)}
    assert_cases(spark, values.to_date, {**valid, **invalid})


def test_calendar_expressions(spark):
    week = [date(2024, 1, day) for day in range(1, 8)]
    labels = evaluate(
        spark, lambda day: dates.weekday_label(F.weekday(day)), week, "date"
    )
    assert labels == ["MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN"]
    assert set(evaluate(spark, dates.week_start, week, "date")) == {date(2024, 1, 1)}


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Seoul")
    timestamp = datetime(2024, 3, 1, 23, 59, 59, 999_999, tzinfo=UTC)
    assert evaluate(spark, dates.utc_date, [timestamp], "timestamp") == [
        date(2024, 3, 1)
    ]


@pytest.mark.parametrize(
    ("layout", "statuses"),
    [
        (
            layouts.EMPLOYEE,
            {"1||d| 5 |x": "ok", "6||9|x": "too_short", "T-1|d|5|x": "bad_value"},
        ),
        (layouts.MOVIE, {"1::t::": "too_short", "1::t:::": "ok", "1::t::::x": "ok"}),
        (
            layouts.TRIP,
            {",1/1/2024,1,2": "ok", "r,x,y,z": "bad_date", "r,x,1,,": "too_short"},
        ),
        (layouts.TRIP, {"r,1/1/2024,1,,x": "bad_number", None: "too_short"}),
        (layouts.ADJACENCY, {"3": "ok", " ": "too_short", "1 2 x": "bad_value"}),
    ],
)
def test_status_reports_first_validation_error(spark, layout, statuses):
    parsed_df = layout.parse(create_lines_df(spark, make_line_rows("a", statuses)))
    assert dict(parsed_df.select("line", "status").collect()) == statuses


@pytest.mark.parametrize(
    ("layout", "everyday"),
    [
        (layouts.EMPLOYEE, "1|d|-123456789012345678|x"),
        (layouts.TYPED_PRODUCT, "1|2|c"),
        (layouts.POSITIONAL_CODE, "c|n"),
        (layouts.MOVIE, "1::t::g"),
        (layouts.VIDEO, "v|u|1|c|2|3|4.5"),
        (layouts.TRIP, "r,2/28/1000,1,2"),
        (layouts.MATRIX_CELL, "1 2 3"),
        (layouts.ADJACENCY, "1 2 3"),
        (layouts.POINT, "1.5 2"),
    ],
)
def test_fast_path_rejects_same_lines_as_full_parse(spark, layout, everyday):
    single_edit_variants = {
        everyday[:position] + inserted + everyday[position + num_removed :]
        for position in range(len(everyday) + 1)
        for inserted in ["", *"0139 \t\n|,:/.+-ex"]
        for num_removed in (0, 1)
    }
    lines_df = create_lines_df(
        spark, make_line_rows("a", [None, *single_edit_variants])
    )
    expected = (
        layout.parse(lines_df)
        .where("status <> 'ok'")
        .select("line", "status")
        .collect()
    )
    assert_rows(layout.rejects(lines_df).select("line", "status"), expected)


def test_long_adjacency_list_is_not_truncated(spark, tmp_path):
    path = write_folder(
        tmp_path, {"links": " ".join(map(str, range(200_000))) + "\n7\n"}
    )
    degrees_df = read_adjacency(spark, path).select("src", F.size("targets"))
    assert_rows(degrees_df, [(0, 199_999), (7, 0)])


def test_matrix_and_point_readers_skip_short_lines(spark, tmp_path):
    path = write_folder(tmp_path, {"numbers": "1 2 3 extra\n4\t5\n\n"})
    assert_rows(read_matrix(spark, path), [(1, 2, 3)])
    assert_rows(read_points(spark, path), [([1.0, 2.0],), ([4.0, 5.0],)])
    assert_rows(read_points(spark, path, dimensions=3), [([1.0, 2.0, 3.0],)])


def test_error_policies(spark, tmp_path):
    path = write_folder(tmp_path / "in", {"codes": "K|kitchen\nbroken\n"})
    with pytest.raises(MalformedLineError, match="codes: too_short: 'broken'"):
        read_delimited(spark, path, layouts.CODE)
    assert_rows(read_delimited(spark, path, layouts.CODE, "drop"), [("K", "kitchen")])

    read_delimited(spark, path, layouts.CODE, "quarantine", str(tmp_path / "bad"))
    quarantined_df = spark.read.parquet(str(tmp_path / "bad" / "codes"))
    assert_rows(quarantined_df, [("codes", None, "broken", "too_short")])

    with pytest.raises(ValueError, match="on_error"):
        read_delimited(spark, path, layouts.CODE, "ignore")
