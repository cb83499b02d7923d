"""Tests for CSV line validation and rejection reasons. All malformed lines are synthetic."""

import csv
import itertools
import math

import pytest
from pyspark.sql import functions as F

from gapwatch.functions.csv_lines import get_rejected_lines, parse_valid_tracks
from gapwatch.schemas import LONG, STRING, TRACK_SCHEMA, schema
from tests.helpers import assert_same_rows, csv_line, make_dataframe

LINES = schema(number=LONG, line=STRING)

ACCEPTED = [
    csv_line(),
    csv_line() + ",",
    csv_line() + ',"an ""unclosed, ' + "long " * 5000,
    csv_line(id='" 7 "'),
    csv_line(id="+007"),
    csv_line(id=2**63 - 1, preceding_id=-(2**63)),
    csv_line(x='"30.0"', y="\t.5 ", width="5.", height="-3E+1"),
    csv_line(ttc="nAn", dhw="-INF", thw="+Infinity", x="1e999"),
    csv_line(lane_id='"2"') + "\r",
]
REJECTED = [
    ("", "blank", None),
    (" \t ", "blank", None),
    (csv_line().rpartition(",")[0], "too_few_fields", None),
    (csv_line().replace(",", ";"), "too_few_fields", None),
    (csv_line(x='"1', y='2"'), "too_few_fields", None),
    (csv_line(x='"1'), "too_few_fields", None),
    (",".join(TRACK_SCHEMA.names), "bad_value", 0),
    ("\ufeff" + csv_line(), "bad_value", 0),
    (csv_line(id="7.0", y="abc"), "bad_value", 1),
    (csv_line(id=2**63), "bad_value", 1),
    (csv_line(id="٧"), "bad_value", 1),
    (csv_line(x='"1,000"'), "bad_value", 2),
    (csv_line(x="1_000"), "bad_value", 2),
    (csv_line(y=""), "bad_value", 3),
    (csv_line(y=' "1"'), "bad_value", 3),
    (csv_line(x_velocity="1.5d"), "bad_value", 6),
    (csv_line(x_velocity="0x1p3"), "bad_value", 6),
    (csv_line(ttc="-nan"), "bad_value", 14),
    (csv_line(lane_id="2 3"), "bad_value", 24),
    (csv_line(lane_id=""), "bad_value", 24),
]


@pytest.fixture(scope="module")
def lines(spark):
    return make_dataframe(
        spark, enumerate([*ACCEPTED, *(line for line, _, _ in REJECTED)]), LINES
    )


def parse_with_python(line: str) -> tuple | None:
    raw_values = next(csv.reader([line]))
    try:
        return tuple(
            (int if f.dataType == LONG else float)(value)
            for f, value in zip(TRACK_SCHEMA, raw_values)
        )
    except ValueError:
        return None


def test_valid_lines_parse_to_expected_values(lines):
    expected = [
        (line_number, *parse_with_python(line))
        for line_number, line in enumerate(ACCEPTED)
    ]
    assert_same_rows(parse_valid_tracks(lines), expected)


def test_rejected_lines_include_reason(lines):
    assert_same_rows(get_rejected_lines(lines).drop("number"), REJECTED)


def test_validation_is_unaffected_by_column_pruning(lines):
    assert parse_valid_tracks(lines).count() == len(ACCEPTED)
    assert len(parse_valid_tracks(lines).select("frame").collect()) == len(ACCEPTED)
    assert math.isnan(parse_valid_tracks(lines).agg(F.max("ttc")).first()[0])


def test_numeric_parsing_matches_python_for_all_short_tokens(spark):
    tokens = [
        "".join(s) for n in range(5) for s in itertools.product("1.e+- df", repeat=n)
    ]
    raw_lines = [
        csv_line(**{field: token}) for token in tokens for field in ("id", "x")
    ]
    parsed_rows = {
        line_number: parse_with_python(line)
        for line_number, line in enumerate(raw_lines)
    }
    lines_df = make_dataframe(spark, enumerate(raw_lines), LINES)
    assert_same_rows(
        parse_valid_tracks(lines_df),
        [(n, *row) for n, row in parsed_rows.items() if row],
    )
    assert_same_rows(
        get_rejected_lines(lines_df).select("number", "bad_field"),
        [
            (line_number, 1 + line_number % 2)
            for line_number, row in parsed_rows.items()
            if not row
        ],
    )
