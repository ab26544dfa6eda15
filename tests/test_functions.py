"""Test column expressions on edge cases and against Python references on generated values."""

import csv
import io
import math
import re
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyard.functions import dates, numbers, text
from tallyard.functions.csv_records import split_record
from tallyard.runtime import small_table

EDGE_CASE_CHARS = st.sampled_from('aZ9_ -",éİ\u212a\xa0\u200b\x1c\x85\t\r\n🚚')
TEXTS = st.lists(
    st.text(EDGE_CASE_CHARS) | st.text(st.characters(codec="utf-8")), min_size=50
)


def evaluate(spark, column_fn, values, data_type="string"):
    indexed_df = small_table(spark, enumerate(values), f"place int, value {data_type}")
    results = (
        indexed_df.repartition(1).select("place", column_fn(F.col("value"))).collect()
    )
    return [result for _, result in sorted(results)]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_normalize_text(spark):
    cases = {
        "Order 5512 is blocked": "order is blocked",
        "Rate-Gap_77 on GR12": "rate gap on",
        "12a a12 a1b": "",
        "Báscula": "b scula",
        "": "",
        None: None,
        "word " * 8000: " ".join(["word"] * 8000),
    }
    assert_cases(spark, text.normalize_text, cases)


@given(TEXTS)
def test_normalize_text_matches_python_and_is_idempotent(spark, values):
    expected = [
        " ".join(
            token for token in re.findall("[a-z0-9]+", value.lower()) if token.isalpha()
        )
        for value in values
    ]
    assert evaluate(spark, text.normalize_text, values + expected) == expected * 2


def test_canonical_whitespace_matches_only_whitespace_and_zero_width_characters(spark):
    characters = [chr(code) for code in [*range(0x3100), 0xFEFF]]
    results = evaluate(
        spark, text.canonical_whitespace, [f"{c}A{c}{c}b " for c in characters]
    )
    whitespace_chars = {c for c, result in zip(characters, results) if result == "a b"}
    assert whitespace_chars == {c for c in characters if c.isspace()} | set(
        "\u200b\u200c\u200d\ufeff"
    )


@pytest.mark.parametrize(
    ("message", "in_raw_text", "in_wording"),
    [
        ("Order IS Currently Being Processed by X", True, True),
        ("is\xa0currently\u200bbeing\u2003processed", True, True),
        ("is currently being pro\u200bcessed", False, False),
        ("is currently 42 being-processed", False, True),
        ("is currently being processed1", True, False),
        (None, False, False),
    ],
)
def test_lock_phrase_detection(spark, message, in_raw_text, in_wording):
    assert evaluate(spark, text.contains_phrase, [message]) == [in_raw_text]
    assert evaluate(spark, text.is_lock_message, [message]) == [in_wording]


def test_whole_number(spark):
    valid = [
        "101",
        "0101",
        " 101 ",
        "101.0",
        "101.",
        "+101",
        "1.01E+02",
        "1010e-1",
        ".101e3",
    ]
    valid += ["0" * 30 + "101", "101." + "0" * 30]
    invalid = [
        "101D",
        "101.5",
        "1,010",
        "NaN",
        "Infinity",
        "0x65",
        "",
        " ",
        ".",
        "1e",
        "\t101",
    ]
    invalid += [
        "101\n",
        "١٠١",
        "1e15",
        "1e-400",
        "1e99999999999",
        "101.0000000000000000001",
        None,
    ]
    cases = {
        **dict.fromkeys(valid, 101),
        **dict.fromkeys(invalid),
        **{"-7": -7, "-0.0": 0, "0e999": 0, "999999999999999.0": 10**15 - 1},
    }
    assert_cases(spark, numbers.whole_number, cases)


def test_decimal_number(spark):
    cases = {
        " -1.5 ": -1.5,
        "2e-2": 0.02,
        "12,5": None,
        "9D": None,
        "1f": None,
        "1e15": None,
    }
    assert_cases(spark, numbers.decimal_number, cases)


def test_percentages_round_half_to_even_after_scaling(spark):
    cases = {
        (1, 2): "50.0%",
        (1, 3): "33.33%",
        (1, 32): "3.12%",
        (3, 32): "9.38%",
        (1, 4000): "0.02%",
        (-1, 10**6): "0.0%",
        (1, 0): None,
    }

    def format_percent(pair):
        return numbers.percent_text(numbers.percent(pair[0], pair[1]))

    assert_cases(spark, format_percent, cases, "array<bigint>")


def test_percent_text_uses_minimal_decimal_places(spark):
    cases = {hundredths / 100: f"{hundredths / 100}%" for hundredths in range(10_001)}
    assert_cases(spark, numbers.percent_text, cases, "double")


def test_serial_to_timestamp(spark):
    cases = {
        45870.5: datetime(2025, 8, 1, 12),
        45870.999999: datetime(2025, 8, 2),
        45725 + 2.5 / 24: datetime(2025, 3, 9, 2, 30),
        0.0: datetime(1899, 12, 30),
        **dict.fromkeys([-0.1, 132000.1, 2958465.0, math.nan, math.inf, None]),
    }
    assert_cases(spark, dates.serial_to_timestamp, cases, "double")


def test_serial_to_timestamp_with_custom_origin(spark):
    def convert_1904_serial(serial):
        return dates.serial_to_timestamp(serial, origin="1904-01-01")

    assert_cases(spark, convert_1904_serial, {1.25: datetime(1904, 1, 2, 6)}, "double")


def test_text_to_serial(spark):
    invalid = [
        "02/30/2025",
        "2025-8-1",
        "8/1/25",
        "2025-08-01T00:00:00",
        "9999-12-31",
        "",
    ]
    invalid += [
        "2025-08-01 24:00:00",
        "2025-08-01 10:00:60",
        "today",
        "1899-12-29",
        None,
    ]
    cases = {
        **dict.fromkeys(["45870", " 2025-08-01 ", "8/1/2025", "08/01/2025"], 45870.0),
        **{"2025-03-09 03:00:00": 45725.125, "2958465": 2958465.0},
        **dict.fromkeys(invalid),
    }
    assert_cases(spark, dates.text_to_serial, cases)


def test_duration_days(spark):
    cases = {
        (1.75, 3.25): 1,
        (5.0, 4.0): 0,
        (5.0, None): 0,
        (5.0, 2958465.0): 0,
        (None, 9.0): 0,
    }
    assert_cases(
        spark, lambda pair: dates.days_spent(pair[0], pair[1]), cases, "array<double>"
    )


def test_split_record(spark):
    long_field = 'a""' * 30_000
    cases = {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        '"",",","""",x': ["", ",", '"', "x"],
        '"two\nlines", kept ': ["two\nlines", " kept "],
        f'"{long_field}"': ['a"' * 30_000],
        **dict.fromkeys(
            ['"open', 'in"side', '"closed"after', ' "late"', '"a" ,b', '"a"\n']
        ),
    }
    assert_cases(spark, split_record, cases)


@given(TEXTS)
def test_split_record_round_trips_csv_writer_output(spark, fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    assert evaluate(spark, split_record, [buffer.getvalue().removesuffix("\r\n")]) == [
        fields
    ]
