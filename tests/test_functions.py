"""Test text and time column expressions on edge-case values."""

import sys
import unicodedata
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest

from musterbook.functions import text, times
from tests.compare import values


@pytest.fixture
def check(spark):
    """Return a helper asserting a column expression maps each key of ``cases`` to its value."""

    def assert_expression_results(expression, cases):
        df = spark.createDataFrame(pa.table({"value": list(cases)})).repartition(1)
        assert (
            dict(values(df.select("value", expression("value").alias("result"))))
            == cases
        )

    return assert_expression_results


def test_fold_applies_full_unicode_case_folding(check):
    chars = [chr(code_point) for code_point in range(sys.maxunicode + 1)]
    chars = [
        char
        for char in chars
        if unicodedata.category(char) not in ("Cn", "Co", "Cs", "Lo")
    ]
    words = [
        "Straße",
        "STRASSE",
        "ẞ and ß",
        "ΟΔΟΣ οδος",
        "Iıİi",
        "ﬁn",
        "plain ASCII",
        "",
    ]
    check(
        text.fold, {value: value.casefold() for value in chars + words} | {None: None}
    )


def test_title_case_capitalizes_each_letter_sequence(check):
    samples = [
        "o'neil-PARK 2nd (east)",
        "GROSSHALLE velm ",
        "großhalle",
        "éravel",
        "st. orrel",
        "",
    ]
    check(text.title_case, {value: value.title() for value in samples} | {None: None})


def test_normalize_trims_only_ascii_whitespace(check):
    padded = "\N{NO-BREAK SPACE}a"
    check(
        text.normalize,
        {" A@B.example\t\r\n": "a@b.example", " \x0b\f": None, padded: padded},
    )


def test_word_splits_on_any_whitespace(check):
    cases = {
        "2030/05/01  08:00 PM": "08:00",
        " a\tb": "b",
        "alone": None,
        "": None,
        None: None,
    }
    check(lambda column: text.word(column, 1), cases)


def test_char_ngram_length_is_measured_in_code_points(check):
    cases = {"a𠮷\nb": ["a𠮷", "𠮷\n", "\nb"], "aaa": ["aa"], "𠮷": [], "": []}
    check(lambda column: text.distinct_char_ngrams(column, 2), cases)
    check(lambda column: text.distinct_char_ngrams(column, 0), {"ab": [""], "": [""]})


def test_number_parsing_accepts_only_plain_decimals(check):
    invalid = dict.fromkeys(["+1", "1e3", "1.", ".5", "six", "inf", "1 2", "１", None])
    check(text.plain_decimal, {" -2.75\n": -2.75, "3": 3.0, **invalid})
    check(
        text.whole_number,
        {"3.00": 3, " -1 ": -1, "2.5": None, "2147483648": None, **invalid},
    )


def test_parse_clock(check):
    valid = {
        "12:00 AM": 0,
        "12:00 PM": 720,
        "7:15 am": 435,
        "07:5 Pm": 1145,
        "7:5\t\nAM": 425,
    }
    invalid = ["13:00 PM", "0:30 AM", "7:15AM", "7:60 AM", "007:15 AM"]
    invalid += [" 7:15 AM", "7:15 AM\n", None]
    check(times.parse_clock, valid | dict.fromkeys(invalid))


def test_format_clock_zero_pads_every_time_of_day(check):
    midnight = datetime(2030, 1, 1)
    padded = {n: f"{midnight + timedelta(minutes=n):%I:%M %p}" for n in range(1440)}
    check(times.format_clock, padded | {None: None})


def test_parse_and_format_date(check):
    invalid = [
        "2025/02/29",
        "2025/6/14",
        "2025-06-14",
        "2025/06/14\n",
        "0000/01/01",
        "TBD",
        None,
    ]
    valid = {
        "2024/02/29": date(2024, 2, 29),
        "0001/01/01": date.min,
        "9999/12/31": date.max,
    }
    check(times.parse_date, valid | dict.fromkeys(invalid))
    check(times.format_date, {day: formatted for formatted, day in valid.items()})


def test_timestamps_parse_as_gmt_regardless_of_session_timezone(check):
    invalid = [
        "2025/05/02 24:00:00",
        "2025/05/02 18:04:60",
        "2025/05/02  18:04:31",
        "yes",
        None,
    ]
    dst_gap_case = {"2025/03/09 02:30:00": datetime(2025, 3, 9, 2, 30)}
    check(times.parse_moment, dst_gap_case | dict.fromkeys(invalid))


def test_format_timestamp_converts_to_gmt():
    utc_plus_2 = timezone(timedelta(hours=2))
    assert (
        times.format_timestamp(datetime(2027, 1, 1, 1, tzinfo=utc_plus_2))
        == "2026/12/31 23:00:00"
    )
