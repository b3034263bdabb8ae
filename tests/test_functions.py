"""Tests for column expressions. The malformed and corrupted strings are synthetic test data."""

import itertools
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, struct, transform

from tests.support import create_df, session_settings
from tillhouse.functions import parsing, periods
from tillhouse.functions.csv_text import split_fields, unquote
from tillhouse.runtime import utc_now


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(col("value"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_key(spark, any_ansi_mode):
    expected = {"7": 7, "007": 7, "7.0": 7, "7.": 7, " +7.9 ": 7, "-7.9": -7}
    expected |= {"9007199254740993": 9007199254740993, "9" * 18: int("9" * 18)}
    expected |= dict.fromkeys(
        [None, "", "NA", ".5", "1e2", "7\n", "\t7", "1 2", "9" * 19, "٧"]
    )
    assert evaluate(spark, parsing.parse_key, expected) == expected


def test_parse_amount(spark, any_ansi_mode):
    expected = {"12": 12.0, "-.5": -0.5, "5.": 5.0, "1.2e+01": 12.0, " 0.125 ": 0.125}
    expected |= dict.fromkeys(
        ["", ".", "12,5", "12 €", "nan", "Infinity", "1e999", "1d", "0x1p3"]
    )
    assert evaluate(spark, parsing.parse_amount, expected) == expected


def test_parse_timestamp(spark, any_ansi_mode):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-02": datetime(1, 1, 2),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-05T23:59:59": datetime(2024, 1, 5, 23, 59, 59),
    }
    expected |= dict.fromkeys(
        ["2024", "2023-02-29", "0000-01-01", "2024-1-5", " 2024-01-05"]
    )
    expected |= dict.fromkeys(
        ["2024-01-05 24:00:00", "2024-01-05T10:00", "2024-01-05T10:00:00Z"]
    )
    assert evaluate(spark, parsing.parse_moment, expected) == expected


def test_parse_log_time(spark):
    expected = {
        "2024-01-05T10:00:00": datetime(2024, 1, 5, 10),
        "2024-01-05T10:00:00.5": datetime(2024, 1, 5, 10, 0, 0, 500000),
    }
    expected |= dict.fromkeys(
        ["2024-01-05", "2024-01-05 10:00:00", "2024-01-05T10:00:00.1234567"]
    )
    assert evaluate(spark, parsing.parse_log_time, expected) == expected


def test_null_if_missing_matches_only_exact_tokens(spark):
    expected = dict.fromkeys(parsing.MISSING_TOKENS) | {
        text: text for text in ("Na", " ", "NA ")
    }
    assert evaluate(spark, parsing.null_if_missing, expected) == expected


def test_calendar_fields_match_python_over_eight_years(spark):
    def build_calendar_struct(date_col):
        parts = periods.calendar_parts(date_col).values()
        return struct(
            periods.week_label(date_col), periods.month_label(date_col), *parts
        )

    days = [date(2019, 12, 1) + timedelta(days=offset) for offset in range(8 * 366)]
    for day, actual in evaluate(spark, build_calendar_struct, days, "date").items():
        monday = day - timedelta(days=day.weekday())
        labels = (f"{monday}/{monday + timedelta(days=6)}", f"{day:%Y-%m}")
        week = day.isocalendar().week
        quarter = (day.month + 2) // 3
        assert actual == (
            *labels,
            day.day,
            day.month,
            day.year,
            f"{day:%A}",
            week,
            quarter,
        )


def test_elapsed_seconds_ignore_daylight_saving(spark):
    start = periods.timestamp_ntz_literal(datetime(2024, 3, 10, 1, 30))
    expected = {
        datetime(2024, 3, 10, 2, 30, 0, 1): 3600.000001,
        datetime(2024, 3, 10, 1): -1800.0,
    }
    elapsed = evaluate(
        spark,
        lambda end: periods.elapsed_seconds(start, end),
        expected,
        "timestamp_ntz",
    )
    assert elapsed == expected


def test_as_of_timestamp_defaults_to_current_utc_time(spark):
    (timestamp,) = spark.range(1).select(periods.as_of_timestamp(None)).first()
    assert abs(timestamp - utc_now()) < timedelta(minutes=5)


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="no zone"):
        periods.timestamp_ntz_literal(datetime(2024, 1, 1, tzinfo=UTC))


def reference_split_fields(line):
    """Split a CSV line with a character-level state machine, returning None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_on_short_and_very_long_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a",\\', repeat=length)
    ]
    lines += ['"' + 'a""' * 100_000 + '",b', '"a",' * 50_000, '"' + "é😀," * 100_000]
    fields = evaluate(spark, lambda line: transform(split_fields(line), unquote), lines)
    assert fields == {line: reference_split_fields(line) for line in lines}
