"""Tests for the date/time, money and text helper functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from haulbook.functions import clock
from haulbook.functions.columns import integer_average
from haulbook.functions.money import to_money, percentage, to_cents
from haulbook.functions.text import format_template, is_blank, concat_non_null

NEW_YORK_DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 123456)


@pytest.fixture
def evaluate(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def test_hours_and_minutes_count_boundaries_not_elapsed_time(evaluate):
    start = clock.timestamp_literal(datetime(2024, 12, 31, 23, 59, 59))
    end = clock.timestamp_literal(datetime(2025, 1, 1, 0, 0, 1))
    assert evaluate(clock.hours_between(start, end)) == 1
    assert evaluate(clock.minutes_between(start, end)) == 1
    assert evaluate(clock.minutes_between(end, start)) == -1
    assert evaluate(clock.micros_between(start, end)) == 2_000_000


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(evaluate):
    timestamp = clock.timestamp_literal(NEW_YORK_DST_GAP_TIME)
    assert evaluate(clock.format_iso_timestamp(timestamp)) == "2025-03-09T02:30:00Z"
    assert (
        evaluate(
            clock.hours_between(clock.timestamp_literal(date(2025, 3, 9)), timestamp)
        )
        == 2
    )
    assert (
        evaluate(clock.add_interval(clock.add_interval(timestamp, days=-1), hours=24))
        == NEW_YORK_DST_GAP_TIME
    )


@pytest.mark.parametrize(
    "day, week",
    [
        (date(2022, 1, 1), 1),
        (date(2022, 1, 2), 2),
        (date(2023, 1, 7), 1),
        (date(2023, 1, 8), 2),
        (date(2000, 12, 31), 54),
    ],
)
def test_weeks_start_on_sunday(evaluate, day, week):
    assert evaluate(clock.sunday_week(lit(day))) == week


def test_add_months_clamps_to_month_end():
    assert clock.add_months(datetime(2024, 3, 31, 8), -1) == datetime(2024, 2, 29, 8)
    assert clock.add_months(date(2025, 11, 30), 3) == date(2026, 2, 28)


@pytest.mark.parametrize(
    "amount, cents", [("0.125", "0.13"), ("-0.125", "-0.13"), ("0.1249", "0.12")]
)
def test_to_cents_rounds_half_away_from_zero(evaluate, amount, cents):
    assert evaluate(to_cents(to_money(Decimal(amount)))) == Decimal(cents)


@pytest.mark.parametrize(
    "part, whole, percent",
    [(1, 16, Decimal("6.3")), (2, 3, Decimal("66.7")), (0, 0, None)],
)
def test_percentage_rounds_to_one_decimal_place(evaluate, part, whole, percent):
    assert evaluate(percentage(lit(part), lit(whole))) == percent


def test_integer_average_truncates_toward_zero(spark):
    average = integer_average(col("id"))
    assert [
        spark.range(*bounds).agg(average).first()[0]
        for bounds in [(1, 3), (-2, 0), (0, 0)]
    ] == [1, -1, None]


def test_text_functions_handle_nulls_and_blanks(evaluate):
    null = lit(None).cast("string")
    assert evaluate(format_template("#{id}: {word}!", word=lit("hi"))) == "#0: hi!"
    assert evaluate(format_template("#{id}: {word}!", word=null)) is None
    assert evaluate(concat_non_null("|", null, lit(""), lit("a"))) == "|a"
    assert evaluate(concat_non_null("|", null, null)) is None
    assert [evaluate(is_blank(lit(text))) for text in (None, "", "  ", "\t")] == [
        True,
        True,
        True,
        False,
    ]
