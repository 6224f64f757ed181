"""Tests for row-level SQL expressions: literals, timestamps, symbols and tolerances."""

from datetime import UTC, datetime

import pytest

from tests.support import collect_rows
from tickloom.functions.ohlc import within_tolerance
from tickloom.functions.sql import literal
from tickloom.functions.symbols import is_symbol, parse_symbol_list
from tickloom.functions.times import (
    MICROS_PER_MINUTE,
    format_compact_timestamp,
    floor_time,
    format_iso_timestamp,
    parse_timestamp,
)


@pytest.fixture
def evaluate(spark):
    return lambda expression: collect_rows(spark.sql(f"SELECT {expression} AS value"))[
        0
    ]["value"]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash",
        "\\'",
        "${env:HOME}",
        "line\nbreak",
        "é%_",
        0.1,
        -7,
        True,
        None,
    ],
)
def test_literal_round_trips(evaluate, value):
    assert evaluate(f"array({literal(value)})") == [value]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2026-08-22 15:30:00", "2026-08-22T15:30:00Z"),
        ("2026-08-22T17:30:00+02:00", "2026-08-22T15:30:00Z"),
        ("2026-08-22", "2026-08-22T00:00:00Z"),
        ("2026-08-22T15:30:00.1Z", "2026-08-22T15:30:00.100000Z"),
        ("2026-03-08T02:30:00", "2026-03-08T02:30:00Z"),
        ("1969-12-31T23:59:59.999999Z", "1969-12-31T23:59:59.999999Z"),
        ("0001-01-01", "0001-01-01T00:00:00Z"),
        ("2026-08-22T00:00:00.5-23:59", "2026-08-22T23:59:00.500000Z"),
        ("2026-08-22T00:00:00+24:00", None),
        ("2026-02-30", None),
        ("2026-08-22T15:30", None),
        ("2026-08-22T15:30:00 UTC", None),
        (" 2026-08-22", None),
        ("today", None),
    ],
)
def test_timestamps_are_parsed_and_formatted_in_utc(evaluate, text, expected):
    assert (
        evaluate(
            f"transform(array({parse_timestamp(literal(text))}), ts -> {format_iso_timestamp('ts')})[0]"
        )
        == expected
    )


def test_pre_epoch_timestamps_round_down(evaluate):
    timestamp = literal(datetime(1969, 12, 31, 23, 59, 30, 500_000, tzinfo=UTC))
    assert evaluate(format_compact_timestamp(timestamp)) == "19691231235930"
    assert evaluate(floor_time(timestamp, MICROS_PER_MINUTE)) == datetime(
        1969, 12, 31, 23, 59, tzinfo=UTC
    )


@pytest.mark.parametrize(
    ("text", "valid"),
    [("BRK.B", True), ("BTC-USD", True), ("spy", False), ("SPY\n", False), ("", False)],
)
def test_is_symbol_requires_full_match(evaluate, text, valid):
    assert evaluate(is_symbol(literal(text))) is valid


def test_symbol_lists_are_normalized(evaluate):
    assert evaluate(parse_symbol_list(literal(" nvda,,\tSpy\n, ,nvda"))) == [
        "NVDA",
        "SPY",
        "NVDA",
    ]


@pytest.mark.parametrize(
    ("field", "first", "second", "equal"),
    [
        ("close", 100.0, 100.01, True),
        ("close", 600.0, 600.005, True),
        ("close", 100.0, 100.05, False),
        ("close", 600.0, 605.0, False),
        ("close", 3.0, 3.02, False),
        ("volume", 1000.0, 1040.0, True),
        ("volume", 0.0, 0.0, True),
        ("volume", 1000.0, 1400.0, False),
    ],
)
def test_price_tolerance_is_absolute_and_volume_tolerance_relative(
    evaluate, field, first, second, equal
):
    assert evaluate(within_tolerance(field, literal(first), literal(second))) is equal
