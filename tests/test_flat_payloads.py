"""Tests that flat payloads skip the variant parser with identical results. Payloads are synthetic; many are deliberately malformed."""

import json
import random

import pytest

from tests.support import collect_rows
from tests.test_messages import CASES, messages
from tickloom.messages import flat, formats, parsing
from tickloom.messages.decoding import decode, validate
from tickloom.messages.feed import read_frames

FEED_FRAME = {
    "id": "SPY",
    "symbol": "QQQ",
    "price": 1.5,
    "time": 1793317066528,
    "exchange": "X",
    "bid": None,
}

EDGE_CASE_JSON_VALUES = r"""null true false [] {} {"a":1,"a":1} "" "7" "007" "1.5" "é" "A" "\x" 'A' "price" NaN Infinity
    0 7 -7 -0 -0.0 -0.5 07 +7 7. .7 1.50 1e3 1.0E7 1e-9 1e400 999999999999999 9007199254740993 0.123456789012345678
    123456789012345.123456789012345678 0.1234567890123456789012345678901234567890""".split()

# Parser name -> (parse function, valid message, SQL predicate that selects accepted rows).
PARSERS = {
    "candles": (
        lambda df: validate(df, formats.CANDLE_FORMAT),
        CASES["candle"][1],
        "strictly_valid",
    ),
    "ticks": (
        lambda df: validate(df, formats.TICK_FORMAT, allow_extra=True),
        CASES["tick"][1],
        "strictly_valid",
    ),
    "decoded": (
        lambda df: decode(df, formats.TICK_FORMAT),
        CASES["tick"][1],
        "well_formed AND price > 0",
    ),
    "frames": (read_frames, FEED_FRAME, "outcome = 'tick'"),
}


def generate_payload_variants(message):
    fields = {name: f'"{name}": {json.dumps(value)}' for name, value in message.items()}
    for name in [*fields, "reconciliation_status", "Symbol", "other", ""]:
        other_fields = [field for key, field in fields.items() if key != name]
        yield "{" + ",".join(other_fields) + "}"
        for mutated_field in (f'"{name}":{value}' for value in EDGE_CASE_JSON_VALUES):
            for parts in (
                [*other_fields, mutated_field],
                [mutated_field, *fields.values()],
                [mutated_field, *other_fields, mutated_field],
            ):
                yield "{" + ",\n".join(parts) + "}"
    payload = json.dumps(message)
    rng = random.Random(1)
    for position in range(len(payload) + 1):
        yield payload[:position] + payload[position + 1 :]
        yield payload[:position] + rng.choice('{}[]",:\\ \t\n\f0-e') + payload[
            position:
        ]
    yield from (None, "", "{}", payload + payload, payload[:-1] + ",}")


@pytest.mark.parametrize("reader", PARSERS)
def test_valid_messages_skip_variant_parser_regardless_of_key_order_or_whitespace(
    spark, monkeypatch, reader
):
    parse, message, accepted_predicate = PARSERS[reader]
    payloads = [
        json.dumps(message),
        json.dumps(message, indent=2) + "\n",
        json.dumps(dict(reversed(message.items())), separators=(",", ":")),
    ]
    strict_parser = parsing.parse_payloads
    monkeypatch.setattr(
        parsing,
        "parse_payloads",
        lambda df, only: strict_parser(df, f"assert_true(NOT ({only})) <=> 1"),
    )
    accepted_df = parse(messages(spark, payloads, "feed_messages")).filter(
        accepted_predicate
    )
    assert len(collect_rows(accepted_df)) == len(payloads)


@pytest.mark.parametrize("reader", PARSERS)
def test_fast_path_matches_strict_parser(spark, monkeypatch, reader):
    parse, message, _ = PARSERS[reader]
    messages_df = messages(spark, generate_payload_variants(message), "feed_messages")
    actual = collect_rows(parse(messages_df), "message_id")
    monkeypatch.setattr(flat, "LONGEST_FLAT_BYTES", 0)
    assert list(map(repr, actual)) == list(
        map(repr, collect_rows(parse(messages_df), "message_id"))
    )
