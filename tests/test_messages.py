"""Test message parsing, validation and encoding. Valid payloads follow FIXTURES.md; invalid ones are synthetic."""

import json

import pytest

from tests.support import START, frame, connect_duckdb, collect_rows
from tickloom.messages import formats
from tickloom.messages.decoding import decode, validate
from tickloom.messages.feed import encode_feed_messages, read_frames
from tickloom.plans.candles.queries import publish_candles_json
from tickloom.plans.definitions import load_sql_definition
from tickloom.sources.topics import from_kafka_records

TIME = "2026-08-22T15:30:00Z"
ABSENT = object()

EVENT_FIELDS = {"event_id": "e-1", "symbol": "NVDA", "timestamp": TIME}
ORDER_FIELDS = {
    "order_id": "o-1",
    "symbol": "NVDA",
    "timestamp": TIME,
    "side": "BUY",
    "quantity": 10,
}
OHLCV_FIELDS = {
    "open": 195.57,
    "high": 195.58,
    "low": 195.34,
    "close": 195.37,
    "volume": 162257,
}
POSITION_FIELDS = {
    "quantity": -10,
    "average_entry_price": 195.5,
    "current_price": 197.0,
    "unrealized_pnl": -15.0,
}

# Message type -> (format, valid payload, [(field overrides, expected validation errors)]).
CASES = {
    "tick": (
        formats.TICK_FORMAT,
        {
            **EVENT_FIELDS,
            "ingestion_timestamp": TIME,
            "price": 1227.01,
            "volume": None,
            "source": "feed",
        },
        [
            ({"price": ABSENT}, "price:required"),
            ({"price": -1}, "price:range"),
            ({"price": "1.5"}, "price:type"),
            ({"price": None}, "price:type"),
            ({"bid": True}, "bid:type"),
            ({"exchange": "X"}, "exchange:extra"),
            (
                {"event_id": "", "Symbol": 1, "symbol": 7},
                "Symbol:extra,event_id:length,symbol:type",
            ),
        ],
    ),
    "candle": (
        formats.CANDLE_FORMAT,
        {
            **EVENT_FIELDS,
            **OHLCV_FIELDS,
            "interval": "1m",
            "source": "reconciled",
            "created_at": TIME,
        },
        [
            ({"close": ABSENT}, "close:required"),
            ({"interval": "2m"}, "interval:enum"),
            ({"source": "elsewhere"}, "source:enum"),
            ({"reconciliation_status": None}, "reconciliation_status:type"),
        ],
    ),
    "signal": (
        formats.SIGNAL_FORMAT,
        {
            **EVENT_FIELDS,
            "strategy": "s",
            "signal": "BUY",
            "confidence": 0.8,
            "price": 195.5,
            "features": {"a": [1]},
        },
        [
            ({"strategy": ABSENT}, "strategy:required"),
            ({"signal": "MAYBE"}, "signal:enum"),
            ({"confidence": 1.5}, "confidence:range"),
            ({"confidence": -0.1}, "confidence:range"),
            ({"symbol": "not valid!"}, "symbol:pattern"),
            ({"features": []}, "features:type"),
            ({"action": "buy"}, "action:extra"),
        ],
    ),
    "order": (
        formats.ORDER,
        {**ORDER_FIELDS, "order_type": "MARKET", "status": "PENDING", "strategy": ""},
        [
            ({"quantity": ABSENT}, "quantity:required"),
            ({"status": "LATER"}, "status:enum"),
            ({"quantity": -10}, "quantity:range"),
        ],
    ),
    "trade": (
        formats.TRADE_FORMAT,
        {**ORDER_FIELDS, "trade_id": "t-1", "price": 195.5, "commission": 0.0},
        [({"order_id": ABSENT}, "order_id:required"), ({"side": "HOLD"}, "side:enum")],
    ),
    "position": (
        formats.POSITION_FORMAT,
        {**POSITION_FIELDS, "symbol": "NVDA", "updated_at": TIME},
        [
            ({"average_entry_price": ABSENT}, "average_entry_price:required"),
            ({"current_price": -1}, "current_price:range"),
        ],
    ),
}


def messages(spark, payloads, table="topic_messages"):
    rows = [
        {"message_id": i, "payload": payload, "received_at": START}
        for i, payload in enumerate(payloads)
    ]
    return frame(spark, table, rows)


@pytest.mark.parametrize("kind", CASES)
def test_reports_each_schema_violation(spark, kind):
    message_format, valid_payload, cases = CASES[kind]
    cases = [({}, ""), *cases]
    payloads = [
        json.dumps(
            {k: v for k, v in {**valid_payload, **overrides}.items() if v is not ABSENT}
        )
        for overrides, _ in cases
    ]
    validated = collect_rows(
        validate(messages(spark, payloads), message_format), "message_id"
    )
    assert [row["errors"] for row in validated] == [errors for _, errors in cases]
    assert [row["strictly_valid"] for row in validated] == [
        not errors for _, errors in cases
    ]


def test_unparseable_timestamp_fails_only_strict_validation(spark):
    payload = json.dumps({**CASES["position"][1], "updated_at": "soon"})
    (row,) = collect_rows(validate(messages(spark, [payload]), formats.POSITION_FORMAT))
    assert (row["valid"], row["strictly_valid"]) == (True, False)


def test_well_formed_requires_single_strict_json_object(spark):
    well_formed = [
        "{}",
        ' {"a": 1}\n',
        '{"a": "1e999"}',
        '{"a": 1e308}',
        json.dumps({"a": '\\"' * 50_000, "b": 1e30}),
    ]
    malformed = [
        None,
        "",
        "[]",
        "7",
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"b":1}',
        '{"a":1,"a":1}',
        '{"a":NaN}',
        '{"a":{"b":1e999}}',
    ]
    decoded = collect_rows(
        decode(messages(spark, well_formed + malformed), formats.TICK_FORMAT),
        "message_id",
    )
    assert [row["well_formed"] for row in decoded] == [True] * len(well_formed) + [
        False
    ] * len(malformed)


def test_feed_frames_are_routed_to_ticks_or_errors_or_dropped(spark):
    payloads = [
        '{"id": "", "symbol": "SPY", "price": 1.5, "time": "253402300799999.9994", "note": 1}',
        '{"id": "SPY", "time": 5}',
        '{"id": "spy", "price": 1, "bid": "1"}',
        None,
    ]
    tick, schema_error, null_payload_error = collect_rows(
        encode_feed_messages(read_frames(messages(spark, payloads, "feed_messages"))),
        "message_id",
    )
    assert (tick["topic"], tick["message_key"]) == ("market.ticks", "SPY")
    assert json.loads(tick["payload"]) == {
        "event_id": "SPY99991231235959",
        "symbol": "SPY",
        "timestamp": "9999-12-31T23:59:59.999999Z",
        "ingestion_timestamp": "2026-01-05T15:00:00Z",
        "price": 1.5,
        "source": "yahoo_finance",
    }
    assert schema_error["topic"] == "market.errors"
    assert json.loads(schema_error["payload"]) == {
        "timestamp": "2026-01-05T15:00:00Z",
        "reason": "the tick schema is broken by symbol, bid",
        "original": payloads[2],
    }
    assert json.loads(null_payload_error["payload"])["original"] is None


def test_published_candles_round_trip_through_json(spark, data_dir):
    stored = (
        connect_duckdb(data_dir)
        .sql(load_sql_definition("candle_store_compaction"))
        .to_arrow_table()
        .to_pylist()
    )
    published = {
        row["ingest_seq"]: row
        for row in collect_rows(publish_candles_json(spark, data_dir))
    }
    topic_by_source = {
        "reconciled": "market.candles.reconciled",
        "spark_streaming": "market.candles.calculated",
    }
    assert len(published) == len(stored)
    for row in stored:
        message = published[row.pop("ingest_seq")]
        ts, created_at = (
            row.pop(name).isoformat().replace("+00:00", "Z")
            for name in ("ts", "created_at")
        )
        row.update(
            timestamp=ts,
            created_at=created_at,
            interval=row.pop("bar_interval"),
            store_month=None,
        )
        assert json.loads(message["payload"]) == {
            name: value for name, value in row.items() if value is not None
        }
        assert (message["wire_timestamp"], message["wire_created_at"]) == (
            ts,
            created_at,
        )
        assert (message["topic"], message["message_key"]) == (
            topic_by_source.get(row["source"], "market.candles.raw"),
            row["symbol"],
        )


def test_kafka_records_get_distinct_ids_ordered_by_offset_then_partition(spark):
    records = spark.sql(
        """SELECT binary('SPY') AS key, binary('{}') AS value, 't' AS topic, *, current_timestamp() AS `timestamp`
           FROM VALUES (0, 5L), (1, 5L), (0, 6L) AS records(`partition`, `offset`)"""
    )
    first, other_partition, next_offset = collect_rows(from_kafka_records(records))
    assert (
        first["message_id"] < other_partition["message_id"] < next_offset["message_id"]
    )
    assert (first["message_key"], first["payload"]) == ("SPY", "{}")
