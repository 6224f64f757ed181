"""Query tests on small inputs with hand-computed expected results. All rows and payloads are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.support import (
    at,
    candle,
    frame,
    collect_rows,
    signal,
    tick,
    trade,
    write_table,
)
from tickloom.jobs.chains import publish_dead_letters
from tickloom.market import CALCULATED, ERROR_TOPIC, OFFICIAL, SOURCES
from tickloom.plans.catalog import discover_queries
from tickloom.trading.backtest import TradingRules

SECONDS_PER_DAY = 86_400


@pytest.fixture
def result(spark, tmp_path_factory):
    """Return a helper that runs a query on the given tables and collects the selected columns as sorted tuples."""

    def run_query(query_name, columns, query_kwargs=None, **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            write_table(data_dir, name, rows)
        result_df = discover_queries()[query_name](
            spark, str(data_dir), **(query_kwargs or {})
        )
        return [
            tuple(row.values())
            for row in collect_rows(
                result_df.select(*columns.split()), *columns.split()
            )
        ]

    return run_query


def august_datetime(day):
    return datetime(2026, 8, day, tzinfo=UTC)


def test_backfill_plan_splits_minute_range_into_seven_day_chunks(result):
    request = {
        "request_id": 1,
        "symbols_param": " spy,SPY",
        "start_date": "2026-08-01",
        "end_date": "2026-08-20",
    }
    bar_times = (
        "2026-08-01",
        "2026-08-01T02:00:00+02:00",
        "2026-08-07 23:59:00",
        "2026-08-15",
        "2026-08-20",
    )
    bars = [
        {"symbol": "SPY", "bar_interval": "1m", "bar_time": bar_time}
        for bar_time in bar_times
    ]
    plan = result(
        "backfill_plan",
        "chunk_start chunk_end bar_count",
        backfill_requests=[request],
        fetched_bars=bars,
    )
    assert plan == [
        (august_datetime(1), august_datetime(8), 2),
        (august_datetime(8), august_datetime(15), 0),
        (august_datetime(15), august_datetime(20), 1),
    ]


def test_feature_vector_uses_latest_computation_without_forward_fill(result):
    features = [(0, "vwap", 5.0, 60), (60, "ema_9", 7.0, 120), (60, "ema_9", 6.0, 180)]
    rows = [
        {
            "symbol": "A",
            "ts": at(bar_offset),
            "feature_name": name,
            "feature_value": value,
            "computed_at": at(computed_offset),
        }
        for bar_offset, name, value, computed_offset in features
    ]
    assert result("latest_feature_vector", "ts ema_9 vwap", market_features=rows) == [
        (at(60), 6, None)
    ]


def test_missing_candles_reports_only_intraday_gaps(result):
    candles = [candle(minute) for minute in (0, 1, 4, 70, 1440)]
    gaps = result(
        "missing_candles", "gap_start gap_end missing_count", market_candles=candles
    )
    assert gaps == [(at(120), at(240), 2), (at(300), at(4200), 65)]


def test_ohlc_violations_ignore_superseded_versions(result):
    candles = [
        candle(0, low=100.2, volume=-1.0),
        candle(1, high=1.0),
        candle(1, ingest_seq=9),
    ]
    actual = result(
        "ohlc_violations", "ts violations violation_count", market_candles=candles
    )
    assert actual == [(at(0), "low_above_open,negative_volume", 2)]


def test_market_snapshot_carries_forward_last_complete_quote(result):
    ticks = [
        tick(-SECONDS_PER_DAY, 8.0, bid=7.0, ask=9.0),
        tick(0, 9.0, volume=2.0),
        tick(1, 12.0),
        tick(2, 10.0, bid=1.0),
    ]
    columns = "last_price bid ask day_open day_high day_low day_volume previous_close day_return"
    assert result("market_snapshot", columns, market_ticks=ticks) == [
        (10, 7, 9, 9, 12, 9, 2, 8, 0.25)
    ]


def test_late_ticks_compare_only_against_earlier_arrivals_of_same_symbol(result):
    arrivals = [(100, 100), (1, 100), (90, 101), (89.5, 102)]
    ticks = [
        tick(event_time, ingestion_timestamp=at(arrival_time))
        for event_time, arrival_time in arrivals
    ]
    ticks.append(tick(0, symbol="OTHER", ingestion_timestamp=at(200)))
    assert result(
        "late_ticks", "ts newest_seen behind_seconds", market_ticks=ticks
    ) == [(at(89.5), at(100), 10.5)]


def test_longer_lateness_limit_drops_fewer_ticks(result):
    ticks = [tick(80, ingestion_timestamp=at(80)), tick(30, ingestion_timestamp=at(81))]
    actual = result(
        "lateness_limit_tradeoff",
        "lateness_seconds dropped_ticks dropped_share",
        market_ticks=ticks,
    )
    assert actual[:4] == [(0, 1, 0.5), (5, 1, 0.5), (10, 1, 0.5), (30, 0, 0)]


def test_feed_outage_counts_only_fully_contained_traded_minutes(result):
    candles = [
        candle(minute, source=OFFICIAL, volume=float(minute != 4))
        for minute in range(9)
    ]
    ticks = [tick(seconds) for seconds in (0, 120, 420, SECONDS_PER_DAY)]
    columns = "silent_from silent_seconds traded_minutes"
    assert result(
        "tick_feed_outages", columns, market_ticks=ticks, market_candles=candles
    ) == [(at(120), 300, 3)]


def test_order_fill_audit_reports_first_matching_finding_per_order(result):
    order_fields = {
        "symbol": "TEST",
        "ts": at(0),
        "side": "BUY",
        "quantity": 4.0,
        "status": "FILLED",
    }
    orders = [
        {"ingest_seq": 1, "order_id": order_id, **order_fields} for order_id in "abcd"
    ]
    fills = [
        ("a", "BUY", 1, 10),
        ("a", "BUY", 3, 14),
        ("b", "SELL", 9, 1),
        ("c", "BUY", 5, 1),
        ("e", "BUY", 1, 1),
    ]
    trades = [
        trade(i, *fill, order_id=order_id) for i, (order_id, *fill) in enumerate(fills)
    ]
    actual = result(
        "order_fill_audit",
        "order_id average_price finding",
        market_orders=orders,
        market_trades=trades * 2,
    )
    assert actual == [
        ("a", 13, "ok"),
        ("b", 1, "mismatch"),
        ("c", 1, "overfilled"),
        ("d", None, "underfilled"),
        ("e", 1, "unknown_order"),
    ]


def test_slippage_is_measured_against_recent_tick(result):
    trades = [
        trade(0, "BUY", 2, 101),
        trade(120, "SELL", 3, 102),
        trade(121, "BUY", 1, 100),
    ]
    ticks = [tick(-1, 50.0), tick(0, 100.0), tick(60, 0.0)]
    actual = result(
        "trade_slippage",
        "trade_id slippage_bps slippage_cost",
        market_trades=trades,
        market_ticks=ticks,
    )
    assert [row[1:] for row in actual] == [(100, 2), (-200, -6), (None, None)]


def test_reconciliation_backlog_includes_new_and_revised_bars(result):
    official_candles = [candle(minute, source=OFFICIAL) for minute in range(3)]
    official_candles.append(candle(1, source=OFFICIAL, created_at=at(999)))
    columns = "never_reconciled outdated first_ts last_ts"
    backlog = result(
        "reconciliation_backlog",
        columns,
        market_candles=[*official_candles, candle(0), candle(1)],
    )
    assert backlog == [(1, 1, at(60), at(120))]


def test_dead_letters_include_original_payload_timestamp_and_reason(spark, store):
    payloads = [
        '{"id": "A", "price": 1}',
        '{"id": "A"}',
        '{"id": "A", "price": -1}',
        '{"id": "A\\n',
    ]
    messages = [
        {"message_id": i, "received_at": at(0), "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    publish_dead_letters(store, frame(spark, "feed_messages", messages))
    dead_letters = [
        json.loads(row["payload"])
        for row in collect_rows(store.topics.read(ERROR_TOPIC), "message_id")
    ]
    expected_reasons = {
        2: "the tick schema is broken by price",
        3: "the frame is not one strict JSON object",
    }
    assert dead_letters == [
        {"timestamp": "2026-01-05T15:00:00Z", "reason": reason, "original": payloads[i]}
        for i, reason in expected_reasons.items()
    ]


def test_unrelated_later_signals_do_not_affect_risk_decisions(result):
    losing_trades = [trade(0, "BUY", 1000, 100), trade(100, "SELL", 1000, 79)]
    signals = [signal(10, price=100.0), signal(400, price=100.0)]
    hold_signals = [
        signal(30 * SECONDS_PER_DAY, "HOLD", symbol=f"S{i}", event_id=f"idle{i}")
        for i in range(300)
    ]
    tables = {
        "market_trades": losing_trades,
        "market_positions": [],
        "market_candles": [],
    }
    for input_signals in (signals, signals + hold_signals):
        decisions = result(
            "risk_checked_orders",
            "ts quantity refusal",
            market_signals=input_signals,
            **tables,
        )
        assert decisions == [(at(10), 200, None), (at(400), 0, "daily_loss")]


def test_account_limit_pressure_reports_breached_limits(result):
    limits = {
        "max_position_value": 200.0,
        "max_daily_loss": 30.0,
        "max_daily_orders": 3,
        "cooldown_seconds": 10,
    }
    account = {
        "account_id": 1,
        "symbols": ["TEST", None, "TEST"],
        "capital": 1000.0,
        "order_fraction": 0.1,
        **limits,
    }
    signals = [
        signal(0, price=10.0),
        signal(5, price=101.0),
        signal(10, price=10.0),
        signal(19, "SELL", price=8.0),
    ]
    columns = "order_count peak_exposure peak_loss broken_limits first_breach_at"
    actual = result(
        "account_limit_pressure",
        columns,
        market_signals=signals,
        account_limits=[account],
    )
    assert actual == [(3, 200, 40, "cooldown_seconds,max_daily_loss", at(19))]


def test_position_ledger_handles_large_quantities_without_overflow(result):
    fills = [
        ("BUY", 5, 10),
        ("BUY", 2e18, 60),
        ("SELL", 1, 60),
        ("SELL", 2e18, 60),
        ("SELL", 1e300, 60),
    ]
    trades = [trade(i, *fill) for i, fill in enumerate(fills)]
    ledger = result(
        "positions_from_trades",
        "ts position_quantity realized_pnl",
        market_trades=trades,
    )
    assert [row[1:] for row in ledger] == [
        (5, 0),
        (2e18, 0),
        (2e18, 0),
        (4, 0),
        (-1e300, 0),
    ]


def test_portfolio_exposure_preserves_precision_after_large_positions_close(result):
    position_updates = [
        (0, "A", 0.25),
        (1, "B", 2e19),
        (2, "C", -1e300),
        (3, "C", 0.0),
        (4, "B", 0.0),
    ]
    snapshots = [
        {
            "ingest_seq": minute,
            "symbol": symbol,
            "quantity": quantity,
            "current_price": 1.0,
            "updated_at": at(60 * minute),
        }
        for minute, symbol, quantity in position_updates
    ]
    exposure = result(
        "portfolio_exposure",
        "minute_start gross_exposure net_exposure",
        market_positions=snapshots,
    )
    assert [row[1:] for row in exposure] == [
        (0.25, 0.25),
        (2e19, 2e19),
        (1e300, -1e300),
        (2e19, 2e19),
        (0.25, 0.25),
    ]


def test_session_health_failures_do_not_affect_later_sessions(result):
    valid_candles = [
        candle(minute, source=source) for minute in (0, 1440) for source in SOURCES
    ]
    faulty_candles = [
        candle(1, source=CALCULATED, volume=-1.0),
        candle(0, 100.6, ingest_seq=7),
        candle(2, source=OFFICIAL),
    ]
    ticks = [
        tick(SECONDS_PER_DAY, ingestion_timestamp=at(SECONDS_PER_DAY + delay))
        for delay in (1, 3)
    ]
    columns = "bar_interval session_date coverage unchecked violations ambiguous tick_count p95_seconds passed"
    assert result(
        "session_health",
        columns,
        market_candles=valid_candles + faulty_candles,
        market_ticks=ticks,
    ) == [
        ("1m", date(2026, 1, 5), 0.5, 1, 1, 1, 0, None, False),
        ("1m", date(2026, 1, 6), 1, 0, 0, 0, 2, 2.9, True),
        ("5m", date(2026, 1, 5), None, 0, 0, 0, 0, None, False),
        ("5m", date(2026, 1, 6), None, 0, 0, 0, 2, 2.9, False),
    ]


def test_backtest_covers_all_exit_reasons(result):
    base_prices = {"open": 100.0, "high": 100.1, "low": 99.9}
    price_overrides = {
        1: {"high": 102.0, "low": 99.5},
        3: {"open": 98.0, "low": 98.0},
        4: {"low": 0.0},
    }
    candles = [
        candle(minute, 100.0, **base_prices | price_overrides.get(minute, {}))
        for minute in range(10)
    ]
    sides_by_time = {
        0: "BUY",
        60: "SELL",
        61: "SELL",
        62: "BUY",
        200: "BUY",
        480: "SELL",
        999: "BUY",
    }
    signals = [signal(seconds, side) for seconds, side in sides_by_time.items()]
    query_kwargs = {"rules": TradingRules(holding_bars=3)}
    columns = "entry_ts exit_ts exit_price exit_reason pnl"
    assert result(
        "signal_backtest",
        columns,
        query_kwargs,
        market_signals=signals,
        market_candles=candles,
    ) == [
        (at(0), at(60), 99.5, "stop_loss", pytest.approx(-50 - 5.985)),
        (at(120), at(180), 98, "take_profit", pytest.approx(200 - 5.94)),
        (at(300), at(420), 100, "holding_period", pytest.approx(-6)),
        (at(480), at(540), 100, "end_of_data", pytest.approx(-6)),
    ]
