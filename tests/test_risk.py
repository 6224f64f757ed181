"""Compare the risk rules with a sequential reference implementation that processes signals in time order."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import collect_rows
from tickloom.candles.reads import get_trusted_minute_bars
from tickloom.jobs.signalling import publish_orders
from tickloom.market import ERROR_TOPIC, ORDER_TOPIC
from tickloom.sources.tables import read_table
from tickloom.trading.ledger import book_trades
from tickloom.trading.records import get_directional_signals
from tickloom.trading.risk import RiskLimits

MINUTE = timedelta(minutes=1)


class DailyBook:
    """Positions, gross exposure and halt state for one trading day, updated after each order."""

    def __init__(self, date, snapshots, booked_trades, limits):
        opening_positions = {
            row["symbol"]: row for row in snapshots if row["updated_at"].date() < date
        }
        self.limits = limits
        self.held = Counter(
            {symbol: row["quantity"] for symbol, row in opening_positions.items()}
        )
        self.gross = sum(
            abs(row["quantity"]) * row["current_price"]
            for row in opening_positions.values()
        )
        self.halt = None
        trade_pnls = [
            (row["ts"].replace(second=0, microsecond=0) + MINUTE, row["profit"])
            for row in booked_trades
            if row["ts"].date() == date
        ]
        breach_times = (
            end
            for end, _ in trade_pnls
            if sum(pnl for ts, pnl in trade_pnls if ts <= end) <= -limits.max_daily_loss
        )
        self.lost_at = min(breach_times, default=None)

    def order(self, symbol, ts, requested_qty, price):
        if not self.halt and self.lost_at and ts >= self.lost_at:
            self.halt = "daily_loss"
        position = self.held[symbol]
        is_reducing = position * requested_qty < 0
        max_qty = (
            abs(position)
            if is_reducing
            else max(
                math.floor(self.limits.max_position_value / price - abs(position)), 0
            )
        )
        order_qty = math.copysign(min(abs(requested_qty), max_qty), requested_qty)
        gross_exposure = (
            self.gross + (abs(position + order_qty) - abs(position)) * price
        )
        if not is_reducing and order_qty and not self.halt:
            if gross_exposure > self.limits.max_gross_exposure:
                self.halt = "exposure"
            elif (
                not position
                and sum(map(bool, self.held.values())) >= self.limits.max_open_positions
            ):
                self.halt = "open_positions"
        if not is_reducing and (self.halt or not order_qty):
            return 0, self.halt or "position_size"
        self.held[symbol], self.gross = position + order_qty, gross_exposure
        return abs(order_qty), None


def reference_risk_decisions(signals, snapshots, booked_trades, bars, limits):
    daily_books = {}
    last_candidate_ts = {}
    decisions = {}
    for signal in signals:
        symbol, ts = signal["symbol"], signal["ts"]
        closes = [
            bar["close"]
            for bar in bars
            if bar["symbol"] == symbol and bar["ts"] + MINUTE <= ts and bar["close"] > 0
        ]
        price = closes[-1] if closes else signal["price"]
        if price <= 0:
            decision = 0, "no_price"
        elif not (
            size := math.floor(limits.order_value * signal["confidence"] / price)
        ):
            decision = 0, "too_small"
        elif (
            symbol in last_candidate_ts
            and (ts - last_candidate_ts[symbol]).total_seconds()
            < limits.cooldown_seconds
        ):
            decision = 0, "trade_frequency"
        else:
            last_candidate_ts[symbol] = ts
            if ts.date() not in daily_books:
                daily_books[ts.date()] = DailyBook(
                    ts.date(), snapshots, booked_trades, limits
                )
            decision = daily_books[ts.date()].order(
                symbol, ts, size if signal["signal"] == "BUY" else -size, price
            )
        decisions[signal["event_id"]] = decision
    return decisions


@pytest.mark.parametrize(
    ("folder", "limits", "refusals"),
    [
        (
            "sample_dir",
            RiskLimits(
                max_position_value=25_000,
                max_gross_exposure=700_000,
                max_open_positions=22,
                max_daily_loss=1e9,
            ),
            {"trade_frequency", "position_size", "open_positions"},
        ),
        (
            "sample_dir",
            RiskLimits(max_gross_exposure=700_000, max_daily_loss=1e9),
            {"exposure"},
        ),
        (
            "awkward_dir",
            RiskLimits(cooldown_seconds=30, max_gross_exposure=1e15, max_daily_loss=25),
            {"no_price", "too_small", "daily_loss"},
        ),
    ],
)
def test_risk_decisions_match_sequential_reference(
    spark, store, request, folder, limits, refusals
):
    table_names = ("signals", "positions", "trades", "candles")
    signals, positions, trades, candles = (
        read_table(spark, request.getfixturevalue(folder), f"market_{name}")
        for name in table_names
    )
    orders = collect_rows(
        publish_orders(store, signals, positions, trades, candles, limits)
    )
    expected = reference_risk_decisions(
        collect_rows(get_directional_signals(signals), "ts", "event_id"),
        collect_rows(positions, "updated_at", "ingest_seq"),
        collect_rows(book_trades(trades)),
        collect_rows(get_trusted_minute_bars(candles), "ts"),
        limits,
    )
    assert (
        len(orders)
        == len(expected)
        == store.topics.read(ORDER_TOPIC, ERROR_TOPIC).count()
    )
    assert {
        order["signal_id"]: (order["quantity"], order["refusal"]) for order in orders
    } == expected
    assert {order["refusal"] for order in orders} >= {None, *refusals}
    assert all(
        (order["status"] == "PENDING") == (order["quantity"] > 0) for order in orders
    )
