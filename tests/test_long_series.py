"""Test queries on a single symbol whose history spans multiple chunks and blocks."""

import random

import pytest

from tests.support import (
    assert_matches_reference_sql,
    at,
    candle,
    collect_rows,
    write_table,
)
from tickloom.operators.chunks import CHUNK_ROWS
from tickloom.operators.reuse import stored
from tickloom.plans.catalog import discover_queries
from tickloom.plans.trading.queries import positions_from_trades

BAR_COUNT = 2 * CHUNK_ROWS + 500


def trade(index, side, quantity, price=100.0, symbol="SPY"):
    fields = {"side": side, "quantity": quantity, "price": price, "commission": 0.1}
    return {
        "trade_id": f"{symbol}{index:05d}",
        "order_id": "o",
        "symbol": symbol,
        "ts": at(index // 2 * 200),
        **fields,
    }


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("long")
    rng = random.Random(1)
    minute, close, candles = 0, 500.0, []
    for _ in range(BAR_COUNT):
        minute += rng.choices((1, 2, 3000), (300, 10, 1))[0]
        close = round(close + rng.gauss(0, 0.6), 2)
        candles.append(
            candle(minute, close, symbol="SPY", volume=float(rng.randrange(100)))
        )
    base_signal = {
        "symbol": "SPY",
        "strategy": "s",
        "signal": "SELL",
        "confidence": 1.0,
        "price": 1.0,
    }
    write_table(directory, "market_candles", candles)
    write_table(
        directory,
        "market_signals",
        [
            {**base_signal, "event_id": bar["event_id"], "ts": bar["ts"]}
            for bar in candles
        ],
    )
    sides = rng.choices(("BUY", "SELL"), k=5000)
    trades = [
        trade(i, side, rng.choice((0.1, 1.0, 7.0)), rng.uniform(90, 110))
        for i, side in enumerate(sides)
    ]
    write_table(directory, "market_trades", trades)
    return str(directory)


@pytest.mark.parametrize(
    "name",
    [
        "macd_history",
        "momentum_feature_history",
        "market_context_history",
        "market_beta",
        "ema_crossover_signals",
        "momentum_breakout_signals",
        "signal_forward_returns",
        "strategy_scorecard",
        "positions_from_trades",
    ],
)
def test_long_history_matches_reference_sql(spark, long_dir, name):
    assert_matches_reference_sql(
        discover_queries()[name](spark, long_dir), name, long_dir
    )


def test_residual_quantities_do_not_accumulate_across_position_closes(spark, tmp_path):
    near_close_trades = [
        trade(i, *(("SELL", 1 - 6e-10) if i % 2 else ("BUY", 1.0))) for i in range(8)
    ]
    tiny_trades = [trade(i, "BUY", 7e-10, symbol="CRUMBS") for i in range(4)]
    write_table(tmp_path, "market_trades", near_close_trades + tiny_trades)
    assert_matches_reference_sql(
        positions_from_trades(spark, str(tmp_path)), "positions_from_trades", tmp_path
    )


def test_many_closes_with_residuals_take_logarithmic_iterations(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    deltas_by_symbol = {
        "DUST": [1.0, -(1 - 6e-10)] * 10_000,
        "NOISE": [rng.choice((-1, 1)) * rng.randint(1, 5) * 3e-10 for _ in range(3000)],
        "WHOLE": [1.0, -1.0] * 100,
    }
    trades, expected = [], []
    for symbol, deltas in deltas_by_symbol.items():
        position = 0.0
        for i, delta in enumerate(deltas):
            trades.append(
                trade(i, "BUY" if delta > 0 else "SELL", abs(delta), symbol=symbol)
            )
            position = position + delta if abs(position + delta) > 1e-9 else 0.0
            expected.append(position)
    write_table(tmp_path, "market_trades", trades)
    iteration_dfs = []
    monkeypatch.setattr(
        "tickloom.operators.pointers.stored",
        lambda df: iteration_dfs.append(stored(df)) or iteration_dfs[-1],
    )
    ledger = collect_rows(positions_from_trades(spark, str(tmp_path)), "trade_id")
    assert [row["position_quantity"] for row in ledger] == pytest.approx(
        expected, rel=0, abs=1e-14
    )
    assert (
        len(iteration_dfs) <= 15
        and iteration_dfs[0].filter("symbol = 'WHOLE'").isEmpty()
    )
