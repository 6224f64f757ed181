"""Test the baseline model's holdout performance, absence of look-ahead bias and walk-forward evaluation."""

import math
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pytest

from tests.support import at, candle, frame, connect_duckdb, collect_rows
from tickloom.candles.reads import get_trusted_minute_bars
from tickloom.functions.times import MICROS_PER_HOUR
from tickloom.jobs.signalling import load_model, train_model
from tickloom.plans.definitions import load_sql_definition
from tickloom.plans.snapshot import PREDICTION_START
from tickloom.plans.trading.queries import model_against_rules, next_bar_direction_model
from tickloom.sources.tables import read_table
from tickloom.trading import model
from tickloom.trading.strategies import STRATEGIES

MINUTE = timedelta(minutes=1)


def make_baseline_examples(spark, data_dir):
    """Map (symbol, ts) to (last move direction, next return) for each bar with both adjacent minute bars."""
    bars = collect_rows(
        get_trusted_minute_bars(read_table(spark, data_dir, "market_candles"))
    )
    closes = {
        (bar["symbol"], bar["ts"]): bar["close"] for bar in bars if bar["close"] > 0
    }
    examples = {}
    for (symbol, ts), close in closes.items():
        prev_close = closes.get((symbol, ts - MINUTE))
        next_close = closes.get((symbol, ts + MINUTE))
        if prev_close and next_close:
            examples[symbol, ts] = (
                (close > prev_close) - (close < prev_close),
                next_close / close - 1,
            )
    return examples


def log_loss(pairs):
    return fmean(-math.log(p_up if label else 1 - p_up) for label, p_up in pairs)


def make_zigzag_examples(spark, minutes, flat_from=None):
    closes = [
        100.0 + (0 if flat_from and minute >= flat_from else (0, 1, 2, 1)[minute % 4])
        for minute in range(minutes)
    ]
    candles = frame(
        spark,
        "market_candles",
        [candle(minute, close) for minute, close in enumerate(closes)],
    )
    return model.build_labelled_examples(get_trusted_minute_bars(candles))


def test_holdout_log_loss_is_no_worse_than_last_move_baseline(spark, data_dir):
    examples = make_baseline_examples(spark, data_dir)
    outcomes_by_move = defaultdict(list)
    for (_, ts), (move, next_return) in examples.items():
        if ts < PREDICTION_START - MINUTE:
            outcomes_by_move[move].append(next_return > 0)
    up_rate_by_move = {
        move: fmean(outcomes) for move, outcomes in outcomes_by_move.items()
    }

    predictions = {
        (row["symbol"], row["ts"]): row
        for row in collect_rows(next_bar_direction_model(spark, data_dir))
    }
    labels = {
        key: int(next_return > 0)
        for key, (_, next_return) in examples.items()
        if key[1] >= PREDICTION_START
    }
    assert {key: row["label"] for key, row in predictions.items()} == labels
    assert all(0 < row["p_up"] < 1 for row in predictions.values())
    baseline_loss = log_loss(
        (label, up_rate_by_move[examples[key][0]]) for key, label in labels.items()
    )
    assert (
        log_loss((row["label"], row["p_up"]) for row in predictions.values())
        <= baseline_loss + 0.005
    )


def test_model_learns_second_order_pattern_and_is_saved(spark, store):
    model_path = train_model(
        store, make_zigzag_examples(spark, 3000), at(60 * 2000), at(60 * 2500)
    )
    (saved_model,) = collect_rows(load_model(store, model_path))
    assert (saved_model["training_examples"], saved_model["validation_examples"]) == (
        2499,
        500,
    )
    assert (
        saved_model["trained_until"],
        saved_model["strength"],
        len(saved_model["cells"]),
    ) == (at(60 * 2500), min(model.SHRINKAGE_STRENGTHS), 18)
    assert saved_model["validation_log_loss"] < 0.3


def test_walk_forward_fold_does_not_leak_future_data(spark):
    def get_early_fold_predictions(examples):
        rows = collect_rows(model.predict_walk_forward(examples, MICROS_PER_HOUR))
        fold_rows = [row for row in rows if row["fold_start"] == at(4 * 3600)]
        assert {row["training_examples"] for row in fold_rows} == {238}
        return {
            (row["move"], row["earlier_move"]): row["p_up"]
            for row in fold_rows
            if row["ts"] < at(60 * 245)
        }

    assert get_early_fold_predictions(
        make_zigzag_examples(spark, 400)
    ) == get_early_fold_predictions(make_zigzag_examples(spark, 400, flat_from=245))


def test_rule_based_strategies_and_model_are_scored_on_same_bars(spark, sample_dir):
    examples = make_baseline_examples(spark, sample_dir)
    report = collect_rows(model_against_rules(spark, sample_dir))
    connection = connect_duckdb(sample_dir)
    signals = {
        name: connection.sql(load_sql_definition(f"{name}_signals"))
        .to_arrow_table()
        .to_pylist()
        for name in STRATEGIES
    }
    assert {row["strategy"] for row in report} == {"baseline_model", *STRATEGIES}
    assert {row["fold_start"].date() for row in report} == {
        ts.date() for _, ts in examples
    }
    for row in report:
        fold_examples = {
            key: example
            for key, example in examples.items()
            if key[1].date() == row["fold_start"].date()
        }
        assert row["test_examples"] == len(fold_examples)
        if row["strategy"] == "baseline_model":
            assert row["training_examples"] == sum(
                ts + 2 * MINUTE <= row["fold_start"] for _, ts in examples
            )
            if row["training_examples"]:
                assert row["test_examples"] < 1000 or row["log_loss"] < math.log(2)
            else:
                assert (row["signal_count"], row["log_loss"]) == (
                    0,
                    pytest.approx(math.log(2)),
                )
            continue
        side_by_bar = {
            (signal["symbol"], signal["ts"] - MINUTE): signal["signal"]
            for signal in signals[row["strategy"]]
        }
        returns = [
            fold_examples[key][1] * (1 if side == "BUY" else -1)
            for key, side in side_by_bar.items()
            if key in fold_examples
        ]
        assert (row["signal_count"], row["total_return"]) == (
            len(returns),
            pytest.approx(sum(returns)),
        )
