"""Queries on signals, models, risk, executions and positions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.candles.reads import get_trusted_minute_bars
from tickloom.functions.times import in_range
from tickloom.jobs import signalling
from tickloom.operators.reuse import materialize
from tickloom.plans.snapshot import PREDICTION_START, VALIDATION_START
from tickloom.sources.store import Store
from tickloom.sources.tables import read_table
from tickloom.trading import (
    accounts,
    audits,
    backtest,
    ledger,
    model,
    portfolio,
    records,
    risk,
    scoring,
)


def ema_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the signals where the 9-bar EMA crosses the 21-bar EMA."""
    return _publish_strategy_signals(spark, data_dir, "ema_crossover")


def momentum_breakout_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the signals where the close breaks out of the range of the previous 20 bars."""
    return _publish_strategy_signals(spark, data_dir, "momentum_breakout")


def vwap_reversion_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the signals where the close moves 0.5% away from the day's VWAP."""
    return _publish_strategy_signals(spark, data_dir, "vwap_reversion")


def next_bar_direction_model(
    spark: SparkSession,
    data_dir: str,
    *,
    validated_from: datetime = VALIDATION_START,
    predicted_from: datetime = PREDICTION_START,
) -> DataFrame:
    """Train and save the baseline model, then predict the probability of an up move for each holdout bar."""
    store = Store.scratch(spark)
    examples = materialize(
        model.build_labelled_examples(_read_trusted_minutes(spark, data_dir))
    )
    # Exclude the last minute before the prediction period to avoid leakage: its label comes from that period.
    model_path = signalling.train_model(
        store, examples, validated_from, predicted_from - timedelta(minutes=1)
    )
    holdout_examples = examples.filter(in_range("ts", predicted_from, None))
    return model.predict(
        holdout_examples, signalling.load_model(store, model_path)
    ).select("symbol", "ts", "label", "p_up")


def model_against_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily performance of the retrained model's signals with the three rule-based strategies."""
    return model.compare_with_rules(_read_trusted_minutes(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-bar forward return of each stored signal."""
    return _score_signals(spark, data_dir).select(
        "event_id",
        "strategy",
        "confidence",
        "entry_ts",
        "entry_price",
        "exit_price",
        "forward_return",
    )


def strategy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each strategy's performance from the forward returns of its stored signals."""
    return scoring.build_scorecard(_score_signals(spark, data_dir))


def signal_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the signals that pass the five-minute cooldown and identify the blocking signal for each suppressed one."""
    return risk.apply_cooldown(read_table(spark, data_dir, "market_signals"))


def signal_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: backtest.TradingRules = backtest.DEFAULT_RULES,
) -> DataFrame:
    """Backtest each strategy and return the simulated positions with stops, targets, costs and P&L."""
    return backtest.simulate_positions(
        *_read_market_tables(spark, data_dir, "signals", "candles"), rules
    )


def risk_checked_orders(
    spark: SparkSession, data_dir: str, *, limits: risk.RiskLimits = risk.DEFAULT_LIMITS
) -> DataFrame:
    """Apply a single portfolio's risk limits and return a sized order or a rejection reason for each signal."""
    tables = _read_market_tables(
        spark, data_dir, "signals", "positions", "trades", "candles"
    )
    return signalling.publish_orders(Store.scratch(spark), *tables, limits)


def account_limit_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio and limit breaches per account and day, assuming all of its signals are executed."""
    signals = read_table(spark, data_dir, "market_signals")
    return accounts.compute_limit_usage(
        signals, read_table(spark, data_dir, "account_limits")
    )


def signal_order_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as signal-driven, manual or orphaned."""
    return audits.match_orders_to_signals(
        *_read_market_tables(spark, data_dir, "orders", "signals")
    )


def order_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order with its executions and report any discrepancies."""
    return audits.reconcile_order_fills(
        *_read_market_tables(spark, data_dir, "orders", "trades")
    )


def trade_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each execution's slippage against the last market price."""
    return audits.slippage(*_read_market_tables(spark, data_dir, "trades", "ticks"))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position snapshot for each symbol."""
    return records.get_current_positions(
        read_table(spark, data_dir, "market_positions")
    )


def position_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark open positions to market, with unrealised P&L and portfolio weight."""
    return portfolio.mark_to_market(
        *_read_market_tables(spark, data_dir, "positions", "ticks")
    )


def positions_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position, average cost and realised P&L after each execution."""
    return ledger.build_position_ledger(read_table(spark, data_dir, "market_trades"))


def portfolio_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's long, short, gross and net exposure at the end of each minute in which it changed."""
    exposure = portfolio.compute_exposure_over_time(
        read_table(spark, data_dir, "market_positions")
    )
    return exposure.withColumnRenamed("period_start", "minute_start")


def strategy_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mark-to-market equity, P&L and drawdown per strategy and trading day."""
    return portfolio.compute_daily_pnl(
        *_read_market_tables(spark, data_dir, "trades", "orders", "ticks")
    )


def _read_market_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, f"market_{name}") for name in names]


def _read_trusted_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_trusted_minute_bars(read_table(spark, data_dir, "market_candles"))


def _score_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.compute_forward_returns(
        read_table(spark, data_dir, "market_signals"),
        _read_trusted_minutes(spark, data_dir),
    )


def _publish_strategy_signals(
    spark: SparkSession, data_dir: str, strategy: str
) -> DataFrame:
    signals = signalling.publish_signals(
        Store.scratch(spark), read_table(spark, data_dir, "market_candles"), strategy
    )
    return signals.drop("event_id")
