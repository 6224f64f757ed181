"""Simulate each paper-trading account following its signals, as a basis for setting its risk limits."""

from pyspark.sql import DataFrame

from tickloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    any_of,
    exprs,
    is_finite,
    aliased_columns,
)
from tickloom.functions.times import seconds_between, utc_date
from tickloom.operators.running import MergeableAggregate, running, add_balanced_spans
from tickloom.trading.records import get_directional_signals, signed_by_side

ACCOUNT_DAY_KEY = ("account_id", "trade_date")
ORDER = ("ts", "event_id")

# Breach condition for each risk limit, evaluated after every order. A null limit is never breached.
BREACH_CONDITIONS = {
    "cooldown_seconds": "pause < cooldown_seconds",
    "max_daily_orders": "orders > max_daily_orders",
    "max_position_value": "position_value > max_position_value",
    "max_exposure": "exposure > max_exposure",
    "max_open_positions": "open_positions > max_open_positions",
    "max_daily_loss": "loss > max_daily_loss",
}

# Round amounts before comparing, so floating-point summation order cannot turn a tie with a limit into a breach.
AMOUNT_DIGITS = 6


def compute_limit_usage(signals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return peak risk metrics and the limits they would breach, per account and UTC day with orders.

    Each account starts the day flat and trades every signal for its symbols. Orders are sized as its configured
    fraction of capital, rounded down to whole shares at the signal price. Positions are marked at the price of
    their symbol's latest order. The cooldown applies per symbol.
    """
    position_key = [*ACCOUNT_DAY_KEY, "symbol"]
    with_prior_position = running(
        add_balanced_spans(_simulate_orders(signals, accounts), position_key, ORDER),
        position_key,
        "_span",
        ORDER,
        frame=ROWS_BEFORE_CURRENT,
        held=MergeableAggregate("sum", "bought"),
        last=MergeableAggregate("max", "struct(ts, event_id, price)"),
    ).withColumns(
        exprs(held="coalesce(held, 0D)", last_price="coalesce(last.price, 0D)")
    )
    metric_columns = aliased_columns(
        pause=seconds_between("last.ts", "ts"),
        position_value="abs(held + bought) * price",
        orders="1L",
        exposure="abs(held + bought) * price - abs(held) * last_price",
        open_positions="bigint(held + bought <> 0) - bigint(held <> 0)",
        loss="held * (last_price - price)",
    )
    order_metrics = add_balanced_spans(
        with_prior_position.select(*ACCOUNT_DAY_KEY, *ORDER, *metric_columns),
        ACCOUNT_DAY_KEY,
        ORDER,
    )
    running_totals = {
        name: MergeableAggregate("sum", name)
        for name in ("orders", "exposure", "open_positions", "loss")
    }
    rounded_amounts = {
        name: f"round({name}, {AMOUNT_DIGITS})"
        for name in ("position_value", "exposure", "loss")
    }
    breached_limits_sql = ", ".join(
        f"if(bool_or({condition}), '{limit}', NULL)"
        for limit, condition in BREACH_CONDITIONS.items()
    )
    return (
        running(order_metrics, ACCOUNT_DAY_KEY, "_span", ORDER, **running_totals)
        .withColumns(exprs(**rounded_amounts))
        .join(accounts.select("account_id", *BREACH_CONDITIONS), "account_id")
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            *aliased_columns(
                order_count="count(*)",
                peak_position_value="max(position_value)",
                peak_exposure="max(exposure)",
                peak_open_positions="max(open_positions)",
                peak_loss="max(loss)",
                broken_limits=f"concat_ws(',', {breached_limits_sql})",
                first_breach_at=f"min(ts) FILTER (WHERE {any_of(BREACH_CONDITIONS.values())})",
            )
        )
    )


def _simulate_orders(signals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return an order with signed quantity ``bought`` per account and followed signal, if the budget covers a share."""
    account_symbols = accounts.select(
        "account_id",
        *aliased_columns(
            budget="capital * order_fraction", symbol="explode(array_distinct(symbols))"
        ),
    )
    shares = "try_divide(budget, price)"
    return (
        get_directional_signals(signals)
        .join(account_symbols, "symbol")
        .filter(f"price > 0 AND {shares} >= 1 AND {is_finite(shares)}")
        .select(
            "account_id",
            "symbol",
            *ORDER,
            "price",
            *aliased_columns(
                trade_date=utc_date("ts"),
                bought=signed_by_side(f"{shares} - {shares} % 1", "signal"),
            ),
        )
    )
