"""Reconciliation and slippage checks across signals, orders and executions."""

from pyspark.sql import DataFrame

from tickloom.functions.ohlc import EPSILON
from tickloom.functions.sql import exprs, literal, aliased_columns
from tickloom.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    slot,
)
from tickloom.operators.reuse import broadcast_if_small
from tickloom.operators.running import as_of_join
from tickloom.ticks.prices import TICK_ORDER_STRUCT
from tickloom.trading.records import (
    COMMISSION,
    get_current_orders,
    deduplicate_trades,
    get_executions,
    signed_by_side,
    get_order_submissions,
)

SIGNAL_VALIDITY_SECONDS = 60
PRICE_VALIDITY_SECONDS = 120


def match_orders_to_signals(
    orders: DataFrame,
    signals: DataFrame,
    validity_seconds: int = SIGNAL_VALIDITY_SECONDS,
) -> DataFrame:
    """Match each order to the latest signal with the same symbol, strategy and side within ``validity_seconds``, if any."""
    orders_with_signal = as_of_join(
        get_order_submissions(orders),
        signals.withColumnRenamed("signal", "side"),
        ["symbol", "strategy", "side"],
        signal="struct(ts, event_id)",
    ).withColumns(exprs(signal=_null_if_stale("signal", validity_seconds)))
    return orders_with_signal.select(
        "order_id",
        "symbol",
        "strategy",
        *aliased_columns(
            submitted_at="ts",
            signal_id="signal.event_id",
            delay_seconds=seconds_between("signal.ts", "ts"),
            verdict="CASE WHEN signal IS NOT NULL THEN 'backed' WHEN strategy = '' THEN 'manual' ELSE 'unbacked' END",
        ),
    )


def reconcile_order_fills(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each order's fill totals and first inconsistency, including unknown orders referenced only by trades."""
    fill_totals = (
        deduplicate_trades(trades)
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                fills="count(*)",
                filled="sum(quantity)",
                turnover="sum(quantity * price)",
                fees=f"sum({COMMISSION})",
                least_terms="min(struct(symbol, side))",
                greatest_terms="max(struct(symbol, side))",
            )
        )
    )
    finding = f"""CASE WHEN status IS NULL THEN 'unknown_order'
                       WHEN least_terms <> struct(symbol, side) OR greatest_terms <> least_terms THEN 'mismatch'
                       WHEN filled_quantity - quantity > {literal(EPSILON)} THEN 'overfilled'
                       WHEN status = 'FILLED' AND quantity - filled_quantity > {literal(EPSILON)} THEN 'underfilled'
                       ELSE 'ok' END"""
    return (
        get_current_orders(orders)
        .join(fill_totals, "order_id", "full")
        .select(
            "order_id",
            "status",
            *aliased_columns(
                ordered_quantity="quantity",
                trade_count="coalesce(fills, 0)",
                filled_quantity="coalesce(filled, 0D)",
                average_price="if(filled > 0, turnover / filled, NULL)",
                commission="coalesce(fees, 0D)",
                finding=finding,
            ),
        )
    )


def slippage(
    trades: DataFrame, ticks: DataFrame, validity_seconds: int = PRICE_VALIDITY_SECONDS
) -> DataFrame:
    """Compare each execution with the latest market price within ``validity_seconds``. Positive slippage is a loss.

    Trades are far fewer than ticks, so only ticks in a trade's time bucket or the preceding one are shuffled.
    """
    fills = get_executions(trades)
    time_bucket = slot("ts", validity_seconds * MICROS_PER_SECOND)
    required_buckets = fills.select(
        "symbol",
        *aliased_columns(slot=f"explode(array({time_bucket} - 1, {time_bucket}))"),
    ).distinct()
    candidate_ticks = (
        ticks.filter("price > 0")
        .withColumns(exprs(slot=time_bucket))
        .join(broadcast_if_small(required_buckets), ["symbol", "slot"], "left_semi")
    )
    slippage_per_share = signed_by_side("price - tick.price")
    return (
        as_of_join(fills, candidate_ticks, ["symbol"], tick=TICK_ORDER_STRUCT)
        .withColumns(exprs(tick=_null_if_stale("tick", validity_seconds)))
        .select(
            "trade_id",
            "symbol",
            *aliased_columns(
                tick_ts="tick.ts",
                tick_price="tick.price",
                slippage_bps=f"10000 * {slippage_per_share} / tick.price",
                slippage_cost=f"{slippage_per_share} * quantity",
            ),
        )
    )


def _null_if_stale(match_column: str, validity_seconds: int) -> str:
    return f"if({micros_between(f'{match_column}.ts', 'ts')} <= {validity_seconds * MICROS_PER_SECOND}, {match_column}, NULL)"
