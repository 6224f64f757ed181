"""Pre-trade risk checks that turn signals into orders.

Signals are processed in ``(ts, event_id)`` order and go through these checks:

1. Sizing: the order's notional is ``order_value`` times the signal's confidence, in whole shares at the
   last known close. Rejection reasons: ``no_price``, ``too_small``.
2. Frequency: each symbol gets one candidate order per cooldown. Rejection reason: ``trade_frequency``.
3. An order opposite to the current position always passes, but can only reduce or close it, never reverse it.
4. Any other order is capped at the symbol's remaining position limit. Rejection reason: ``position_size``.
5. The first such order that would breach a portfolio limit, or a realised loss reaching the daily limit, halts
   risk-increasing orders for the rest of the day. Rejection reasons: ``exposure``, ``open_positions``, ``daily_loss``.

Each UTC day starts from the latest position snapshots and treats accepted orders as filled.
Symbols are independent until a halt, so they are processed in parallel in two passes: one to find
each day's halt and one to apply it. The result matches a single sequential pass in time order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.functions.sql import (
    ROWS_THROUGH_CURRENT,
    exprs,
    is_finite,
    literal,
    aliased_columns,
    window_spec,
)
from tickloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_time,
    add_micros,
)
from tickloom.operators.reuse import materialize
from tickloom.operators.running import (
    MergeableAggregate,
    as_of_join,
    running,
    add_balanced_spans,
)
from tickloom.operators.spacing import throttle_events
from tickloom.trading.ledger import book_trades
from tickloom.trading.portfolio import compute_exposure_over_time
from tickloom.trading.records import get_directional_signals, signed_by_side

COOLDOWN_SECONDS = 300

SIGNAL_COLUMNS = ("ts", "event_id", "strategy", "signal", "price")
NULL_HALT = "CAST(NULL AS STRUCT<ts: TIMESTAMP, event_id: STRING, reason: STRING>)"


@dataclass(frozen=True)
class RiskLimits:
    """Risk limits, with amounts in currency units. The last three apply to the whole portfolio, not per symbol."""

    order_value: float = 20_000.0
    max_position_value: float = 50_000.0
    cooldown_seconds: int = COOLDOWN_SECONDS
    max_gross_exposure: float = 5_000_000.0
    max_open_positions: int = 90
    max_daily_loss: float = 20_000.0


DEFAULT_LIMITS = RiskLimits()


def apply_cooldown(
    signals: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Flag whether each directional signal is past the cooldown of the last accepted one for its symbol and strategy."""
    throttled = throttle_events(
        get_directional_signals(signals),
        ["symbol", "strategy"],
        "event_id",
        cooldown_seconds * MICROS_PER_SECOND,
    )
    return throttled.select(
        "event_id",
        "symbol",
        "strategy",
        "ts",
        *aliased_columns(
            accepted="kept_id = event_id", blocked_by="nullif(kept_id, event_id)"
        ),
    )


def check_orders(
    signals: DataFrame,
    positions: DataFrame,
    trades: DataFrame,
    minute_bars: DataFrame,
    limits: RiskLimits,
) -> DataFrame:
    """Return one order per directional signal: PENDING with its quantity, or REJECTED with the reason in ``refusal``."""
    screened = materialize(_screen_signals(signals, minute_bars, limits))
    symbol_days = materialize(
        _group_by_symbol_day(screened.filter("refusal IS NULL"), positions)
    )
    provisional_decisions = _evaluate_candidates(
        symbol_days.withColumns(exprs(halt=NULL_HALT)), limits
    )
    halts = (
        _find_limit_breaches(provisional_decisions, symbol_days, positions, limits)
        .unionByName(_find_loss_breaches(trades, limits))
        .groupBy("day")
        .agg(*aliased_columns(halt="min(struct(ts, event_id, reason))"))
    )
    decisions = _evaluate_candidates(symbol_days.join(halts, "day", "left"), limits)
    return decisions.unionByName(
        screened.filter("refusal IS NOT NULL"), allowMissingColumns=True
    ).select(
        *aliased_columns(order_id="concat('order-', event_id)", signal_id="event_id"),
        "symbol",
        "strategy",
        "ts",
        *aliased_columns(
            side="signal",
            order_type="'MARKET'",
            quantity="coalesce(abs(bought), 0D)",
            price="price",
            position_after="held + bought",
            status="if(refusal IS NULL, 'PENDING', 'REJECTED')",
            refusal="refusal",
        ),
    )


def _screen_signals(
    signals: DataFrame, minute_bars: DataFrame, limits: RiskLimits
) -> DataFrame:
    """Apply the sizing and frequency checks, adding the signed requested quantity ``wanted`` and any ``refusal``."""
    valid_bars = minute_bars.filter(f"close > 0 AND {is_finite('close')}")
    priced = as_of_join(
        get_directional_signals(signals),
        valid_bars,
        ["symbol"],
        fact_time=add_micros("ts", MICROS_PER_MINUTE),
        bar="struct(ts, close)",
    ).withColumns(exprs(price="coalesce(bar.close, price)"))
    notional = f"{literal(limits.order_value)} * least(greatest(nanvl(confidence, 0D), 0D), 1D)"
    rejection_reason = f"""CASE WHEN NOT (price > 0 AND {is_finite("price")}) THEN 'no_price'
                       WHEN wanted = 0 THEN 'too_small' END"""
    sized = materialize(
        priced.select(
            "symbol",
            *SIGNAL_COLUMNS,
            *aliased_columns(
                wanted=signed_by_side(
                    f"double(floor(try_divide({notional}, price)))", "signal"
                ),
                refusal=rejection_reason,
            ),
        )
    )
    throttled = throttle_events(
        sized.filter("refusal IS NULL"),
        ["symbol"],
        "event_id",
        limits.cooldown_seconds * MICROS_PER_SECOND,
    )
    return (
        throttled.withColumns(
            exprs(refusal="if(kept_id = event_id, NULL, 'trade_frequency')")
        )
        .drop("kept_id")
        .unionByName(sized.filter("refusal IS NOT NULL"))
    )


def _group_by_symbol_day(candidates: DataFrame, positions: DataFrame) -> DataFrame:
    """Collect the candidates per symbol and day and add the opening position. The cooldown keeps the arrays small."""
    symbol_days = candidates.groupBy(
        "symbol", *aliased_columns(day=floor_time("ts", MICROS_PER_DAY))
    ).agg(
        *aliased_columns(
            candidates=f"sort_array(collect_list(struct({', '.join(SIGNAL_COLUMNS)}, wanted)))"
        )
    )
    with_opening_position = as_of_join(
        symbol_days,
        positions,
        ["symbol"],
        probe_time="day",
        fact_time=add_micros(floor_time("updated_at", MICROS_PER_DAY), MICROS_PER_DAY),
        span_width=365 * MICROS_PER_DAY,
        opening="struct(updated_at, ingest_seq, quantity)",
    )
    return with_opening_position.withColumns(
        exprs(opening="coalesce(opening.quantity, 0D)")
    )


def _evaluate_candidates(symbol_days: DataFrame, limits: RiskLimits) -> DataFrame:
    """Return one row per candidate with its prior position ``held``, signed quantity ``bought`` and any ``refusal``."""

    def is_halted(prefix: str) -> str:
        return f"halt IS NOT NULL AND struct({prefix}ts, {prefix}event_id) >= struct(halt.ts, halt.event_id)"

    position = "coalesce(try_element_at(done, -1).held + try_element_at(done, -1).bought, opening)"
    remaining_capacity = f"greatest(double(floor({literal(limits.max_position_value)} / next.price - abs({position}))), 0D)"
    max_quantity = f"""CASE WHEN {position} * next.wanted < 0 THEN abs({position})
                    WHEN {is_halted("next.")} THEN 0D
                    ELSE {remaining_capacity} END"""
    order_quantity = f"sign(next.wanted) * least(abs(next.wanted), {max_quantity})"
    steps = f"""aggregate(candidates, CAST(array() AS ARRAY<STRUCT<held: DOUBLE, bought: DOUBLE>>), (done, next) ->
        array_append(done, named_struct('held', {position}, 'bought', {order_quantity})))"""
    rejection_reason = f"CASE WHEN bought <> 0 THEN NULL WHEN {is_halted('')} THEN halt.reason ELSE 'position_size' END"
    return (
        symbol_days.withColumns(exprs(steps=steps))
        .selectExpr("symbol", "day", "halt", "inline(arrays_zip(candidates, steps))")
        .select("symbol", "day", "halt", "candidates.*", "steps.*")
        .withColumns(exprs(refusal=rejection_reason))
    )


def _find_limit_breaches(
    decisions: DataFrame,
    symbol_days: DataFrame,
    positions: DataFrame,
    limits: RiskLimits,
) -> DataFrame:
    """Return risk-increasing orders that leave the portfolio over a limit, counting the day's earlier accepted orders."""
    opening_exposure = as_of_join(
        symbol_days.select("day").distinct(),
        compute_exposure_over_time(positions, MICROS_PER_DAY),
        [],
        probe_time="day",
        fact_time=add_micros("period_start", MICROS_PER_DAY),
        span_width=365 * MICROS_PER_DAY,
        book="struct(period_start, gross_exposure, open_positions)",
    )
    accepted = decisions.filter("refusal IS NULL").select(
        "day", "ts", "event_id", "held", "bought", "price"
    )
    running_totals = running(
        add_balanced_spans(accepted, ["day"], ["ts", "event_id"]),
        ["day"],
        "_span",
        ["ts", "event_id"],
        added_exposure=MergeableAggregate(
            "sum", "(abs(held + bought) - abs(held)) * price"
        ),
        added_positions=MergeableAggregate(
            "sum", "bigint(held + bought <> 0) - bigint(held <> 0)"
        ),
    )
    reason = f"""CASE
        WHEN coalesce(book.gross_exposure, 0) + added_exposure > {literal(limits.max_gross_exposure)} THEN 'exposure'
        WHEN held = 0 AND coalesce(book.open_positions, 0) + added_positions > {limits.max_open_positions}
        THEN 'open_positions' END"""
    return (
        running_totals.filter("held * bought >= 0")
        .join(opening_exposure, "day")
        .select("day", "ts", "event_id", *aliased_columns(reason=reason))
        .filter("reason IS NOT NULL")
    )


def _find_loss_breaches(trades: DataFrame, limits: RiskLimits) -> DataFrame:
    """Return the end time of each minute where the day's cumulative realised loss is at or above the limit."""
    cumulative_window = f"{window_spec(['day'], ['minute'])} {ROWS_THROUGH_CURRENT}"
    return (
        book_trades(trades)
        .groupBy(
            *aliased_columns(
                day=floor_time("ts", MICROS_PER_DAY),
                minute=floor_time("ts", MICROS_PER_MINUTE),
            )
        )
        .agg(*aliased_columns(profit="sum(profit)"))
        .withColumns(exprs(loss=f"-sum(profit) OVER ({cumulative_window})"))
        .filter(f"loss >= {literal(limits.max_daily_loss)}")
        .select(
            "day",
            *aliased_columns(
                ts=add_micros("minute", MICROS_PER_MINUTE),
                event_id="''",
                reason="'daily_loss'",
            ),
        )
    )
