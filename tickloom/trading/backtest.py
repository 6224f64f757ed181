"""Backtest each strategy's signals, holding at most one position per symbol at a time.

A position's exit depends only on its entry candle and side, so all exits are computed independently.
Executed signals are then found by graph traversal: each position points to the first entry after its exit.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.candles.reads import (
    IS_RECONCILED,
    get_current_candles,
    filter_by_intervals,
)
from tickloom.functions.ohlc import EPSILON
from tickloom.functions.sql import all_of, exprs, literal, aliased_columns, struct_of
from tickloom.functions.times import MICROS_PER_MINUTE, add_micros
from tickloom.market import PRICE_COLUMNS
from tickloom.operators.chunks import (
    CHUNK_ROWS,
    apply_chunked_window,
    join_span_offsets,
    add_span_offsets,
    compute_span_sizes,
)
from tickloom.operators.pointers import find_reachable_nodes
from tickloom.operators.ranking import top_n_per_key
from tickloom.operators.reuse import broadcast_if_small, materialize
from tickloom.operators.running import as_of_join
from tickloom.trading.records import get_directional_signals, signed_by_side
from tickloom.trading.scoring import build_scorecard

BOOK_KEY = ("symbol", "strategy")


@dataclass(frozen=True)
class TradingRules:
    """Position size, exit conditions and transaction costs. Rates are fractions of the price."""

    stake: float = 10_000.0
    stop_loss: float = 0.005
    take_profit: float = 0.01
    holding_bars: int = 30
    commission: float = 0.0001
    slippage: float = 0.0002

    def __post_init__(self) -> None:
        if min(self.stake, self.stop_loss, self.take_profit, self.holding_bars) <= 0:
            raise ValueError(
                "stake, stop_loss, take_profit and holding_bars must be positive"
            )


DEFAULT_RULES = TradingRules()


def simulate_positions(
    signals: DataFrame, candles: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per simulated position, using reconciled 1-minute candles whose prices are all positive.

    A signal enters at the open of the first candle at or after its timestamp, unless its strategy still holds the
    symbol in that candle. Entries and exits have no look-ahead, except that the last candle closes all positions.
    """
    reconciled = get_current_candles(
        filter_by_intervals(candles, ["1m"]).filter(IS_RECONCILED)
    )
    bars = materialize(
        reconciled.filter(all_of(f"{price} > 0" for price in PRICE_COLUMNS)).select(
            "symbol", "ts", *PRICE_COLUMNS
        )
    )
    with_entry_ts = as_of_join(
        get_directional_signals(signals), bars, ["symbol"], forward=True, entry_ts="ts"
    ).dropna(subset="entry_ts")
    entries = materialize(
        top_n_per_key(with_entry_ts, [*BOOK_KEY, "entry_ts"], ["ts", "event_id"], 1)
    )
    candidates = materialize(
        entries.join(_compute_exits(bars, entries, rules), ["symbol", "entry_ts"])
        .withColumns(exprs(exit="if(signal = 'BUY', long_exit, short_exit)"))
        .select("event_id", *BOOK_KEY, "signal", "entry_ts", "entry_price", "exit.*")
    )
    exits = candidates.select(
        *BOOK_KEY, "entry_ts", *aliased_columns(ts=add_micros("exit_ts", 1))
    )
    pointers = as_of_join(
        exits,
        candidates,
        BOOK_KEY,
        fact_time="entry_ts",
        forward=True,
        _target="entry_ts",
    )
    executed = find_reachable_nodes(
        candidates.groupBy(*BOOK_KEY).agg(*aliased_columns(entry_ts="min(entry_ts)")),
        pointers,
        BOOK_KEY,
        "entry_ts",
    )
    costs = f"{literal(rules.commission + rules.slippage)} * (entry_price + exit_price)"
    pnl = f"{literal(rules.stake)} / entry_price * ({signed_by_side('exit_price - entry_price', 'signal')} - {costs})"
    return candidates.join(executed, [*BOOK_KEY, "entry_ts"], "left_semi").select(
        *candidates.columns, *aliased_columns(pnl=pnl)
    )


def compute_performance(
    positions: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute return, win rate, Sharpe ratio and drawdown per strategy, from PnL realised at exit divided by the stake."""
    returns = positions.withColumns(
        exprs(ts="exit_ts", forward_return=f"pnl / {literal(rules.stake)}")
    )
    return build_scorecard(returns).select(
        "strategy",
        *aliased_columns(
            position_count="signal_count", total_return="mean_return * signal_count"
        ),
        "win_rate",
        "sharpe",
        "max_drawdown",
    )


def _compute_exits(
    bars: DataFrame, entries: DataFrame, rules: TradingRules
) -> DataFrame:
    """Compute the long and short exit for each candidate entry candle."""

    def with_held_bars(chunk: DataFrame, series_window: str) -> DataFrame:
        holding_window = f"{series_window} ROWS BETWEEN CURRENT ROW AND {rules.holding_bars - 1} FOLLOWING"
        return chunk.withColumns(
            exprs(
                held=f"collect_list({struct_of('ts', *PRICE_COLUMNS)}) OVER ({holding_window})"
            )
        )

    entry_keys = broadcast_if_small(
        entries.select("symbol", "entry_ts", *aliased_columns(ts="entry_ts")).distinct()
    )
    offsets = add_span_offsets(
        compute_span_sizes(bars, ["symbol"], MICROS_PER_MINUTE), ["symbol"]
    )
    bars_with_offsets = join_span_offsets(
        bars.join(entry_keys, ["symbol", "ts"], "left"),
        offsets,
        ["symbol"],
        MICROS_PER_MINUTE,
    )
    chunk_rows = max(CHUNK_ROWS, rules.holding_bars)
    return (
        apply_chunked_window(
            bars_with_offsets,
            ["symbol"],
            rules.holding_bars,
            with_held_bars,
            ahead=True,
            chunk_rows=chunk_rows,
        )
        .filter("entry_ts IS NOT NULL")
        .select(
            "symbol",
            "entry_ts",
            *aliased_columns(
                entry_price="open",
                long_exit=_exit_expr(1, rules),
                short_exit=_exit_expr(-1, rules),
            ),
        )
    )


def _exit_expr(side: int, rules: TradingRules) -> str:
    """Build SQL that exits at the first bar to hit the stop or target, else the last. Within a bar, the stop is assumed hit first."""
    stop_price, target_price = (
        f"open * {literal(1 + side * rate)}"
        for rate in (-rules.stop_loss, rules.take_profit)
    )
    worst_price, best_price = ("bar.low", "bar.high")[::side]

    def exit_struct(bar: str, price: str, reason: str) -> str:
        return f"named_struct('exit_ts', {bar}.ts, 'exit_price', {price}, 'exit_reason', {reason})"

    def stop_loss_case(price: str, fill_price: str) -> str:
        return f"WHEN {side} * ({price} - {stop_price}) <= {EPSILON} THEN {exit_struct('bar', fill_price, literal('stop_loss'))}"

    def take_profit_case(price: str, fill_price: str) -> str:
        return f"WHEN {side} * ({target_price} - {price}) <= {EPSILON} THEN {exit_struct('bar', fill_price, literal('take_profit'))}"

    gap_cases = [
        stop_loss_case("bar.open", "bar.open"),
        take_profit_case("bar.open", "bar.open"),
    ]
    cases = [
        *gap_cases,
        stop_loss_case(worst_price, stop_price),
        take_profit_case(best_price, target_price),
    ]
    triggered_exit = (
        f"get(array_compact(transform(held, bar -> CASE {' '.join(cases)} END)), 0)"
    )
    last_bar = "element_at(held, -1)"
    fallback_reason = (
        f"if(size(held) = {rules.holding_bars}, 'holding_period', 'end_of_data')"
    )
    return f"coalesce({triggered_exit}, {exit_struct(last_bar, f'{last_bar}.close', fallback_reason)})"
