"""Signal evaluation: forward returns per signal and performance metrics per strategy."""

from pyspark.sql import DataFrame

from tickloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    exprs,
    aliased_columns,
    window_spec,
)
from tickloom.market import SERIES_KEY
from tickloom.operators.chunks import apply_chunked_window
from tickloom.operators.running import as_of_join, add_balanced_spans
from tickloom.trading.records import get_directional_signals, signed_by_side

HOLDING_BARS = 5


def compute_forward_returns(
    signals: DataFrame, minute_bars: DataFrame, holding_bars: int = HOLDING_BARS
) -> DataFrame:
    """Compute each directional signal's return from the next bar's open to the close of the last bar held."""

    def with_exit_price(bars: DataFrame, series_window: str) -> DataFrame:
        return bars.withColumns(
            exprs(exit_price=f"lead(close, {holding_bars - 1}) OVER ({series_window})")
        )

    entries = apply_chunked_window(
        minute_bars, SERIES_KEY, holding_bars, with_exit_price, ahead=True
    )
    directional_signals = get_directional_signals(signals)
    signals_with_entry = as_of_join(
        directional_signals,
        entries,
        ["symbol"],
        forward=True,
        entry="struct(ts AS entry_ts, open AS entry_price, exit_price)",
    )
    signed_return = signed_by_side("exit_price / entry_price - 1", "signal")
    return signals_with_entry.select(
        *directional_signals.columns, "entry.*"
    ).withColumns(exprs(forward_return=f"if(entry_price > 0, {signed_return}, NULL)"))


def build_scorecard(returns: DataFrame) -> DataFrame:
    """Compute the win rate, mean return, Sharpe ratio and maximum drawdown of each strategy's forward returns.

    The cumulative return curve is computed within equal-sized spans, whose summaries are then merged in order.
    """
    span_summaries = _summarise_spans(
        returns.filter("entry_price > 0 AND exit_price > 0")
    )
    prior_spans_window = f"{window_spec(['strategy'], ['_span'])} {ROWS_BEFORE_CURRENT}"
    strategy_window = window_spec(["strategy"])
    sum_of_squares = (
        "sum(signals * (variance + pow(total / signals - overall_mean, 2)))"
    )
    stddev = f"sqrt(try_divide({sum_of_squares}, sum(signals) - 1))"
    return (
        span_summaries.withColumns(
            exprs(
                opening=f"coalesce(sum(total) OVER ({prior_spans_window}), 0D)",
                overall_mean=f"sum(total) OVER ({strategy_window}) / sum(signals) OVER ({strategy_window})",
            )
        )
        .withColumns(
            exprs(
                earlier_peak=f"greatest(max(opening + peak) OVER ({prior_spans_window}), 0D)"
            )
        )
        .groupBy("strategy")
        .agg(
            *aliased_columns(
                signal_count="sum(signals)",
                win_rate="sum(wins) / sum(signals)",
                mean_return="max(overall_mean)",
                sharpe=f"if(min(worst) < max(best), try_divide(max(overall_mean), {stddev}), NULL)",
                max_drawdown="greatest(max(inner_drawdown), max(earlier_peak - (opening + trough)))",
            )
        )
    )


def _summarise_spans(returns: DataFrame) -> DataFrame:
    order_by = ["ts", "event_id"]
    cumulative_window = (
        f"{window_spec(['strategy', '_span'], order_by)} {ROWS_THROUGH_CURRENT}"
    )
    return (
        add_balanced_spans(
            returns.select("strategy", *order_by, "forward_return"),
            ["strategy"],
            order_by,
        )
        .withColumns(exprs(curve=f"sum(forward_return) OVER ({cumulative_window})"))
        .withColumns(exprs(fall=f"max(curve) OVER ({cumulative_window}) - curve"))
        .groupBy("strategy", "_span")
        .agg(
            *aliased_columns(
                signals="count(*)",
                wins="count_if(forward_return > 0)",
                total="sum(forward_return)",
                variance="var_pop(forward_return)",
                worst="min(forward_return)",
                best="max(forward_return)",
                peak="max(curve)",
                trough="min(curve)",
                inner_drawdown="max(fall)",
            )
        )
    )
