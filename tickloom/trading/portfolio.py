"""Portfolio valuation: mark-to-market, exposure over time and daily PnL by strategy."""

from pyspark.sql import DataFrame

from tickloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    exprs,
    is_finite,
    literal,
    aliased_columns,
    window_spec,
)
from tickloom.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, floor_time, slot
from tickloom.market import SNAPSHOT_VERSION_COLUMNS
from tickloom.operators.ranking import latest_per_key
from tickloom.operators.reuse import materialize
from tickloom.operators.running import MergeableAggregate, running
from tickloom.ticks.prices import TICK_ORDER_STRUCT
from tickloom.trading.records import (
    COMMISSION,
    get_current_orders,
    get_current_positions,
    get_executions,
    signed_by_side,
)

# Exposure is a running sum of deltas, which must cancel exactly. To fit values of any size in a decimal,
# each magnitude band is scaled down and summed separately. Nearly all values are in the lowest band.
AMOUNT_TYPE = "DECIMAL(25, 15)"
BAND_BITS = 30


def mark_to_market(positions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Value open positions at the latest price no older than their snapshot, and add their share of gross exposure."""
    latest_ticks = (
        ticks.filter("price > 0")
        .groupBy("symbol")
        .agg(*aliased_columns(tick=f"max({TICK_ORDER_STRUCT})"))
    )
    marked = materialize(
        get_current_positions(positions)
        .filter("quantity <> 0")
        .join(latest_ticks, "symbol", "left")
        .select(
            "symbol",
            "quantity",
            *aliased_columns(
                mark_price="if(tick.ts >= updated_at, tick.price, current_price)",
                marked_at="greatest(tick.ts, updated_at)",
                market_value="quantity * mark_price",
                unrealized_pnl="quantity * (mark_price - average_entry_price)",
            ),
        )
    )
    gross_exposure = marked.selectExpr("sum(abs(market_value))").scalar()
    exposure_share = exprs(exposure_share="try_divide(abs(market_value), gross)")
    return (
        marked.withColumn("gross", gross_exposure)
        .withColumns(exposure_share)
        .drop("gross")
    )


def compute_exposure_over_time(
    positions: DataFrame, period: int = MICROS_PER_MINUTE
) -> DataFrame:
    """Compute portfolio exposure at the end of each period that has a snapshot. ``period`` must be at most a day.

    Each snapshot contributes its delta from the symbol's previous one, so inactive symbols need not be
    forward-filled into every period. Exposures are NaN while any position's value is NaN or infinite.
    """
    market_value = "(quantity * current_price)"
    band_expr = f"if({is_finite(market_value)}, int(log2(greatest(abs({market_value}), 1D)) / {BAND_BITS}), NULL)"
    bands = sorted(positions.selectExpr(f"collect_set({band_expr})").first()[0] or [0])
    scales = {band: literal(2.0 ** (BAND_BITS * band)) for band in bands}
    measures = {
        "open_positions": "bigint(quantity <> 0)",
        "unvalued": f"bigint(quantity <> 0 AND {band_expr} IS NULL)",
    }
    for band, scale in scales.items():
        for side, sign in (("long", ""), ("short", "-")):
            scaled_value = f"if({sign}quantity > 0 AND {band_expr} = {band}, {sign}{market_value} / {scale}, 0D)"
            measures[f"{side}_{band}"] = f"CAST({scaled_value} AS {AMOUNT_TYPE})"
    day = slot("period_start", MICROS_PER_DAY)
    closing_snapshots = latest_per_key(
        positions.withColumns(exprs(period_start=floor_time("updated_at", period))),
        ["symbol", "period_start"],
        SNAPSHOT_VERSION_COLUMNS,
    ).select("symbol", "period_start", *aliased_columns(**measures))
    previous_snapshot = MergeableAggregate(
        "max", f"struct(period_start, {', '.join(measures)})"
    )
    deltas = (
        running(
            closing_snapshots,
            ["symbol"],
            day,
            ["period_start"],
            frame=ROWS_BEFORE_CURRENT,
            previous=previous_snapshot,
        )
        .groupBy("period_start")
        .agg(
            *aliased_columns(
                **{
                    measure: f"sum({measure} - coalesce(previous.{measure}, 0))"
                    for measure in measures
                }
            )
        )
    )
    running_totals = running(
        deltas,
        [],
        day,
        ["period_start"],
        **{measure: MergeableAggregate("sum", measure) for measure in measures},
    )
    exposure_templates = {
        "long_exposure": "long_{0}",
        "short_exposure": "short_{0}",
        "gross_exposure": "long_{0} + short_{0}",
        "net_exposure": "long_{0} - short_{0}",
    }

    def sum_across_bands(template: str) -> str:
        summed = " + ".join(
            f"double({template.format(band)}) * {scale}"
            for band, scale in scales.items()
        )
        return f"if(unvalued = 0, {summed}, double('NaN'))"

    exposure_exprs = {
        name: sum_across_bands(template)
        for name, template in exposure_templates.items()
    }
    return running_totals.select(
        "period_start", "open_positions", *aliased_columns(**exposure_exprs)
    )


def compute_daily_pnl(
    trades: DataFrame, orders: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute each strategy's equity, PnL and drawdown for every trading date from its first trade onward."""
    daily_activity = materialize(
        get_executions(trades)
        .join(
            get_current_orders(orders).select("order_id", "strategy"),
            "order_id",
            "left",
        )
        .withColumns(
            exprs(
                strategy="coalesce(strategy, '')",
                day=slot("ts", MICROS_PER_DAY),
                bought=signed_by_side("quantity"),
            )
        )
        .groupBy("strategy", "symbol", "day")
        .agg(
            *aliased_columns(
                trades="count(*)",
                held="sum(bought)",
                cost="sum(bought * price)",
                fees=f"sum({COMMISSION})",
            )
        )
    )
    holding_key = ["strategy", "symbol"]
    cumulative_window = f"{window_spec(holding_key, ['day'])} {ROWS_THROUGH_CURRENT}"
    holdings = daily_activity.withColumns(
        exprs(
            **{
                name: f"sum({name}) OVER ({cumulative_window})"
                for name in ("held", "cost", "fees")
            }
        )
    )
    mark_prices = (
        ticks.filter("price > 0")
        .groupBy("symbol", *aliased_columns(day=slot("ts", MICROS_PER_DAY)))
        .agg(*aliased_columns(mark=f"max({TICK_ORDER_STRUCT}).price"))
    )
    equity = (
        _forward_fill_trading_days(holdings, holding_key, daily_activity)
        .withColumns(exprs(trades="if(day = trading_day, trades, 0)"))
        .join(
            _forward_fill_trading_days(mark_prices, ["symbol"], daily_activity).drop(
                "day"
            ),
            ["symbol", "trading_day"],
            "left",
        )
        .groupBy(
            "strategy",
            *aliased_columns(trade_date="date_from_unix_date(int(trading_day))"),
        )
        .agg(
            *aliased_columns(
                trade_count="sum(trades)",
                equity="sum(coalesce(held * mark - cost, 0D) - fees)",
            )
        )
    )
    date_window = window_spec(["strategy"], ["trade_date"])
    return equity.withColumns(
        exprs(
            pnl=f"equity - lag(equity, 1, 0D) OVER ({date_window})",
            drawdown=f"greatest(max(equity) OVER ({date_window} {ROWS_THROUGH_CURRENT}), 0D) - equity",
        )
    )


def _forward_fill_trading_days(
    daily_df: DataFrame, keys: list[str], daily_activity: DataFrame
) -> DataFrame:
    """Forward-fill each daily row across the trading days until the key's next row.

    The calendar is a single array with one entry per date, so its size does not depend on data volume.
    """
    calendar = daily_activity.selectExpr("collect_set(day)").scalar()
    trading_days = "explode(filter(calendar, other -> other >= day AND (other < next_day) IS NOT FALSE))"
    return (
        daily_df.withColumns(
            exprs(next_day=f"lead(day) OVER ({window_spec(keys, ['day'])})")
        )
        .withColumn("calendar", calendar)
        .withColumns(exprs(trading_day=trading_days))
        .drop("calendar", "next_day")
    )
