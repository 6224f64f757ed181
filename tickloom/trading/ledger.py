"""Rebuild the position ledger from executions using the average-cost method.

Position quantity is a running sum. Given the quantity, the average entry price is a linear
recurrence, and realised PnL is another running sum. No symbol has to be processed in a single task.
"""

from pyspark.sql import DataFrame

from tickloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    exprs,
    aliased_columns,
)
from tickloom.operators.pointers import find_reachable_nodes
from tickloom.operators.recurrences import linear_step_expr, add_previous_state
from tickloom.operators.reuse import broadcast_if_small, materialize
from tickloom.operators.running import (
    MergeableAggregate,
    as_of_join,
    running,
    add_balanced_spans,
)
from tickloom.trading.records import COMMISSION, get_executions, signed_by_side

TRADE_ORDER = ("ts", "trade_id")

# Quantities are summed in two parts: the remainder modulo this unit as a decimal, and the whole units as a double.
# Both sums are independent of addition order, so a closed position returns to exactly zero, and neither overflows.
QUANTITY_SPLIT_UNIT = 2**30
REMAINDER_TYPE = "DECIMAL(25, 15)"
QUANTITY_TYPE = "DECIMAL(34, 15)"

# Positions within DUST of zero count as closed. Residuals within NOISE of zero are rounding error.
DUST = "0.000000001"
NOISE = "0.000000000001"


def book_trades(trades: DataFrame) -> DataFrame:
    """Return each execution with the resulting position, average entry price and ``profit`` net of fees."""
    executions = _with_quantities(get_executions(trades).filter("quantity > 0"))
    max_trades_per_symbol = executions.selectExpr(
        "coalesce(max(_place) + 1, 0)"
    ).first()[0]
    increases_position = "sign(held) = sign(bought)"
    reduces_position = "sign(held) = sign(position_quantity)"
    with_coefficients = executions.withColumns(
        exprs(
            _factor=f"""CASE WHEN position_quantity = 0 THEN 0D WHEN {increases_position} THEN held / position_quantity
                             WHEN {reduces_position} THEN 1D ELSE 0D END""",
            _term=f"""CASE WHEN position_quantity = 0 THEN 0D WHEN {increases_position} THEN bought / position_quantity * price
                           WHEN {reduces_position} THEN 0D ELSE price END""",
        )
    )
    realized_pnl = "if(sign(held) = -sign(bought), sign(held) * least(abs(held), abs(bought)) * (price - _state), 0D)"
    return add_previous_state(
        with_coefficients, ["symbol"], max_trades_per_symbol
    ).select(
        "trade_id",
        "symbol",
        "ts",
        "_span",
        "position_quantity",
        *aliased_columns(
            average_entry_price=linear_step_expr("_state", "_factor", "_term"),
            profit=f"{realized_pnl} - fee",
        ),
    )


def build_position_ledger(trades: DataFrame) -> DataFrame:
    """Return the position, average entry price and cumulative realised PnL after each execution."""
    booked = materialize(book_trades(trades))
    return _with_running_aggregates(
        booked, realized_pnl=MergeableAggregate("sum", "profit")
    ).drop("profit", "_span")


def _with_running_aggregates(
    df: DataFrame, frame: str = ROWS_THROUGH_CURRENT, **aggregates: MergeableAggregate
) -> DataFrame:
    return running(df, ["symbol"], "_span", TRADE_ORDER, frame=frame, **aggregates)


def _with_quantities(fills: DataFrame) -> DataFrame:
    """Index the trades and add the position before (``held``) and after (``position_quantity``) each one."""
    fills = fills.select(
        "trade_id",
        "symbol",
        "ts",
        "price",
        *aliased_columns(bought=signed_by_side("quantity"), fee=COMMISSION),
    )
    split_quantities = add_balanced_spans(fills, ["symbol"], TRADE_ORDER).withColumns(
        exprs(
            own_units=f"bought - bought % {QUANTITY_SPLIT_UNIT}",
            own_rest=f"coalesce(try_cast(bought % {QUANTITY_SPLIT_UNIT} AS {REMAINDER_TYPE}), 0)",
        )
    )
    prior_totals = _with_running_aggregates(
        split_quantities,
        ROWS_BEFORE_CURRENT,
        _place=MergeableAggregate("sum", "1L"),
        units=MergeableAggregate("sum", "own_units"),
        rest=MergeableAggregate("sum", "own_rest"),
    )
    df = materialize(
        prior_totals.fillna(0, ["_place", "rest"]).withColumns(
            exprs(units="coalesce(units, 0D)")
        )
    )
    post_trade_parts = (
        "units + own_units",
        f"CAST(rest AS {QUANTITY_TYPE}) + own_rest",
    )
    return _with_write_offs(
        df.withColumns(exprs(net=_exact_sum_expr(*post_trade_parts)))
    ).withColumns(
        exprs(
            held=_position_expr("units", "rest"),
            position_quantity=_position_expr(*post_trade_parts),
        )
    )


def _exact_sum_expr(units: str, remainder: str) -> str:
    """Build SQL that sums both parts as a decimal. It is null on overflow, which only happens far from zero."""
    return (
        f"(try_cast({units} AS {QUANTITY_TYPE}) + CAST({remainder} AS {QUANTITY_TYPE}))"
    )


def _position_expr(units: str, remainder: str) -> str:
    exact_quantity = f"({_exact_sum_expr(units, remainder)} - written_off)"
    return f"if(abs({exact_quantity}) <= {DUST}, 0D, coalesce(double({exact_quantity}), {units} + double({remainder})))"


def _with_write_offs(df: DataFrame) -> DataFrame:
    """Add ``written_off``: the residual quantity dropped at all earlier closing trades, which ``net`` still includes.

    Closing with a residual is rare, so only the affected symbols are searched for closing trades.
    """
    residual_symbols = broadcast_if_small(
        df.filter(f"abs(net) <= {DUST} AND abs(net) > {NOISE}")
        .select("symbol")
        .distinct()
    )
    zero_write_off = exprs(written_off=f"CAST(0 AS {QUANTITY_TYPE})")
    if residual_symbols.isEmpty():
        return df.withColumns(zero_write_off)
    affected = df.join(residual_symbols, "symbol", "left_semi")
    flagged = affected.join(
        _find_closing_trades(affected).withColumns(exprs(closed="TRUE")),
        ["symbol", "_place"],
        "left",
    )
    last_closing = MergeableAggregate("max", "if(closed, struct(_place, net), NULL)")
    with_last_closing = _with_running_aggregates(
        materialize(flagged), ROWS_BEFORE_CURRENT, closing=last_closing
    )
    adjusted = with_last_closing.withColumns(
        exprs(written_off="coalesce(closing.net, 0)")
    ).drop("closed", "closing")
    return (
        df.join(residual_symbols, "symbol", "left_anti")
        .withColumns(zero_write_off)
        .unionByName(materialize(adjusted))
    )


def _find_closing_trades(df: DataFrame) -> DataFrame:
    """Return the ``symbol`` and ``_place`` of each trade that closes its position.

    The next closing trade is the first whose ``net`` is within ``DUST`` of the previous one's. Sums are bucketed
    into bands of width ``DUST``. Only the latest trade in a band can still lack a successor, so each trade probes
    just three bands. Each closing shifts the zero point by at most ``DUST``, so most trades can be pruned up front.
    """
    near_zero = df.filter(f"abs(net) <= (_place + 1) * {DUST}").select(
        "symbol", "_place", "net"
    )
    start_nodes = near_zero.select(
        "symbol", *aliased_columns(_place="-1L", net=f"CAST(0 AS {QUANTITY_TYPE})")
    ).distinct()
    bucketed = materialize(
        near_zero.unionByName(start_nodes).withColumns(
            exprs(band=f"(net - pmod(net, {DUST})) div {DUST}")
        )
    )
    probes = bucketed.withColumns(exprs(band="explode(sequence(band - 1, band + 1))"))
    with_predecessor = as_of_join(
        probes,
        bucketed,
        ["symbol", "band"],
        probe_time="_place - 1",
        fact_time="_place",
        last="struct(_place, net)",
    )
    pointers = (
        with_predecessor.filter(f"abs(net - last.net) <= {DUST}")
        .select("symbol", *aliased_columns(successor="_place"), "last._place")
        .groupBy("symbol", "_place")
        .agg(*aliased_columns(_target="min(successor)"))
    )
    return find_reachable_nodes(start_nodes, pointers, ["symbol"], "_place")
