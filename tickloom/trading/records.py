"""Deduplicated and current-state views of the append-only trading tables."""

from pyspark.sql import DataFrame

from tickloom.functions.sql import is_in
from tickloom.market import SIDES, SNAPSHOT_VERSION_COLUMNS
from tickloom.operators.ranking import latest_per_key, top_n_per_key
from tickloom.schemas import TRADES

STATUS_VERSION_ORDER = ("ts", "ingest_seq")

COMMISSION = "coalesce(commission, 0D)"


def signed_by_side(value: str, side: str = "side") -> str:
    """Build SQL that negates ``value`` when the side is SELL."""
    return f"if({side} = 'SELL', -({value}), {value})"


def get_directional_signals(signals: DataFrame) -> DataFrame:
    """Return deduplicated BUY and SELL signals. Rows that share an id are identical."""
    columns = ("event_id", "symbol", "strategy", "ts", "signal", "confidence", "price")
    return signals.filter(is_in("signal", SIDES)).select(*columns).distinct()


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Remove duplicate trades. Rows that share an id are identical apart from an archive's message metadata."""
    return trades.select(*TRADES).distinct()


def get_executions(trades: DataFrame) -> DataFrame:
    """Return deduplicated BUY and SELL trades."""
    return deduplicate_trades(trades.filter(is_in("side", SIDES)))


def get_current_orders(orders: DataFrame) -> DataFrame:
    """Return the latest status row for each order."""
    return latest_per_key(orders, ["order_id"], STATUS_VERSION_ORDER)


def get_order_submissions(orders: DataFrame) -> DataFrame:
    """Return the earliest status row for each order."""
    return top_n_per_key(orders, ["order_id"], STATUS_VERSION_ORDER, 1, "_rank").drop(
        "_rank"
    )


def get_current_positions(positions: DataFrame) -> DataFrame:
    """Return the latest position snapshot for each symbol."""
    return latest_per_key(positions, ["symbol"], SNAPSHOT_VERSION_COLUMNS).drop(
        "ingest_seq"
    )
