"""Normalize bars fetched from the vendor's history service into candles."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.candles.reads import filter_by_intervals
from tickloom.functions.sql import exprs, is_finite, literal
from tickloom.functions.symbols import event_id
from tickloom.functions.times import interval_length, parse_timestamp, add_micros
from tickloom.market import BAR_KEY, CANDLE_COLUMNS, OFFICIAL, OHLCV
from tickloom.messages.formats import CANDLE_FORMAT, conforms_to_format
from tickloom.operators.ranking import latest_per_key
from tickloom.operators.reuse import evaluate_once

BAR_COLUMNS = ("bar_id", *CANDLE_COLUMNS, "created_at")
DEFAULT_OVERLAP = timedelta(minutes=5)


def normalized_bars(fetched_bars: DataFrame) -> DataFrame:
    """Convert every fetched row to a candle with a ``valid`` flag. Non-finite numbers become null."""
    return _to_validated_candles(_with_parsed_timestamps(fetched_bars))


def get_final_bars(fetched_bars: DataFrame, key_filter: str = "TRUE") -> DataFrame:
    """Return the latest version of each bar whose key matches ``key_filter``, as a candle with a ``valid`` flag.

    An invalid latest version does not fall back to an earlier one, which the vendor has superseded.
    """
    parsed_bars = (
        _with_parsed_timestamps(fetched_bars)
        .filter("ts IS NOT NULL")
        .filter(key_filter)
    )
    return _to_validated_candles(
        latest_per_key(parsed_bars, BAR_KEY, ("fetched_at", "bar_id"))
    )


def get_recent_bars(
    fetched_bars: DataFrame,
    intervals: Sequence[str],
    now: datetime,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> DataFrame:
    """Return the bars that started before ``now`` by at most one interval plus ``overlap``."""
    lower_bound = add_micros(literal(now - overlap), f"-{interval_length()}")
    return get_final_bars(
        filter_by_intervals(fetched_bars, intervals),
        f"ts >= {lower_bound} AND ts < {literal(now)}",
    )


def _with_parsed_timestamps(fetched_bars: DataFrame) -> DataFrame:
    return evaluate_once(fetched_bars, ts=parse_timestamp("bar_time"))


def _to_validated_candles(bars: DataFrame) -> DataFrame:
    finite_ohlcv = {
        column: f"if({is_finite(column)}, {column}, NULL)" for column in OHLCV
    }
    candles = bars.withColumns(
        exprs(
            event_id=event_id(),
            source=literal(OFFICIAL),
            created_at="fetched_at",
            **finite_ohlcv,
        )
    )
    return candles.select(*BAR_COLUMNS).withColumns(
        exprs(valid=conforms_to_format(CANDLE_FORMAT, BAR_COLUMNS))
    )
