"""Read helpers for the versioned candle table, which holds every version of every candle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, literal, aliased_columns, is_in, window_spec
from tickloom.functions.times import interval_length
from tickloom.market import (
    BAR_KEY,
    CANDLE_KEY,
    CANDLE_VERSION_COLUMNS,
    OFFICIAL,
    RECONCILED,
    SERIES_KEY,
    SOURCE_SERIES_KEY,
)
from tickloom.operators.chunks import (
    join_span_offsets,
    ordinal,
    add_span_offsets,
    compute_span_sizes,
)
from tickloom.operators.ranking import latest_per_key, top_n_per_key
from tickloom.sources.datasets import filter_time_range

IS_OFFICIAL = f"source = {literal(OFFICIAL)}"
IS_RECONCILED = f"source = {literal(RECONCILED)}"


def get_version_columns(candles: DataFrame) -> list[str]:
    """Return the version-ordering columns present in ``candles``."""
    return [column for column in CANDLE_VERSION_COLUMNS if column in candles.columns]


def filter_by_intervals(candles: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Filter candles to the given intervals."""
    return candles.filter(is_in("bar_interval", intervals))


def get_current_candles(
    candles: DataFrame, key_columns: Sequence[str] = CANDLE_KEY
) -> DataFrame:
    """Deduplicate candles to the latest version per key. The result is partitioned by ``key_columns``."""
    return latest_per_key(candles, key_columns, get_version_columns(candles))


def get_latest_candles(candles: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` current candles per symbol, interval and source, ranked in ``recency``."""
    return _rank_latest_candles(candles, _compute_span_offsets(candles), limit)


def get_candles_between(
    candles: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return all current candles with ``start <= ts < end``, numbered oldest first in ``ordinal``."""
    candles_in_range = filter_time_range(candles, start, end)
    return _locate_current_candles(
        candles_in_range, _compute_span_offsets(candles_in_range)
    ).select(*candles.columns, *aliased_columns(ordinal=ordinal(SOURCE_SERIES_KEY)))


def get_latest_trusted_candles(candles: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` candles from each series' trusted source; ``fallback`` flags unreconciled ones.

    A series uses its reconciled candles if it has any, and otherwise falls back to the official
    ones. The two sources are never mixed, and calculated candles are never used on their own.
    """
    candidates = _filter_trusted_sources(candles)
    return _rank_latest_candles(
        candidates, _compute_trusted_span_offsets(candidates), limit
    ).withColumns(exprs(fallback=IS_OFFICIAL))


def get_trusted_bars(
    candles: DataFrame, key_columns: Sequence[str] = CANDLE_KEY
) -> DataFrame:
    """Return the full history of each series' trusted source, with span offsets for ``operators.chunks``."""
    candidates = _filter_trusted_sources(candles)
    return _locate_current_candles(
        candidates, _compute_trusted_span_offsets(candidates), key_columns
    )


def get_reconciled_bars(candles: DataFrame) -> DataFrame:
    """Like ``get_trusted_bars``, but without falling back to official candles.

    With a single source, ``BAR_KEY`` identifies a candle, so a join on it reuses the deduplication shuffle.
    """
    return get_trusted_bars(candles.filter(IS_RECONCILED), BAR_KEY)


def get_trusted_minute_bars(candles: DataFrame) -> DataFrame:
    """Return the trusted 1-minute bars."""
    return get_trusted_bars(filter_by_intervals(candles, ["1m"]))


def _filter_trusted_sources(candles: DataFrame) -> DataFrame:
    return candles.filter(is_in("source", (RECONCILED, OFFICIAL)))


def _compute_span_offsets(candles: DataFrame) -> DataFrame:
    return add_span_offsets(
        compute_span_sizes(candles, SOURCE_SERIES_KEY, interval_length()),
        SOURCE_SERIES_KEY,
    )


def _compute_trusted_span_offsets(candles: DataFrame) -> DataFrame:
    has_reconciled = f"bool_or({IS_RECONCILED}) OVER ({window_spec(SERIES_KEY)})"
    span_sizes = compute_span_sizes(candles, SOURCE_SERIES_KEY, interval_length())
    trusted_spans = span_sizes.withColumns(
        exprs(trusted=f"({IS_RECONCILED}) = {has_reconciled}")
    ).filter("trusted")
    return add_span_offsets(trusted_spans.drop("trusted"), SOURCE_SERIES_KEY)


def _locate_current_candles(
    candles: DataFrame, span_offsets: DataFrame, key_columns: Sequence[str] = CANDLE_KEY
) -> DataFrame:
    return get_current_candles(
        join_span_offsets(candles, span_offsets, SOURCE_SERIES_KEY, interval_length()),
        key_columns,
    )


def _rank_latest_candles(
    candles: DataFrame, span_offsets: DataFrame, limit: int
) -> DataFrame:
    """Deduplicate and rank only the last few spans of each series, to avoid shuffling its full history."""
    recent_candles = _locate_current_candles(
        candles, span_offsets.filter(f"_rows_after < {limit}")
    ).select(*candles.columns)
    return top_n_per_key(recent_candles, SOURCE_SERIES_KEY, ["ts DESC"], limit)
