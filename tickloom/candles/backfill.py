"""Resolve backfill requests, plan their fetches and select the bars they cover."""

from pyspark.sql import DataFrame

from tickloom.candles.vendor import get_final_bars
from tickloom.functions.sql import exprs, lookup, aliased_columns, is_in
from tickloom.functions.symbols import parse_symbol_list
from tickloom.functions.times import (
    MICROS_PER_DAY,
    interval_length,
    parse_timestamp,
    add_micros,
    slot,
)
from tickloom.market import BAR_KEY, INTERVAL_MINUTES, SERIES_KEY
from tickloom.operators.reuse import evaluate_once
from tickloom.operators.running import MergeableAggregate, running

# Maximum days of history the vendor returns per fetch, by interval.
FETCH_LIMIT_DAYS = {"1m": 7, "5m": 30, "15m": 30, "30m": 30, "1h": 300, "1d": 3650}
DEFAULT_FETCH_LIMIT_DAYS = 7

# Source columns for a request's symbols, in order of precedence.
SYMBOL_ORIGINS = {
    "param": "symbols_param",
    "variable": "symbols_variable",
    "default": "symbols_default",
}

SWEEP_BUCKET = slot("ts", f"240 * {interval_length()}")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and parse the dates. ``refusal`` holds the rejection reason, or null for a valid request."""
    symbol_candidates = ", ".join(
        f"nullif({column}, '')" for column in SYMBOL_ORIGINS.values()
    )
    origin_cases = " ".join(
        f"WHEN {column} <> '' THEN '{origin}'"
        for origin, column in SYMBOL_ORIGINS.items()
    )
    refusal_expr = f"""CASE WHEN range_start IS NULL THEN 'the start is missing or unreadable'
                       WHEN range_end IS NULL THEN 'the end is unreadable'
                       WHEN range_end <= range_start THEN 'the end is not after the start'
                       WHEN NOT {is_in("bar_interval", INTERVAL_MINUTES)} THEN 'the interval is unknown' END"""
    parsed_requests = evaluate_once(
        requests,
        range_start=parse_timestamp("start_date"),
        range_end=f"if(end_date <> '', {parse_timestamp('end_date')}, requested_at)",
    )
    return parsed_requests.select(
        "request_id",
        "range_start",
        "range_end",
        *aliased_columns(
            symbols=parse_symbol_list(f"coalesce({symbol_candidates})"),
            origin=f"CASE {origin_cases} END",
            bar_interval="coalesce(bar_interval, '1m')",
        ),
    ).withColumns(exprs(refusal=refusal_expr))


def explode_requested_symbols(
    requests: DataFrame, fetched_bars: DataFrame
) -> DataFrame:
    """Return one row per entry in each request's symbol list, with its position and a ``has_bars`` flag."""
    requested_symbols = resolve_requests(requests).selectExpr(
        "request_id", "origin", "posexplode(symbols) AS (place, symbol)"
    )
    fetched_symbols = (
        fetched_bars.select("symbol").distinct().withColumns(exprs(landed="TRUE"))
    )
    return requested_symbols.join(fetched_symbols, "symbol", "left").select(
        "request_id",
        *aliased_columns(
            ordinal="place + 1",
            symbol="symbol",
            origin="origin",
            has_bars="landed IS TRUE",
        ),
    )


def plan_fetch_chunks(requests: DataFrame) -> DataFrame:
    """Split each request's time range, per symbol, into consecutive chunks within the vendor's fetch limit."""
    chunk_micros = f"({lookup('bar_interval', FETCH_LIMIT_DAYS, DEFAULT_FETCH_LIMIT_DAYS)} * {MICROS_PER_DAY})"
    chunk_starts = f"explode(sequence(unix_micros(range_start), unix_micros(range_end) - 1, {chunk_micros}))"
    return (
        _explode_symbols(resolve_requests(requests).filter("range_end > range_start"))
        .withColumns(exprs(chunk_start=chunk_starts))
        .withColumns(exprs(chunk_start="timestamp_micros(chunk_start)"))
        .select(
            "request_id",
            "symbol",
            "chunk_start",
            *aliased_columns(
                chunk_end=f"least({add_micros('chunk_start', chunk_micros)}, range_end)"
            ),
            "bar_interval",
        )
    )


def with_bar_counts(chunks: DataFrame, fetched_bars: DataFrame) -> DataFrame:
    """Add ``bar_count``, the number of distinct fetched bars in each chunk.

    The count is the difference between the cumulative bar counts at the chunk's end and start, so
    overlapping requests cost no more than disjoint ones.
    """
    bar_keys = (
        evaluate_once(fetched_bars, ts=parse_timestamp("bar_time"))
        .filter("ts IS NOT NULL")
        .select(*BAR_KEY)
        .distinct()
    )
    boundaries = chunks.selectExpr(
        "*", "stack(2, chunk_start, -1, chunk_end, 1) AS (ts, _side)"
    )
    timeline = boundaries.unionByName(bar_keys, allowMissingColumns=True)
    cumulative_counts = running(
        timeline,
        SERIES_KEY,
        SWEEP_BUCKET,
        ["ts", "_side NULLS LAST"],
        _bars=MergeableAggregate("sum", "nvl2(_side, 0L, 1L)"),
    )
    return (
        cumulative_counts.filter("_side IS NOT NULL")
        .groupBy(*chunks.columns)
        .agg(*aliased_columns(bar_count="sum(_side * _bars)"))
    )


def get_requested_bars(requests: DataFrame, fetched_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar covered by a valid request, with ``valid`` and ``request_count``.

    A sweep line counts the open request ranges in each series, avoiding a range join between bars and requests.
    """
    range_deltas = (
        _explode_symbols(resolve_requests(requests).filter("refusal IS NULL"))
        .selectExpr(
            *SERIES_KEY, "stack(2, range_start, 1, range_end, -1) AS (ts, _change)"
        )
        .groupBy(*BAR_KEY)
        .agg(*aliased_columns(_change="sum(_change)"))
    )
    timeline = get_final_bars(fetched_bars).unionByName(
        range_deltas, allowMissingColumns=True
    )
    with_request_counts = running(
        timeline,
        SERIES_KEY,
        SWEEP_BUCKET,
        ["ts", "_change NULLS LAST"],
        request_count=MergeableAggregate("sum", "_change"),
    )
    return with_request_counts.filter("_change IS NULL AND request_count > 0").drop(
        "_change"
    )


def _explode_symbols(resolved_requests: DataFrame) -> DataFrame:
    return resolved_requests.withColumns(
        exprs(symbol="explode(array_distinct(symbols))")
    ).drop("symbols")
