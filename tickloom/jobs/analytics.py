"""Scheduled data quality and feature generation jobs."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.candles.reads import (
    IS_RECONCILED,
    get_latest_trusted_candles,
    filter_by_intervals,
    get_reconciled_bars,
)
from tickloom.features.backfill import (
    find_features_to_backfill,
    with_computed_at_columns,
)
from tickloom.features.indicators import HISTORY_BARS
from tickloom.features.live import build_feature_rows, compute_latest_indicators
from tickloom.functions.sql import exprs, literal, aliased_columns
from tickloom.market import CONTEXT_SYMBOLS, SERIES_KEY
from tickloom.operators.reuse import materialize
from tickloom.quality.report import (
    CANDLE_CHECK_LIMIT,
    DEFAULT_LIMITS,
    QualityLimits,
    check_symbols,
)
from tickloom.quality.trend import compute_hourly_counters
from tickloom.sources.datasets import Dataset
from tickloom.sources.store import Store
from tickloom.sources.tables import create_symbols_df, filter_symbols

logger = logging.getLogger(__name__)


class FeatureSettings(NamedTuple):
    """The feature lookback in bars, and whether to exclude series without reconciled candles."""

    history: int = HISTORY_BARS
    reconciled_only: bool = False


DEFAULT_SETTINGS = FeatureSettings()


class FeatureRunResult(NamedTuple):
    """The appended feature rows, their count, and the symbols that fell back to unreconciled candles."""

    features: DataFrame
    written: int
    fallback_symbols: DataFrame


class FeatureBackfillResult(NamedTuple):
    """The appended rows with their ``reason``, their count, and the series skipped for having no reconciled candles."""

    features: DataFrame
    written: int
    left_out: DataFrame


def check_quality(
    candles: DataFrame,
    symbols: DataFrame,
    now: datetime,
    interval: str = "1m",
    limits: QualityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the quality report for the given symbols. Other symbols are filtered out before candles are ranked."""
    latest_candles = get_latest_trusted_candles(
        filter_symbols(filter_by_intervals(candles, [interval]), symbols),
        CANDLE_CHECK_LIMIT,
    )
    return check_symbols(latest_candles, symbols, now, limits)


def record_quality(
    store: Store,
    candles: DataFrame,
    symbols: DataFrame,
    now: datetime,
    interval: str = "1m",
    limits: QualityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the quality checks and append the results to the report table. Failed checks are recorded, not raised."""
    return _record_quality(
        store, check_quality(candles, symbols, now, interval, limits), now, interval
    )


def generate_features(
    store: Store,
    candles: DataFrame,
    now: datetime,
    symbols: DataFrame | None = None,
    interval: str = "1m",
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> FeatureRunResult:
    """Append the features for each symbol's latest candle to the feature table, and record all fallbacks."""
    latest_candles = get_latest_trusted_candles(
        _filter_symbols_with_context(filter_by_intervals(candles, [interval]), symbols),
        settings.history,
    )
    return _generate_features(store, latest_candles, symbols, now, settings)


def run_hourly_analytics(
    store: Store,
    candles: DataFrame,
    symbols: DataFrame,
    now: datetime,
    interval: str = "1m",
    limits: QualityLimits = DEFAULT_LIMITS,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Record the quality report, then generate features even if checks failed. Returns one row per symbol.

    The candles are read once, so both steps use the same snapshot.
    """
    input_candles = _filter_symbols_with_context(
        filter_by_intervals(candles, [interval]), symbols
    )
    latest_candles = materialize(
        get_latest_trusted_candles(
            input_candles, max(CANDLE_CHECK_LIMIT, settings.history)
        )
    )
    check_results = check_symbols(
        latest_candles.filter(f"recency <= {CANDLE_CHECK_LIMIT}"), symbols, now, limits
    )
    report = _record_quality(store, check_results, now, interval)
    features = _generate_features(
        store, latest_candles, symbols, now, settings
    ).features
    feature_counts = features.groupBy("symbol").agg(
        *aliased_columns(written="count(*)")
    )
    return report.join(feature_counts, "symbol", "left").select(
        "symbol",
        "all_passed",
        *aliased_columns(features_written="coalesce(written, 0)"),
    )


def backfill_features(
    store: Store,
    candles: DataFrame,
    now: datetime,
    symbols: DataFrame | None = None,
    intervals: Sequence[str] | None = None,
    history_bars: int = HISTORY_BARS,
) -> FeatureBackfillResult:
    """Backfill missing or stale features for all reconciled candles. Idempotent: a rerun appends nothing."""
    input_candles = _filter_symbols_with_context(
        candles if intervals is None else filter_by_intervals(candles, intervals),
        symbols,
    )
    reconciled_bars = get_reconciled_bars(input_candles).drop(
        "event_id", "source", "reconciliation_status"
    )
    bars = materialize(with_computed_at_columns(reconciled_bars, store.features.read()))
    new_features = materialize(
        find_features_to_backfill(
            filter_symbols(bars, symbols), bars, now, history_bars
        )
    )
    series = filter_symbols(
        input_candles.groupBy(*SERIES_KEY).agg(
            *aliased_columns(usable=f"bool_or({IS_RECONCILED})")
        ),
        symbols,
    )
    result = FeatureBackfillResult(
        new_features,
        new_features.count(),
        materialize(series.filter("NOT usable").select(*SERIES_KEY)),
    )
    if result.written:
        store.features.append(new_features, materialized=True)
    logger.info("wrote %d features", result.written)
    _record_unreconciled(store, result.left_out, now, "left out")
    return result


def unreconciled_series(store: Store) -> Dataset:
    """Return the audit dataset of series that had no reconciled candles in a feature job, and how each was handled."""
    schema = {
        "symbol": "string",
        "bar_interval": "string",
        "treatment": "string",
        "run_at": "timestamp",
    }
    return Dataset(store.spark, f"{store.root}/tables/unreconciled_series", schema)


def record_quality_trend(store: Store, candles: DataFrame, now: datetime) -> DataFrame:
    """Upsert the hourly quality counters with the run timestamp, and return the full metrics table."""
    counters = compute_hourly_counters(candles).withColumns(exprs(run_at=literal(now)))
    table = store.table(
        "quality_metrics", dict(counters.dtypes), ["bar_interval", "hour_start"]
    )
    table.upsert(counters)
    return table.read()


def _filter_symbols_with_context(
    candles: DataFrame, symbols: DataFrame | None
) -> DataFrame:
    """Filter candles to the given symbols, always including the context symbols."""
    required_symbols = (
        None
        if symbols is None
        else symbols.unionByName(
            create_symbols_df(candles.sparkSession, CONTEXT_SYMBOLS)
        )
    )
    return filter_symbols(candles, required_symbols)


def _record_quality(
    store: Store, check_results: DataFrame, now: datetime, interval: str
) -> DataFrame:
    report = materialize(check_results)
    report_with_metadata = report.withColumns(
        exprs(bar_interval=literal(interval), checked_at=literal(now))
    )
    store.log(
        "quality_reports", dict(report_with_metadata.dtypes), "checked_at"
    ).append(report_with_metadata)
    checked_count, failed_count = report.selectExpr(
        "count(*)", "count_if(NOT all_passed)"
    ).first()
    logger.log(
        logging.WARNING if failed_count else logging.INFO,
        "%d of %d symbols failed a check",
        failed_count,
        checked_count,
    )
    return report


def _generate_features(
    store: Store,
    latest_candles: DataFrame,
    symbols: DataFrame | None,
    now: datetime,
    settings: FeatureSettings,
) -> FeatureRunResult:
    eligible_candles = (
        latest_candles.filter("NOT fallback")
        if settings.reconciled_only
        else latest_candles
    )
    indicators = materialize(
        compute_latest_indicators(eligible_candles, settings.history)
    )
    target_indicators = filter_symbols(indicators, symbols)
    features = build_feature_rows(target_indicators, indicators, now)
    store.features.append(features)

    result = FeatureRunResult(
        features,
        features.count(),
        target_indicators.filter("fallback").select("symbol"),
    )
    logger.info("wrote %d features", result.written)
    _record_unreconciled(
        store, target_indicators.filter("fallback"), now, "computed from official ones"
    )
    return result


def _record_unreconciled(
    store: Store, series: DataFrame, now: datetime, treatment: str
) -> None:
    if count := series.count():
        audit_dataset = unreconciled_series(store)
        audit_dataset.append(
            series.withColumns(exprs(treatment=literal(treatment), run_at=literal(now)))
        )
        logger.warning(
            "%d series have no reconciled candles and were %s; see %s",
            count,
            treatment,
            audit_dataset.path,
        )
