"""Queries that check candle data quality and system health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.analytics import check_quality, record_quality_trend
from tickloom.plans.snapshot import NOW
from tickloom.quality import audits, health, sessions
from tickloom.sources.store import Store
from tickloom.sources.tables import get_watchlist_symbols, read_table


def quality_report(
    spark: SparkSession, data_dir: str, *, interval: str = "1m", now: datetime = NOW
) -> DataFrame:
    """Check that each watchlist symbol's latest candles are present, unique, fresh and valid."""
    symbols = get_watchlist_symbols(read_table(spark, data_dir, "watchlists"))
    return check_quality(_read_candles(spark, data_dir), symbols, now, interval)


def health_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    market_closed: bool = False,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Run ten service-level checks on ticks, candles and features, and return the results with an overall status."""
    ticks = read_table(spark, data_dir, "market_ticks")
    features = read_table(spark, data_dir, "market_features")
    return health.run_health_checks(
        ticks, _read_candles(spark, data_dir), features, now, market_closed, start, end
    )


def session_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check candle counts, coverage, violations and latency per trading day and live interval."""
    return sessions.run_session_checks(
        read_table(spark, data_dir, "market_ticks"), _read_candles(spark, data_dir)
    )


def quality_trend(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Record hourly candle counts, violations and coverage to help detect gradual degradation."""
    return record_quality_trend(
        Store.scratch(spark), _read_candles(spark, data_dir), now
    ).drop("run_at")


def ohlc_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current candles with prices outside their high-low range or with negative volume."""
    return audits.find_bound_violations(_read_candles(spark, data_dir))


def candle_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated inserts of each candle key, classified as plain duplicates, revisions or version ties."""
    return audits.count_duplicate_keys(_read_candles(spark, data_dir))


def missing_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps in each candle series."""
    return audits.find_gaps(_read_candles(spark, data_dir))


def fallback_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the series for which analytics falls back to unreconciled candles or reads stale reconciled ones."""
    return audits.audit_source_selection(_read_candles(spark, data_dir))


def cross_interval_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each 5-minute candle against the 1-minute candles from the same source."""
    return audits.check_interval_consistency(_read_candles(spark, data_dir))


def _read_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_candles")
