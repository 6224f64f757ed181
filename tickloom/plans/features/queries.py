"""Queries that compute, serve and audit features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.candles.reads import get_trusted_bars, get_trusted_minute_bars
from tickloom.features import context, indicators, profiling, serving
from tickloom.features.history import compute_indicator_history, macd
from tickloom.jobs import analytics, chains
from tickloom.plans.snapshot import NOW
from tickloom.sources.store import Store
from tickloom.sources.tables import get_watchlist_symbols, read_table, stream_table


def feature_generation(
    spark: SparkSession, data_dir: str, *, interval: str = "1m", now: datetime = NOW
) -> DataFrame:
    """Compute the 15 features for each symbol's latest candle, append them to a feature table and return them."""
    return analytics.generate_features(
        Store.scratch(spark), _read_candles(spark, data_dir), now, interval=interval
    ).features


def feature_store_backfill(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Backfill a copy of the feature table from reconciled candles and return the added rows."""
    store = Store.scratch(spark)
    store.features.append(_read_features(spark, data_dir))
    return analytics.backfill_features(
        store, _read_candles(spark, data_dir), now
    ).features


def hourly_quality_and_features(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the hourly job and return the quality status and new feature count for each watchlist symbol."""
    return analytics.run_hourly_analytics(
        Store.scratch(spark),
        _read_candles(spark, data_dir),
        _read_configured_symbols(spark, data_dir),
        now,
    )


def feed_to_features(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the full pipeline from the raw feed and return each watchlist symbol's quality status and feature vector."""
    feed_frames = stream_table(spark, data_dir, "feed_messages")
    vendor_bars = stream_table(spark, data_dir, "fetched_bars")
    return chains.catch_up(
        Store.scratch(spark),
        feed_frames,
        vendor_bars,
        _read_configured_symbols(spark, data_dir),
        now,
    )


def price_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and candle body and wick features for every trusted bar."""
    return compute_indicator_history(
        _read_trusted_bars(spark, data_dir),
        indicators.price_features,
        indicators.PRICE_FEATURES,
    )


def momentum_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and RSI for every trusted bar, matching what a live run would have produced."""
    return compute_indicator_history(
        _read_trusted_bars(spark, data_dir),
        indicators.momentum_features,
        indicators.MOMENTUM_FEATURES,
    )


def volatility_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average true range and the standard deviation of returns for every trusted bar."""
    return compute_indicator_history(
        _read_trusted_bars(spark, data_dir),
        indicators.volatility_features,
        indicators.VOLATILITY_FEATURES,
    )


def volume_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative volume and trailing VWAP for every trusted bar."""
    return compute_indicator_history(
        _read_trusted_bars(spark, data_dir),
        indicators.volume_features,
        indicators.VOLUME_FEATURES,
    )


def macd_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD 12/26/9 with an unbounded lookback, starting at the 26th bar of each series."""
    return macd(_read_trusted_bars(spark, data_dir))


def market_context_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest index fund returns as of each trusted bar."""
    return context.compute_context_history(_read_trusted_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and beta of each symbol's 1-minute returns against the market."""
    return context.compute_betas(
        get_trusted_minute_bars(_read_candles(spark, data_dir))
    )


def latest_feature_rows(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the latest stored feature rows for each series."""
    return serving.get_latest_feature_rows(_read_features(spark, data_dir), limit)


def latest_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest features of each series into one wide row for model input."""
    return serving.get_latest_feature_vectors(_read_features(spark, data_dir))


def signal_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time feature values for each signal, to guard against look-ahead bias."""
    signals = (
        read_table(spark, data_dir, "market_signals")
        .select("event_id", "symbol", "ts")
        .distinct()
    )
    return serving.get_point_in_time_features(signals, _read_features(spark, data_dir))


def feature_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each feature for recomputed, conflicting, non-finite and prematurely written values."""
    return profiling.audit_feature_store(_read_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's daily distribution for drift monitoring."""
    return profiling.compute_daily_distributions(_read_features(spark, data_dir))


def _read_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_candles")


def _read_trusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_trusted_bars(_read_candles(spark, data_dir))


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_features")


def _read_configured_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_watchlist_symbols(read_table(spark, data_dir, "watchlists"))
