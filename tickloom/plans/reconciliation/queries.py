"""Queries that reconcile official with calculated candles and report the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.candles import reconciliation
from tickloom.candles.building import build_candles
from tickloom.candles.reads import IS_RECONCILED, filter_by_intervals
from tickloom.jobs import chains, reconciling
from tickloom.market import BAR_KEY, LIVE_INTERVALS, OHLCV
from tickloom.plans.snapshot import NOW
from tickloom.sources.datasets import filter_time_range
from tickloom.sources.store import Store
from tickloom.sources.tables import read_table


def reconcile_recent_candles(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the scheduled job: reconcile the last ten minutes, then store and publish the candles."""
    return reconciling.reconcile_recent(
        Store.scratch(spark), _read_candles(spark, data_dir), now
    ).candles


def reconcile_history(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Reconcile the full history in a copy of the candle table and read back the reconciled candles."""
    store = Store.scratch(spark)
    store.import_candles(_read_candles(spark, data_dir))
    reconciling.reconcile_stored(store, now)
    return store.candles.read().filter(IS_RECONCILED).drop("ingest_seq")


def feed_to_reconciled_candles(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Load raw feed frames and vendor bars, then reconcile and store the resulting candles."""
    store = Store.scratch(spark)
    feed_frames = read_table(spark, data_dir, "feed_messages")
    vendor_bars = read_table(spark, data_dir, "fetched_bars")
    return chains.load_and_reconcile(
        store, feed_frames, vendor_bars, now
    ).candles.select(*BAR_KEY, *OHLCV, "reconciliation_status")


def reconcile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reconciliation outcome counts and coverage per series and day."""
    pairs = reconciliation.pair_sources(
        filter_by_intervals(_read_candles(spark, data_dir), LIVE_INTERVALS)
    )
    return reconciliation.count_daily_outcomes(reconciliation.reconcile(pairs, NOW))


def reconcile_run_summary(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Dry-run the scheduled job and return its status counts and coverage per interval without writing anything."""
    recent_candles = filter_time_range(
        filter_by_intervals(_read_candles(spark, data_dir), LIVE_INTERVALS),
        now - reconciling.DEFAULT_LOOKBACK,
        now,
    )
    results = reconciliation.reconcile(reconciliation.pair_sources(recent_candles), now)
    return reconciliation.count_outcomes(results, ["bar_interval"])


def reconciliation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range to reprocess per series and day, covering bars missed by the scheduled job's short lookback."""
    return reconciliation.compute_reconciliation_backlog(
        filter_by_intervals(_read_candles(spark, data_dir), LIVE_INTERVALS)
    )


def reconcile_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain corrections by listing each field whose official and calculated values differ beyond the tolerance."""
    return reconciliation.find_discrepancies(
        reconciliation.pair_sources(_read_candles(spark, data_dir))
    )


def replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored calculated candles that can be reproduced by replaying the tick archive."""
    replayed_candles = build_candles(
        read_table(spark, data_dir, "market_ticks"), LIVE_INTERVALS
    )
    return reconciliation.compute_replay_agreement(
        replayed_candles,
        filter_by_intervals(_read_candles(spark, data_dir), LIVE_INTERVALS),
    )


def _read_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_candles")
