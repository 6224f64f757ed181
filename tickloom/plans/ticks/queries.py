"""Queries on duplicates, latency, late arrivals, outages and prices in the tick archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.sql import as_utc
from tickloom.functions.times import MICROS_PER_HOUR, slot
from tickloom.jobs.maintenance import compact_tick_lake, deduplicate_ticks
from tickloom.plans.snapshot import NOW
from tickloom.sources.store import Store
from tickloom.sources.tables import read_table
from tickloom.ticks import duplicates, latency, lateness, outages, prices


def dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks, keeping the first delivery of each, then write them to a table and read it back."""
    return deduplicate_ticks(Store.scratch(spark), _read_ticks(spark, data_dir))


def tick_lake_compaction(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Write ticks to lake files by ingestion hour, compact the days before today and summarize each partition."""
    store = Store.scratch(spark)
    store.tick_lake.append(
        _read_ticks(spark, data_dir),
        file_key=slot("ingestion_timestamp", MICROS_PER_HOUR),
    )
    return compact_tick_lake(store, as_utc(now).date())


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of distinct ticks per symbol that deduplicating by event ID would drop."""
    return duplicates.count_id_collisions(_read_ticks(spark, data_dir))


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and ticks per hour and day to detect dropped subscriptions and redelivery spikes."""
    return duplicates.estimate_feed_cardinality(_read_ticks(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per symbol and overall, and check them against the target."""
    return latency.compute_latency_by_symbol(_read_ticks(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly latency percentiles, which are cheap enough to chart for the whole archive."""
    return latency.estimate_hourly_latency(_read_ticks(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that trailed their symbol's latest event time by more than the lateness limit on arrival."""
    return lateness.find_late_arrivals(_read_ticks(spark, data_dir))


def late_tick_candle_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 1-minute candles that are lost or changed because of the live builder's lateness limit."""
    return lateness.compute_late_tick_impact(_read_ticks(spark, data_dir))


def lateness_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks the live builder would drop under alternative lateness limits, to help tune the limit."""
    return lateness.compare_lateness_limits(_read_ticks(spark, data_dir))


def arrival_order_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 1-minute candles whose open or close would be wrong if ticks were ordered by arrival."""
    return lateness.find_arrival_order_mismatches(_read_ticks(spark, data_dir))


def tick_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed gaps longer than the freshness target, with the minutes the market traded during each."""
    candles = read_table(spark, data_dir, "market_candles")
    return outages.with_traded_minutes(
        outages.find_tick_gaps(_read_ticks(spark, data_dir)), candles
    )


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last price and quote, with summary statistics for its latest trading day."""
    return prices.build_price_snapshot(_read_ticks(spark, data_dir))


def outlier_tick_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers iteratively so that a large outlier cannot mask a smaller one."""
    return prices.find_price_outliers(_read_ticks(spark, data_dir))


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_ticks")
