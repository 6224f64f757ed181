"""Constants shared by all jobs: sources, topics, intervals and record keys."""

# Values of the ``source`` column: vendor data, candles aggregated from ticks, and the reconciled result.
OFFICIAL = "yahoo_finance"
CALCULATED = "spark_streaming"
RECONCILED = "reconciled"
SOURCES = (OFFICIAL, CALCULATED, RECONCILED)

# Outcomes of comparing an official candle with a calculated one.
RECONCILIATION_STATUSES = ("matched", "corrected", "calculated_only", "raw_only")

# Message topic names.
TICK_TOPIC = "market.ticks"
CANDLE_TOPIC_PREFIX = "market.candles"
OFFICIAL_TOPIC = "market.candles.raw"
CALCULATED_TOPIC = "market.candles.calculated"
RECONCILED_TOPIC = "market.candles.reconciled"
SIGNAL_TOPIC = "market.signals"
ORDER_TOPIC = "market.orders"
TRADE_TOPIC = "market.trades"
POSITION_TOPIC = "market.positions"
ERROR_TOPIC = "market.errors"

# Length of each candle interval in minutes, and the intervals that are built from live ticks.
INTERVAL_MINUTES = {"1m": 1, "5m": 5, "15m": 15, "30m": 30, "1h": 60, "1d": 1440}
LIVE_INTERVALS = ("1m", "5m")

SIDES = ("BUY", "SELL")

# Index funds used as a proxy for overall market returns.
CONTEXT_SYMBOLS = ("SPY", "QQQ")

# Service-level objectives for the feed and reconciliation.
ALLOWED_LATENESS_SECONDS = 10
LATENCY_TARGET_SECONDS = 5
TICK_FRESHNESS_SECONDS = 120
COVERAGE_TARGET = 0.99

SERIES_KEY = ("symbol", "bar_interval")
SOURCE_SERIES_KEY = (*SERIES_KEY, "source")
BAR_KEY = (*SERIES_KEY, "ts")
CANDLE_KEY = (*BAR_KEY, "source")
PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")
CANDLE_COLUMNS = ("event_id", *BAR_KEY, *OHLCV, "source")

# Ordering columns that determine the latest version of a candle. Only stored candles have a revision.
CANDLE_VERSION_COLUMNS = ("created_at", "revision", "ingest_seq")

# Ordering columns that determine the latest snapshot of a position.
SNAPSHOT_VERSION_COLUMNS = ("updated_at", "ingest_seq")

# Event ids have one-second resolution, so ticks are deduplicated by content instead.
TICK_DEDUP_KEY = ("symbol", "ts", "price", "volume")
TICK_SORT_COLUMNS = ("ts", "ingestion_timestamp", "price")
