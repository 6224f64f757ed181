"""Market data on Spark: ticks to candles, reconciliation, quality, features and trading reports."""

__version__ = "0.1.0"
