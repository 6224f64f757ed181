"""Data quality checks for the candle store and system-wide health checks."""
