"""Queries that compare official with calculated candles."""
