"""Queries that build, fetch, read and maintain candles."""
