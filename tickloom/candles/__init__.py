"""Candle processing: tick aggregation, vendor ingestion, reads and reconciliation."""
