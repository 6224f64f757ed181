"""Queries on data quality and system health."""
