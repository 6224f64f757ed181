"""Queries on the tick archive."""
