"""Queries that run a streaming service over a recorded table and return its output."""
