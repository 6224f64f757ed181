"""Queries on raw feed frames and topic messages."""
