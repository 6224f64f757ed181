"""Queries that compute, serve and audit features."""
