"""Queries on signals, orders, executions and positions."""
