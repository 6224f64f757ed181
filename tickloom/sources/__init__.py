"""Data sources and sinks: input tables, topics, the data lake and the stored tables.

All writers are append-only. Nothing in this package deletes or overwrites data.
"""
