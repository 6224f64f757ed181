"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job or service use
a fresh scratch store, so the input directory is never modified. Most have a ``.sql`` file of the same
name alongside them that defines the result in plain SQL; see ``definitions``.
"""
