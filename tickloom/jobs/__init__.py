"""Batch jobs. Each takes a ``Store`` and its inputs, writes its results and returns a run summary."""
