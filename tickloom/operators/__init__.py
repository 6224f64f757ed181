"""General-purpose DataFrame operators that are resistant to data skew.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task. These operators produce the
same results by splitting each key into sub-partitions and exchanging only partial aggregates between them.
"""
