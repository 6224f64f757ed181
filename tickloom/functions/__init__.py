"""Builders for row-level Spark SQL expressions.

Each function takes column names or expressions as strings and returns a SQL expression string for use
in ``where``, ``selectExpr``, ``expr`` or a SQL statement. All expressions are evaluated in the JVM.
"""
