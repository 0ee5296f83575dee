"""Scalar and aggregate column expressions composed from Spark's built-in functions.

Like the built-ins, they accept either a Column or a column name.
"""
