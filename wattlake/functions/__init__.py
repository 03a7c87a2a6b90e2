"""Column expressions based on Spark's built-in functions.

The helpers take and return SQL strings, so they compose in f-strings and a wide projection costs one
JVM call instead of one per operator.
"""
