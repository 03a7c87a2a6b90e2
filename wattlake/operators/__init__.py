"""Time-series operators that Spark lacks, composed from joins, aggregations and bounded windows.

To avoid skew, none of them processes an entire series, area or group of duplicates in a single task.
"""
