"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Revisions can arrive years late, so the jobs use no watermark and keep nothing in Spark's state store,
where it could never be evicted. State lives in a partitioned table instead: each micro-batch reads and
rewrites only the affected partitions. Every merge is order-independent and idempotent, so it is safe to
replay a batch after a failure.
"""
