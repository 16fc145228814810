"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must not be dropped, so watermarks cannot evict keys and Spark's state store would grow
without bound. These jobs keep their state in partitioned tables instead. Each micro-batch reads and rewrites only the
affected day or month partitions, so the rest of the history adds no cost.
"""
