"""Independent reference implementation of every metric.

This package must not import :mod:`tallyseal.metrics`. A bug in a governed definition can only be detected if
this implementation does not share it.
"""
