"""Metric certification: the three gates, certificates recording their results, and root cause analysis of failures."""
