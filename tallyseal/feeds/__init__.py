"""Load CSV files with headers into typed tables, quarantining malformed lines."""
