"""Data quality: declarative checks, quarantine of invalid rows, and volume, late-arrival and freshness monitors."""
