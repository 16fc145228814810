"""Governed metrics, defined once and evaluated at any grain their fact table supports."""
