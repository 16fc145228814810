"""End-to-end jobs: build, test, certify, explain, and the daily run that orchestrates them."""
