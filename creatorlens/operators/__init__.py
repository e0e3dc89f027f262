"""Cleaning, audit, time-series, ranking and versioning operators."""
