"""Skew-aware DataFrame operators that preserve parallelism when a single key dominates the data."""
