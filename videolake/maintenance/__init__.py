"""Idempotent table maintenance jobs. Each can be safely interrupted and rerun with the same input."""
