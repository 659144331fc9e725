"""Spark jobs that build warehouse tables and reports from a paginated video metadata API."""

__version__ = "0.1.0"
