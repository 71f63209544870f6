"""Starloom uses PySpark to build, validate and query a star schema from operational extracts."""

__version__ = "0.1.0"
