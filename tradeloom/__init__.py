"""Spark jobs that validate, clean, aggregate and monitor raw trades."""

__version__ = "0.1.0"
