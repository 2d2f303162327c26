"""Ingest, validate, normalize and report on a car dealer's sales with PySpark."""

__version__ = "0.1.0"
