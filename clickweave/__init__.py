"""Clickstream sessionization and snapshot deltas with PySpark."""

__version__ = "0.1.0"
