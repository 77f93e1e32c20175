"""Audit, repair and safely change related tables with PySpark."""

__version__ = "0.2.0"
