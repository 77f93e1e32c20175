"""Audit and profiling jobs. They report violations without modifying the source tables."""
