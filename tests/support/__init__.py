"""Synthetic test databases, row-by-row reference implementations, and comparison helpers."""
