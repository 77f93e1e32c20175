"""Validate each proposed statement or transaction independently against the stored tables."""
