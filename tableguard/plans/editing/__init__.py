"""Bulk inserts, updates, merges and deletes."""
