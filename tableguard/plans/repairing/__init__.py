"""Bulk repair jobs. They bypass the guards, so audit the result afterwards."""
