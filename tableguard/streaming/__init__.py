"""Structured Streaming jobs.

Each takes ``(spark, source, dest)`` like a batch job, processes the available log files, and
returns the current result. Rerun it with the same ``dest`` to resume, or pass a trigger interval
as ``every`` (such as ``"30 seconds"``) to keep it running. Each micro-batch is published as one
version, and reprocessing a batch is idempotent.
"""
