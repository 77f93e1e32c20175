"""Runnable jobs on the staffing database.

Every job takes ``(spark, source)`` and returns its result as a DataFrame. ``source`` is a directory
of ``NAME.parquet`` tables, or the destination of an earlier job. Jobs that modify tables also take
``dest``, where they publish them; it defaults to a new directory under ``spark.checkpoint.dir``.
The source is never modified, so any job can be rerun after an interruption.

A ``.sql`` file next to a job defines its expected result in plain SQL. The tests run it on DuckDB.
"""
