"""Reconcile an unkeyed copy of a table with the stored table, by key and by column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    equal_null,
    inline_outer,
    isnull,
    lit,
    struct,
    when,
)

from tableguard import reasons
from tableguard.functions import any_null, first_match

_DIFFERENCES_TYPE = (
    "array<struct<column_name: string, source_value: string, stored_value: string>>"
)


def reconcile(source: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a ``finding`` for each key on which two tables differ, comparing their common columns.

    The first applicable finding is reported: ``NULL_KEY``, ``DUPLICATE_KEY`` for conflicting source
    rows, ``ONLY_IN_SOURCE``, ``ONLY_IN_STORED`` or ``DIFFERENT``. ``DIFFERENT`` produces one row
    per mismatched ``column_name``, with ``source_value`` and ``stored_value`` as strings. Exact
    duplicates count once, except in ``source_rows``. Comparisons are null-safe, and strings must
    match exactly.

    Both sides go through a single aggregate, so hot keys are reduced before the shuffle.
    """
    value_cols = [
        name for name in source.columns if name in stored.columns and name not in key
    ]
    row_image = struct(lit(True).alias("_present"), *value_cols)
    combined = source.select(*key, row_image.alias("_source")).unionByName(
        stored.select(*key, row_image.alias("_stored")), allowMissingColumns=True
    )
    by_key = combined.groupBy(*key).agg(
        F.min("_source").alias("_source"),
        (F.min("_source") != F.max("_source")).alias("_ambiguous"),
        F.min("_stored").alias("_stored"),
        count("_source").alias("source_rows"),
    )
    sides = col("_source"), col("_stored")
    finding = first_match(
        (any_null(key), reasons.NULL_KEY),
        (col("_ambiguous"), reasons.DUPLICATE_KEY),
        (isnull("_stored"), reasons.ONLY_IN_SOURCE),
        (isnull("_source"), reasons.ONLY_IN_STORED),
        (~equal_null(*sides), reasons.DIFFERENT),
    )

    def diff_column(name: str) -> Column:
        values = [side[name] for side in sides]
        string_values = (value.cast("string") for value in values)
        return when(~equal_null(*values), struct(lit(name), *string_values))

    differences = array_compact(
        array(*map(diff_column, value_cols)).cast(_DIFFERENCES_TYPE)
    )
    findings = by_key.withColumn("finding", finding).dropna(subset=["finding"])
    exploded_diffs = inline_outer(
        when(col("finding") == reasons.DIFFERENT, differences)
    )
    return findings.select("*", exploded_diffs).select(
        *key, "column_name", "finding", "source_value", "stored_value", "source_rows"
    )
