"""Helpers for passing input columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tableguard.llm.columns import or_empty
from tableguard.operators.joins import lookup_join

# IDs may be null or duplicated, so per-document results are keyed on both the text hash and the ID.
DOCUMENT_KEY = ("text_hash", "doc_id")


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [xxhash64(or_empty("text")).alias("text_hash"), col("doc_id")]


def pack(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct so that they cannot collide with ``extra_columns``."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unpack_columns(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed columns and add ``results``, which replace columns of the same name."""
    results = {name: result.alias(name) for name, result in results.items()}
    restored_columns = [
        results.pop(name.lower(), col("row")[name].alias(name))
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(*restored_columns, *results.values())


def join_on_document_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack ``docs`` and join them to ``lookup_df`` on ``DOCUMENT_KEY`` with null-safe equality."""
    return lookup_join(
        pack(docs, *document_key_columns()),
        lookup_df,
        DOCUMENT_KEY,
        how,
        nulls_match=True,
    )
