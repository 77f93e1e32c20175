"""Deduplicate lines across documents to remove boilerplate such as banners and sign-offs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from tableguard.functions import let
from tableguard.llm.columns import ASCII_WHITESPACE, ascii_lower, or_empty
from tableguard.llm.rows import (
    DOCUMENT_KEY,
    document_key_columns,
    join_on_document_key,
    unpack_columns,
)
from tableguard.operators.joins import lookup_join
from tableguard.sources.scratch import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are normalized by trimming ASCII whitespace and lowercasing ASCII letters. A normalized
    line is common if it has at least ``min_length`` code points and occurs in at least
    ``min_documents`` distinct ``doc_id`` values. It is removed from all of those documents except
    the one with the largest id. Lines are compared by a 128-bit hash, so only hashes and positions
    are shuffled until the texts are reassembled.

    Returns one row per input row. A null or empty text counts as one empty line. Texts with no
    dropped lines, including nulls, are unchanged. Rows with the same id are treated as one
    document, as are all rows with a null id, which sorts lowest. A task needs a few times a text's
    size in memory. Empty input produces empty output. Other columns pass through unless their names
    collide with an output column.
    """
    lines = materialize(_hash_lines(docs, min_length))
    line_doc_pairs = lines.select("line_hash", "doc_id").distinct()
    doc_frequencies = line_doc_pairs.groupBy("line_hash").agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("owner")
    )
    common_lines = doc_frequencies.where(col("n_documents") >= min_documents).drop(
        "n_documents"
    )
    duplicate_lines = lookup_join(lines, common_lines, "line_hash", "inner").where(
        "NOT doc_id <=> owner"
    )
    drops_by_doc = duplicate_lines.groupBy(*DOCUMENT_KEY).agg(
        collect_set("position").alias("dropped")
    )

    all_lines = split(or_empty("row.text"), "\n")
    dropped_positions = col("dropped")
    deduped_text = let(
        all_lines, lambda line_array: _remove_lines(line_array, dropped_positions)
    )
    return unpack_columns(
        join_on_document_key(docs, materialize(drops_by_doc)),
        text=when(dropped_positions.isNull(), col("row.text")).otherwise(deduped_text),
        n_lines=size(all_lines).cast("bigint"),
        n_dropped=coalesce(array_size(dropped_positions), lit(0)).cast("bigint"),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and normalized hash of each line whose trimmed length meets ``min_length``."""
    split_docs = docs.select(
        *document_key_columns(), split(or_empty("text"), "\n").alias("lines")
    )
    lines = split_docs.select(
        *DOCUMENT_KEY, posexplode_outer("lines").alias("position", "line")
    )
    stripped = btrim("line", lit(ASCII_WHITESPACE))
    line_hash = unhex(md5(ascii_lower(stripped))).alias("line_hash")
    long_lines = lines.where(length(stripped) >= min_length)
    return long_lines.select(*DOCUMENT_KEY, "position", line_hash)


def _remove_lines(lines: Column, dropped_positions: Column) -> Column:
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    return array_join(
        transform(retained_positions, lambda position: lines[position]), "\n"
    )
