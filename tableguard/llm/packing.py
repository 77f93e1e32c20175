"""Pack tokenized documents into fixed-capacity training sequences using best-two-fit bin packing.

Only documents longer than a sequence are split. Spark counts the pieces by length, bins are planned
from that histogram, and each piece is assigned a slot by its row number among pieces of the same
length. This packs the corpus globally while no task holds more than one batch in memory.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    nullif,
    sort_array,
    struct,
    when,
)

from tableguard.llm.batches import chunks
from tableguard.llm.best_two_fit import pack_best_two_fit
from tableguard.llm.columns import or_empty
from tableguard.llm.encoder import TOKEN_ID_DTYPE, TokenEncoder
from tableguard.llm.rows import pack, unpack_columns
from tableguard.operators.running import add_shuffled_row_number
from tableguard.sources.scratch import materialize

_CHUNK_BYTES = 2**23
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("size", "first", "last", "per_bin", "first_bin", "first_offset"), pa.int64()
    )
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    ``tokenizer_path`` is a ``tokenizers`` library file that must be readable on the driver. Each
    output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its
    ``length`` and its token ``ids`` encoded as little-endian uint32 values.

    A null or empty text produces one piece containing only ``end_id``. Memory use per text is
    proportional to its length. Rows with duplicate or null ids are processed normally. Empty input
    produces no pieces. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for at least one id")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_json)
        for batch in batches:
            for chunk in chunks(batch, pc.binary_length(batch["text"]), _CHUNK_BYTES):
                yield _pieces(
                    chunk["doc_id"], encoder.encode(chunk["text"]), capacity, end_id
                )

    texts = docs.select("doc_id", make_valid_utf8(or_empty("text")).alias("text"))
    doc_id_ddl = texts.select("doc_id").schema.toDDL()
    return texts.mapInArrow(
        tokenize_batches,
        f"{doc_id_ddl}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    key: Sequence[str] = ("doc_id", "piece"),
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0, starting with those that contain the longest pieces, and are
    filled contiguously. ``key`` and ``seed`` determine the placement of equal-length pieces, so
    results are deterministic.

    Each row is placed exactly once, including duplicates and rows with null keys. Rows with a null
    or zero length use no capacity and get null in both columns; any other out-of-range length raises
    ``ValueError``. Empty input produces empty output. Other columns pass through unless their names
    collide with an output column.
    """
    length = nullif(col("length").cast("bigint"), lit(0)).alias("length")
    keyed_rows = materialize(pack(pieces, length, struct(*key).alias("key")))
    is_out_of_range = ~col("length").between(1, capacity)
    by_length = keyed_rows.dropna(subset=["length"]).groupBy(
        when(is_out_of_range, 0).otherwise(col("length"))
    )
    length_counts = dict(by_length.count().collect())
    if 0 in length_counts:
        raise ValueError(
            f"{length_counts[0]} pieces have a length below 0 or above {capacity}"
        )

    # Safe to broadcast: the plan size is bounded by the capacity, regardless of the piece count.
    slots = broadcast(
        keyed_rows.sparkSession.createDataFrame(_plan_slots(length_counts, capacity))
    )
    assigned = add_shuffled_row_number(
        keyed_rows, ["length"], ["key"], "number", seed
    ).join(slots, expr("length = size AND number BETWEEN first AND last"), "left")
    return unpack_columns(
        assigned,
        sequence_id=expr("first_bin + (number - first) DIV per_bin"),
        offset=expr("first_offset + (number - first) % per_bin * size"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``length``, ``offsets`` and ``ids``.

    ``offsets`` marks the start of each piece, for building attention masks.
    """
    sequences = packed.dropna(subset=["sequence_id"]).groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("length"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )


def _plan_slots(length_counts: dict[int, int], capacity: int) -> pa.Table:
    """Map each piece ``size`` and row number range (``first`` to ``last``) to bins and offsets."""
    slots = []
    assigned_counts = dict.fromkeys(length_counts, 0)
    first_bin = 0
    for pattern, n_bins in pack_best_two_fit(length_counts, capacity):
        offset = 0
        for size, per_bin in pattern.items():
            first_row_number = assigned_counts[size] + 1
            assigned_counts[size] += per_bin * n_bins
            slots.append(
                (
                    size,
                    first_row_number,
                    assigned_counts[size],
                    per_bin,
                    first_bin,
                    offset,
                )
            )
            offset += per_bin * size
        first_bin += n_bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_SCHEMA)).T),
        schema=_SLOT_SCHEMA,
    )


def _pieces(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    encoded_with_eos = pc.binary_join_element_wise(encoded, eos_bytes, b"")
    token_counts = (
        pc.binary_length(encoded_with_eos).to_numpy().astype(np.int64)
        // TOKEN_ID_DTYPE.itemsize
    )
    n_pieces = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
    )
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    byte_offsets = np.append(0, np.cumsum(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), encoded_with_eos.buffers()[2]]
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
    }
    return pa.record_batch(columns)
