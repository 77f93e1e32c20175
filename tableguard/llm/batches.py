"""Helpers for processing a task's Arrow batches in chunks with bounded memory usage."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunks(rows: pa.RecordBatch | pa.Array, sizes: pa.Array, limit: int) -> Iterator:
    """Split ``rows`` into consecutive slices whose total size exceeds ``limit`` by at most a row."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(rows)]
    return (
        rows.slice(start, end - start) for start, end in itertools.pairwise(offsets)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and per-text offsets.

    The words of text ``i`` are ``words[offsets[i] : offsets[i + 1]]``. Texts must not be null.
    """
    split = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(split.values).to_numpy() > 0
    return split.values.filter(non_empty), filter_offsets(
        split.offsets.to_numpy(), non_empty
    )


def filter_offsets(offsets: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    """Recompute list offsets after the underlying values are filtered by ``keep_mask``."""
    return np.append(0, np.cumsum(keep_mask))[offsets]


def join_by_offsets(
    items: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    """Join the items between each pair of consecutive offsets with ``separator``."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, items), separator)
