"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pivot distance tables.

A fingerprint's coordinates are its Hamming distances to a set of reference fingerprints (pivots).
By the triangle inequality, no coordinate of two fingerprints differs by more than their distance,
so pairs whose largest difference exceeds the radius are pruned and only the rest are verified.

Pivots alone cannot partition 64-bit fingerprints across tasks, because nearly all of them are about
32 bits from any pivot. Fingerprints are therefore bucketed by blocks of bits, chosen so that every
pair within the radius shares a bucket, and the pivot table is used to search within each bucket.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
)

from tableguard.llm.columns import or_empty
from tableguard.llm.rows import (
    DOCUMENT_KEY,
    document_key_columns,
    join_on_document_key,
    unpack_columns,
)
from tableguard.operators.components import connected_components
from tableguard.operators.joins import lookup_join
from tableguard.sources.scratch import materialize, materialize_and_count

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
# Target maximum bucket size when choosing blocks, assuming uniformly distributed fingerprints.
_BUCKET_ROWS = 128
# Approximate maximum number of forest edges merged by a single task.
_MERGE_EDGES_PER_TASK = 500_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are linked when at most ``max_distance`` bits differ, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Texts that are null or contain no words get
    fingerprint zero, which is linked like any other. Rows are grouped by text only, so a duplicate
    id may appear in two groups; a group whose ids are all null has a null ``component_id``. Memory
    use per text is proportional to its word count. Empty input produces empty output, and other
    columns are ignored.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids = groups.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labeled = lookup_join(groups, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, labeled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by the text hash
    and then by the remaining columns.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    representatives = groups.groupBy("component").agg(F.min("first").alias("first"))
    deduplicated = join_on_document_key(
        docs, representatives.select("first.*").select(*DOCUMENT_KEY), "left_semi"
    )
    if fingerprints.groupBy(*DOCUMENT_KEY).count().where("count > 1").count():
        deduplicated = deduplicated.groupBy(*DOCUMENT_KEY).agg(
            min_by("row", to_json("row")).alias("row")
        )
    return unpack_columns(deduplicated)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's document key and the ``simhash`` of its text as a signed ``fingerprint``."""
    texts = docs.select(
        *document_key_columns(), or_empty("text").cast("binary").alias("text")
    )
    schema = texts.select(*DOCUMENT_KEY).schema.add("fingerprint", "long")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = (
                simhash(text.as_py(), shingle_words) for text in batch["text"]
            )
            yield batch.set_column(
                len(DOCUMENT_KEY), "fingerprint", pa.array(fingerprints, pa.int64())
            )

    return texts.mapInArrow(fingerprint_batches, schema)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a UTF-8 text's SimHash: the bits set in more than half of its word shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a repeated shingle counts. A text
    with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hash_iter = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SHINGLE_SEED)
    )
    hashes = np.fromiter(hash_iter, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    n_pivots: int = 32,
    slice_rows: int = 1024,
) -> DataFrame:
    """Return edges with the same connected components as the full near-duplicate graph.

    Each task emits a spanning forest rather than every matching pair. Buckets with more than
    ``slice_rows`` rows are split into slices, and each pair of slices forms a separate tile, so
    the search of a large near-duplicate cluster is distributed across many tasks.
    """
    masks = lit(
        np.array(
            build_block_masks(distinct_fingerprints.count(), max_distance), np.uint64
        ).view(np.int64)
    )
    bucketed = distinct_fingerprints.select("fingerprint", explode(masks).alias("mask"))
    bucketed = bucketed.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / slice_rows).alias("n_slices")
    )
    sliced = lookup_join(
        bucketed, materialize(slice_counts.where("n_slices > 1")), "bucket"
    ).selectExpr(
        "fingerprint",
        "bucket",
        "pmod(xxhash64(fingerprint), n_slices) AS own",
        "explode_outer(sequence(0, n_slices - 1)) AS other",
    )
    tiles = sliced.where("own IS NULL OR own != other").selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        "fingerprint",
    )
    pivots = np.random.default_rng(0).integers(
        2**FINGERPRINT_BITS, size=n_pivots, dtype=np.uint64
    )
    search_partition = partial(_search_tiles, pivots=pivots, radius=max_distance)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(search_partition, "fingerprint long, root long")


def merge_forests(
    forests: DataFrame, task_edges: int = _MERGE_EDGES_PER_TASK
) -> DataFrame:
    """Collapse each chunk of about ``task_edges`` edges into star graphs, preserving components.

    This saves most iterations of ``connected_components``, which then merges stars across tasks.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffered = [
                first_batch,
                *itertools.islice(batches, task_edges // len(first_batch)),
            ]
            endpoints = np.hstack([np.stack(batch.columns) for batch in buffered])
            fingerprints, pairs = np.unique(endpoints, return_inverse=True)
            yield _build_star_edges(
                fingerprints,
                _union_pairs(np.arange(len(fingerprints)), pairs.reshape(2, -1)),
            )

    forests, n_edges = materialize_and_count(forests)
    return forests.coalesce(math.ceil((n_edges + 1) / task_edges)).mapInArrow(
        merge_partition, forests.schema
    )


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    With ``max_distance + k`` blocks, at least ``k`` must be identical. Larger inputs use a larger
    ``k``, which means more masks but smaller buckets.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    for n_blocks in range(
        max_distance + 1, min(max_distance + 4, FINGERPRINT_BITS) + 1
    ):
        n_matching = n_blocks - max_distance
        if n_fingerprints <= _BUCKET_ROWS * 2 ** (
            FINGERPRINT_BITS * n_matching / n_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    return [
        sum(combination) for combination in itertools.combinations(blocks, n_matching)
    ]


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's ``component`` and ``first`` document."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        merge_forests(link_fingerprints(distinct_fingerprints, max_distance))
    )
    groups = lookup_join(distinct_fingerprints, components, {"fingerprint": "node"})
    return fingerprints, groups.withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Search rows sorted by tile, buffering each batch's last tile as it may span batches."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _build_spanning_forest(
            tiles[:last_tile_start], fingerprints[:last_tile_start], pivots, radius
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _build_spanning_forest(tiles, fingerprints, pivots, radius)


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Sort by tile and first pivot distance, then link matching rows at increasing offsets."""
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    bits = unique_fingerprints.view(np.uint64)
    pivot_distances = np.bitwise_count(bits[:, None] ^ pivots).astype(np.int8)
    # The gap between tiles' sort keys exceeds any radius, so comparisons never cross tiles.
    sort_keys = (
        np.unique(tiles, return_inverse=True)[1] * 2 * FINGERPRINT_BITS
        + pivot_distances[nodes, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys, nodes = sort_keys[order], nodes[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + radius, side="right")

    roots = np.arange(len(unique_fingerprints))
    active_rows = np.arange(len(nodes))
    for offset in itertools.count(1):
        active_rows = active_rows[active_rows + offset < window_ends[active_rows]]
        if not len(active_rows):
            break
        pairs = np.stack([nodes[active_rows], nodes[active_rows + offset]])
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        pairs = pairs[
            :,
            np.abs(pivot_distances[pairs[0]] - pivot_distances[pairs[1]]).max(axis=1)
            <= radius,
        ]
        pairs = pairs[:, np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]]) <= radius]
        roots = _union_pairs(roots, pairs)
    return _build_star_edges(unique_fingerprints, roots)


def _build_star_edges(fingerprints: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    is_leaf = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"fingerprint": fingerprints[is_leaf], "root": fingerprints[roots][is_leaf]}
    )


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find) and return the root of every node."""
    while (pair_roots := roots[pairs]).size and (pair_roots[0] != pair_roots[1]).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
