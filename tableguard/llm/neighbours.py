"""Approximate nearest neighbours by inner product, using balanced posting lists (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and replicated to a few more if
it lies near a cluster boundary. A query traverses the centroid graph and probes the lists within a
distance ratio of its nearest few centroids. The ratio is calibrated to reach the target recall
against a brute-force search on a sample of the queries.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode_outer,
    expr,
    flatten,
    hypot,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tableguard.llm import centroids
from tableguard.llm.centroids import CentroidGraph, iter_blocks
from tableguard.operators.joins import lookup_join, stack
from tableguard.sources.scratch import materialize

# The distance to the single nearest centroid is too noisy to use as the pruning reference.
_REFERENCE_RANK = 6
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_METRICS_SCHEMA = "sample_recall double, sample_postings double"


class VectorIndex(NamedTuple):
    """Index over vectors of one dimension, each assigned to its posting ``lists``.

    For each list, ``sizes`` counts all postings and ``residents`` counts only primary assignments.
    """

    vectors: DataFrame
    graph: CentroidGraph
    sizes: np.ndarray
    residents: np.ndarray


def build_index(
    embeddings: DataFrame,
    sample_rows: int = 32_768,
    max_lists: int = 4096,
    max_replicas: int = 4,
    closure: float = 1.03,
) -> list[VectorIndex]:
    """Index each valid ``embedding`` by its ``vec_id``, building one index per vector dimension.

    Centroids are fitted on at most ``sample_rows`` vectors. The centroid count is four times the
    square root of the vector count, capped at ``max_lists``. Each vector is assigned to up to
    ``max_replicas`` lists whose centroids are within ``closure`` times the squared distance to the
    nearest centroid.

    Rows are skipped if the id or vector is null, or if the vector is zero or has a null or
    non-finite component. The inner product is undefined across dimensions, so each dimension is
    searched separately. Rows with the same id and dimension are deduplicated, keeping the smallest
    vector. Empty input produces no indexes. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(embeddings)
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    stats_by_dim = vectors.groupBy(F.size("vector")).agg(count("*"), F.max(norm))
    indexes = []
    for dim, n_vectors, max_norm in sorted(stats_by_dim.collect()):
        deduped_vectors = _deduplicate_by_id(vectors, dim)
        _, sample = _sample_vectors(deduped_vectors, sample_rows)
        n_lists = min(4 * math.isqrt(n_vectors), max_lists, len(sample))
        graph = centroids.fit_centroid_graph(sample, n_lists, max_norm, _REFERENCE_RANK)
        indexes.append(
            _build_posting_lists(deduped_vectors, graph, max_replicas, closure)
        )
    return indexes


def _build_posting_lists(
    vectors: DataFrame, graph: CentroidGraph, max_replicas: int, closure: float
) -> VectorIndex:
    @arrow_udf("array<int>")
    def assign_lists_udf(batch: pa.Array) -> pa.Array:
        assignments = (
            centroids.assign_lists(graph, _to_matrix(block), max_replicas, closure)
            for block in iter_blocks(batch)
        )
        return pa.concat_arrays(
            [_to_list_array(block, block >= 0) for block in assignments]
        )

    indexed_vectors = materialize(
        vectors.withColumn("lists", assign_lists_udf("vector"))
    )
    postings_by_list = indexed_vectors.select(
        posexplode("lists").alias("replica", "list")
    ).groupBy("list")
    counts = np.zeros((len(graph.centroids), 2), np.int64)
    for row in postings_by_list.agg(
        count("*"), expr("count_if(replica = 0)")
    ).collect():
        counts[row[0]] = row[1:]
    return VectorIndex(indexed_vectors, graph, *counts.T)


def search(
    indexes: Sequence[VectorIndex],
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.93,
    recall_queries: int = 256,
    task_rows: int = 32_768,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` follows the same schema and validation rules as the input to ``build_index``. A
    query never matches its own id, and returns fewer than ``k`` rows only if the index has too few
    vectors. The score is the inner product, summed left to right in double precision, with ties
    broken by the smaller id. ``sample_recall`` is the recall against brute force on a sample of
    ``recall_queries`` queries, and ``sample_postings`` is the mean number of postings they scan.

    Posting lists are packed into partitions and large lists are sharded, so each task processes at
    most about ``task_rows`` postings and ``task_rows`` queries.
    """
    results = []
    for index in indexes:
        deduped_queries = _deduplicate_by_id(
            _filter_valid_vectors(queries), index.graph.centroids.shape[1] - 1
        )
        sample_ids, sample = _sample_vectors(deduped_queries, recall_queries)
        if len(sample):
            ratio, recall, mean_postings = _calibrate_distance_ratio(
                index, sample_ids, sample, k, target_recall
            )
            metrics = {
                "sample_recall": lit(recall),
                "sample_postings": lit(mean_postings),
            }
            results.append(
                _search_lists(index, deduped_queries, k, ratio, task_rows).withColumns(
                    metrics
                )
            )
    return stack(
        results
        or [
            queries.sparkSession.createDataFrame(
                [], f"{_RESULT_SCHEMA}, {_METRICS_SCHEMA}"
            )
        ]
    )


def _search_lists(
    index: VectorIndex, queries: DataFrame, k: int, ratio: float, task_rows: int
) -> DataFrame:
    graph = index.graph
    primary_counts = index.residents

    @arrow_udf("array<int>")
    def select_probe_lists_udf(batch: pa.Array) -> pa.Array:
        masks = (
            centroids.select_probe_lists(
                graph, _to_matrix(block), ratio, primary_counts, k + 1
            )
            for block in iter_blocks(batch)
        )
        return pa.concat_arrays(
            [_to_list_array(np.indices(mask.shape)[1], mask) for mask in masks]
        )

    def search_partition(query_table: pa.Table, posting_table: pa.Table) -> pa.Table:
        return _find_top_k(
            query_table,
            posting_table,
            _group_rows_by_list(query_table, posting_table),
            k,
        )

    probes = materialize(queries.withColumn("lists", select_probe_lists_udf("vector")))
    grouped_queries, grouped_postings = _partition_search_tasks(
        probes, index, task_rows
    )
    candidates = grouped_queries.cogroup(grouped_postings).applyInArrow(
        search_partition, _CANDIDATE_SCHEMA
    )
    return _rank_top_k(candidates.repartition("query_id").distinct(), k)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr("cast(vec_id AS bigint)", "embedding AS vector")
    is_finite = "forall(vector, value -> coalesce(abs(value) < double('inf'), false))"
    return vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, value -> value != 0)"
    )


def _deduplicate_by_id(vectors: DataFrame, dim: int) -> DataFrame:
    matching_vectors = vectors.where(F.size("vector") == dim)
    return matching_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample_vectors(vectors: DataFrame, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    sample = vectors.orderBy(xxhash64("vec_id")).limit(n_rows).toArrow()
    return sample["vec_id"].to_numpy(), _to_matrix(sample["vector"])


def _calibrate_distance_ratio(
    index: VectorIndex,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    target_recall: float,
) -> tuple[float, float, float]:
    """Return the smallest ratio meeting ``target_recall``, its recall and mean postings scanned."""
    query_table = pa.table({"vec_id": query_ids, "vector": list(queries)})

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            single_group = [(np.arange(len(query_table)), np.arange(len(batch)))]
            yield from _find_top_k(
                query_table, pa.table(batch), single_group, k
            ).to_batches()

    ground_truth = _rank_top_k(
        index.vectors.drop("lists").mapInArrow(brute_force_search, _CANDIDATE_SCHEMA), k
    )
    ground_truth = (
        index.vectors.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "lists")
        .collect()
    )
    if not ground_truth:
        return 1.0, 1.0, 0.0
    row_by_id = {vec_id: row for row, vec_id in enumerate(query_ids.tolist())}
    neighbour_locations = [
        (row_by_id[query_id], lists) for query_id, lists in ground_truth
    ]

    centroid_distances = centroids.squared_distances(
        centroids.augment_queries(queries), index.graph.centroids
    )
    ratios = centroids.compute_distance_ratios(index.graph, centroid_distances)
    required_ratios = [ratios[location].min() for location in neighbour_locations]
    ratio = (
        max(float(np.quantile(required_ratios, target_recall, method="higher")), 1.0)
        + 1e-4
    )
    while True:
        probe_mask = centroids.select_probe_lists(
            index.graph, queries, ratio, index.residents, k + 1
        )
        recall = float(
            np.mean([probe_mask[location].any() for location in neighbour_locations])
        )
        if recall >= min(target_recall, 1):
            return ratio, recall, float(np.mean(probe_mask @ index.sizes))
        # Graph traversal misses a list if every path to it goes through lists beyond the ratio.
        ratio += max((ratio - 1) / 16, 0.002)


def _partition_search_tasks(
    probes: DataFrame, index: VectorIndex, task_rows: int
) -> tuple:
    """Group queries and postings by list partition (``pack``) and query salt (``block``)."""
    partition_ranges = []
    partition_id = -1
    remaining_capacity = 0
    for size in index.sizes.tolist():
        n_shards = max(math.ceil(size / task_rows), 1)
        if size > remaining_capacity or partition_id < 0:
            partition_id = partition_id + n_shards
            remaining_capacity = task_rows
        partition_ranges.append((partition_id - n_shards + 1, n_shards))
        remaining_capacity = max(remaining_capacity - size, 0)
    first_partition, shard_counts = (
        expr(f"array({', '.join(map(str, column))})")
        for column in zip(*partition_ranges)
    )

    def explode_by_partition(df: DataFrame, get_partitions) -> DataFrame:
        partition_ids = array_distinct(flatten(transform("lists", get_partitions)))
        partition_lists = F.filter(
            "lists", lambda n: array_contains(get_partitions(n), col("pack"))
        )
        return df.withColumn("pack", explode_outer(partition_ids)).withColumn(
            "lists", partition_lists
        )

    def hash_bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64("vec_id"), n_buckets)

    queries = explode_by_partition(
        probes,
        lambda n: sequence(
            first_partition[n], first_partition[n] + shard_counts[n] - 1
        ),
    )
    postings = explode_by_partition(
        index.vectors,
        lambda n: array(first_partition[n] + hash_bucket(shard_counts[n]).cast("int")),
    )
    block_counts = queries.groupBy("pack").agg(
        ceil(count("*") / task_rows).alias("n_blocks")
    )
    block_counts = materialize(block_counts)
    queries = lookup_join(queries, block_counts, "pack", "inner").withColumn(
        "block", hash_bucket(col("n_blocks"))
    )
    postings = lookup_join(postings, block_counts, "pack", "inner")
    postings = postings.withColumn("block", expr("explode(sequence(0, n_blocks - 1))"))
    # Both sides may derive from the same table, so re-alias the columns to avoid self-join ambiguity.
    columns = [
        f"{name} AS {name}" for name in ("pack", "block", "vec_id", "vector", "lists")
    ]
    return tuple(
        side.selectExpr(*columns).groupBy("pack", "block")
        for side in (queries, postings)
    )


def _group_rows_by_list(
    query_table: pa.Table, posting_table: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the query and posting row indices for each list referenced by both tables."""

    def index_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
        lists = table["lists"].combine_chunks()
        list_ids = lists.flatten().to_numpy()
        order = np.argsort(list_ids, kind="stable")
        unique_ids, starts = np.unique(list_ids[order], return_index=True)
        rows = lists.value_parent_indices().to_numpy()[order]
        return dict(zip(unique_ids.tolist(), np.split(rows, starts[1:])))

    query_rows = index_rows_by_list(query_table)
    posting_rows = index_rows_by_list(posting_table)
    return [
        (query_rows[list_id], posting_rows[list_id])
        for list_id in query_rows.keys() & posting_rows.keys()
    ]


def _find_top_k(
    query_table: pa.Table,
    posting_table: pa.Table,
    groups: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` among the rows of ``posting_table`` that share a group with it.

    Matrix multiplication is used only to select candidates, since its rounding depends on the matrix
    shapes. Candidates are then rescored one coordinate at a time, so identical vectors tie exactly.
    """
    query_ids = query_table["vec_id"].to_numpy()
    queries = _to_matrix(query_table["vector"])
    vec_ids = posting_table["vec_id"].to_numpy()
    vectors = _to_matrix(posting_table["vector"])
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    thresholds = np.full(len(queries), -np.inf)
    candidates = [(np.zeros(0, int), np.zeros(0))]
    # Track k + 1 scores to allow for a self-match. Replicas of a vector are not counted again.
    top_scores = np.full((len(queries), k + 1), -np.inf)
    seen = np.zeros(len(vectors), bool)
    for query_rows, posting_rows in groups:
        posting_rows = _drop_excess_duplicates(posting_rows, vec_ids, vectors, k + 1)
        is_new, seen[posting_rows] = ~seen[posting_rows], True
        for block_rows in iter_blocks(query_rows, max(2**21 // len(posting_rows), 1)):
            scores = queries[block_rows] @ vectors[posting_rows].T
            merged_scores = np.hstack([top_scores[block_rows], scores[:, is_new]])
            top_scores[block_rows] = np.partition(merged_scores, -k - 1, axis=1)[
                :, -k - 1 :
            ]
            thresholds[block_rows] = top_scores[block_rows, 0] - tolerance[block_rows]
            query_idx, vec_idx = np.nonzero(scores >= thresholds[block_rows, None])
            candidates.append(
                (
                    block_rows[query_idx] * len(vectors) + posting_rows[vec_idx],
                    scores[query_idx, vec_idx],
                )
            )

    pairs, approx_scores = map(np.concatenate, zip(*candidates))
    pairs = np.unique(pairs[approx_scores >= thresholds[pairs // max(len(vectors), 1)]])
    query_idx, vec_idx = np.divmod(pairs, max(len(vectors), 1))
    final_scores = np.zeros(len(pairs))
    for query_coords, vector_coords in zip(queries.T.copy(), vectors.T.copy()):
        final_scores += query_coords[query_idx] * vector_coords[vec_idx]
    order = np.lexsort((vec_ids[vec_idx], -final_scores, query_idx))
    order = order[query_ids[query_idx[order]] != vec_ids[vec_idx[order]]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[vec_idx[top_k]],
            "score": final_scores[top_k],
        }
    )


def _drop_excess_duplicates(
    posting_rows: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    max_duplicates: int,
) -> np.ndarray:
    """Keep the ``max_duplicates`` smallest ids among identical vectors; the rest cannot make the top k."""
    vector_bytes = (
        vectors[posting_rows].view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
    )
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((vec_ids[posting_rows], group_ids))
    rank = np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
    return posting_rows[order[rank < max_duplicates]]


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _to_list_array(values: np.ndarray, mask: np.ndarray) -> pa.Array:
    """Convert the values selected by ``mask`` to an Arrow list array with one list per row."""
    offsets = np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[mask].astype(np.int32))
