from collections import defaultdict

import numpy as np
import pytest

from tableguard.llm import centroids, neighbours
from tableguard.llm.queries import nearest_embeddings
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(n_vectors, seed=0):
    """Generate vectors with varying norms around 30 cluster centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=n_vectors)]
    points = centres + 0.4 * rng.normal(size=centres.shape)
    return (points * rng.uniform(0.7, 1.3, (n_vectors, 1))).astype(np.float32)


def verify_and_compute_recall(result, vectors, k=20):
    """Verify ranks, scores and tie-breaking, then return recall@k against brute-force search."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    by_query, hits = defaultdict(list), []
    for row in sorted(result):
        by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(by_query[row.query_id])
    assert by_query.keys() == {vec_id for vec_id in ids if vec_id % 20 == 0}
    for query_id, nearest in by_query.items():
        scores = np.cumsum(matrix * matrix[ids.index(query_id)], axis=1)[:, -1]
        exact = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )
        assert nearest == sorted(set(nearest) & set(exact)) and len(nearest) == len(
            exact[:k]
        )
        hits += [pair in nearest for pair in exact[:k]]
    return np.mean(hits)


def search(spark, rows, schema=VECTOR_SCHEMA, **options):
    embeddings_df = table(spark, rows, schema)
    index = neighbours.build_index(embeddings_df)
    return neighbours.search(
        index, embeddings_df.where("vec_id % 20 = 0"), **options
    ).collect()


def test_balances_lists_replicates_boundary_vectors_and_prunes_most_lists():
    vectors = make_clustered_vectors(6000).astype(np.float64)
    graph = centroids.fit_centroid_graph(
        vectors, 150, np.linalg.norm(vectors, axis=1).max()
    )
    assignments = centroids.assign_lists(graph, vectors, 4, 1.1)
    list_sizes = np.bincount(assignments[:, 0], minlength=150)
    assert list_sizes.max() < 3 * list_sizes.mean()
    assert 1 < (assignments >= 0).sum(axis=1).mean() < 2

    probe_mask = centroids.select_probe_lists(graph, vectors[:200], 1.5, list_sizes, 21)
    distances = centroids.squared_distances(
        centroids.augment_queries(vectors[:200]), graph.centroids
    )
    assert (
        probe_mask[centroids.compute_distance_ratios(graph, distances) <= 1.5].mean()
        > 0.97
    )
    assert probe_mask.mean() < 0.1 and (probe_mask @ list_sizes >= 21).all()


def test_splitting_skewed_list_across_tasks_preserves_result(spark):
    vectors = make_clustered_vectors(1800)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    unsplit, split = (
        search(spark, rows, target_recall=0.97, task_rows=n) for n in (32_768, 25)
    )
    assert verify_and_compute_recall(unsplit, dict(rows)) >= 0.95
    assert sorted(split) == sorted(unsplit)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        0: [1.0, 0.0],
        -20: [-1.0, 0.5],
        1: [0.0, 3.0],
        2: [0.0, 3.0],
        3: [-2.0, -2.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid.items(),
        *zip(range(20, 200, 20), invalid),
        (None, [9.0, 9.0]),
        (1, [0.0, 3.0]),
    ]
    result = search(
        spark, [(*row, "x") for row in rows], f"{VECTOR_SCHEMA}, vector string"
    )
    assert verify_and_compute_recall(result, valid) == 1


def test_searches_vectors_of_rare_dimension_separately(spark):
    common = {0: [1.0, 0.0], 1: [2.0, 1.0], 2: [0.0, 3.0]}
    rare = {20: [1.0, 1.0, 1.0], 21: [0.0, 2.0, 1.0]}
    result = search(spark, [*common.items(), *rare.items()])
    for vectors in (common, rare):
        assert (
            verify_and_compute_recall(
                [row for row in result if row.query_id in vectors], vectors
            )
            == 1
        )


def test_postings_scanned_grow_sublinearly_with_table_size(spark):
    postings = []
    for size in (2_000, 8_000, 32_000):
        row, *_ = search(spark, list(enumerate(make_clustered_vectors(size).tolist())))
        assert row.sample_recall >= 0.9
        postings.append(row.sample_postings)
    assert postings[1] < 2.5 * postings[0] and postings[2] < 2.5 * postings[1]
    assert postings[2] < 32_000 / 80


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_no_candidates_or_no_queries(spark, rows):
    assert search(spark, rows) == []


def test_query_meets_target_recall(spark, sample):
    embeddings_df = spark.read.parquet(f"{sample}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    result = nearest_embeddings(spark, sample).collect()
    recall = verify_and_compute_recall(result, dict(embeddings_df.collect()))
    assert recall >= 0.9 and recall == pytest.approx(result[0].sample_recall, abs=0.02)
