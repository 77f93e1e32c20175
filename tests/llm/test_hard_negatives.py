"""Test hard negative mining against a brute-force reference that ranks all rows per anchor."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tableguard.llm import queries
from tableguard.llm.hard_negatives import mine_hard_negatives
from tests.llm.corpus import table
from tests.support.plans import CROSS_JOIN_PATTERN, plan_of, find_plan_operators

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_negatives(
    rows, every, n_positives=5, n_negatives=3, window_percent=(50, 95)
):
    low, high = window_percent
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label) and all(x is not None for x in vector)
        if all(map(math.isfinite, vector))
    ]
    triples = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % every == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        negatives = [row for row in scored if row[2] != anchor_label]
        for positive_score, positive_id, _ in positives[:n_positives]:
            in_window = [
                row
                for row in negatives
                if low * positive_score <= 100 * row[0] <= high * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                in_window[:n_negatives], 1
            ):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triples)


def collect_mined_negatives(embeddings, every, **options):
    result = mine_hard_negatives(embeddings, col("vec_id") % every == 0, **options)
    assert not find_plan_operators([plan_of(result)], CROSS_JOIN_PATTERN)
    return sorted(map(tuple, result.collect()))


def make_quantized_rows(seed, count, unit=1 / 256, jitter=0):
    """Generate rows with few distinct scores to exercise ties and window boundaries.

    A third of the rows share the same vector.
    """
    rng = random.Random(seed)

    def make_vector():
        return [rng.randint(-6, 6) * unit + rng.random() * jitter for _ in range(3)]

    duplicate_vector = make_vector()
    return [
        (
            vec_id,
            duplicate_vector if vec_id % 3 == 0 else make_vector(),
            rng.choice([0, 0, 1, 2, 3, vec_id // 2]),
        )
        for vec_id in range(-count // 2, count // 2)
    ]


@pytest.mark.parametrize("block_rows", [25, 10_000])
def test_matches_brute_force_for_any_block_size(spark, block_rows):
    rows = make_quantized_rows(1, 300)
    actual = collect_mined_negatives(
        table(spark, rows, SCHEMA), 4, block_components=3 * block_rows
    )
    assert actual == brute_force_negatives(rows, 4) and len(actual) > 500


def test_narrow_disjoint_windows_match_brute_force(spark):
    rows = make_quantized_rows(2, 200)
    options = {"n_positives": 12, "n_negatives": 6, "window_percent": (90, 100)}
    assert collect_mined_negatives(
        table(spark, rows, SCHEMA), 5, **options
    ) == brute_force_negatives(rows, 5, **options)


@pytest.mark.parametrize("unit", [100, 500_000])
def test_large_scores_are_exact(spark, unit):
    rows = make_quantized_rows(3, 90, unit, jitter=0.02)
    assert collect_mined_negatives(
        table(spark, rows, SCHEMA), 2
    ) == brute_force_negatives(rows, 2)


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(SparkRuntimeException, match="vector 7"):
        collect_mined_negatives(table(spark, [(7, [1e30], 0)], SCHEMA), 1)


def test_handles_malformed_rows_duplicates_and_column_name_collisions(spark):
    rows = [
        (0, [1.0, 0.0], "a"),
        (1, [1.0, 5.0, 5.0], "a"),
        (2, [], "a"),
        (3, [-1.0, 0.0], "a"),
        (4, [0.5], "b"),
        (5, [0.0, 0.0], "b"),
        (6, [-0.75, 0.0], "b"),
        (None, [0.9, 0.0], "b"),
        (7, [0.9, 0.0], None),
        (8, None, "b"),
        *(
            (9 + i, [0.9, invalid_value], "b")
            for i, invalid_value in enumerate([None, math.nan, -math.inf])
        ),
    ]
    duplicates = [rows[4], (4, [0.6], "b"), (4, [0.7], "c")]
    schema = "vec_id long, embedding array<double>, label string, id int, pool int, is_anchor int"
    embeddings = table(spark, [(*row, 0, 0, 0) for row in rows + duplicates], schema)
    expected = [(0, 1, 1, 4, 65536, 32768), (0, 2, 1, 5, 0, 0)]
    assert (
        collect_mined_negatives(embeddings, 50)
        == brute_force_negatives(rows, 50)
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]])
def test_returns_empty_without_rows_anchors_or_negatives(spark, rows):
    assert collect_mined_negatives(table(spark, rows, SCHEMA), 50) == []


def test_sample_dataset_matches_brute_force(spark, sample):
    path = f"{sample}/embeddings.parquet"
    rows = zip(
        *pq.read_table(path, columns=["vec_id", "embedding", "label"])
        .to_pydict()
        .values()
    )
    result = queries.hard_negative_triples(spark.read.parquet(path))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]
    assert sorted(map(tuple, result.collect())) == brute_force_negatives(list(rows), 50)
