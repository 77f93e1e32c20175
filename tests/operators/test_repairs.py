"""Test leveling, quotas, hierarchies and cascades on edge cases not covered by the sample data."""

from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tableguard.operators import cascade, quotas
from tableguard.operators.catalog import Catalog
from tableguard.operators.constraints import ForeignKey, PrimaryKey
from tableguard.operators.hierarchy import compute_increments_to_outrank
from tableguard.operators.leveling import level
from tableguard.settings import SLICE_ROWS
from tests.support.compare import assert_rebalanced, to_sorted_tuples

AMOUNTS = st.lists(st.none() | st.integers(-9, 40), max_size=6)
BINS = st.tuples(st.none() | st.integers(-5, 60), AMOUNTS)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(BINS, min_size=30, max_size=60))
@example([(34, [20, 15, 3]), (20, [20, 15, 3]), (-1, [2, None, 0]), (3, [5, 5, -4])])
def test_leveling_matches_iterative_decrement_reference(spark, bins):
    expected = []
    for key, (capacity, amounts) in enumerate(bins):
        while capacity is not None and sum(filter(None, amounts)) > capacity:
            decremented = [amount and amount - (amount > 0) for amount in amounts]
            if decremented == amounts:
                break
            amounts = decremented
        expected += [(key, position, amount) for position, amount in enumerate(amounts)]

    child_rows = [
        (key, *entry)
        for key, (_, amounts) in enumerate(bins)
        for entry in enumerate(amounts)
    ]
    children_df = spark.createDataFrame(child_rows, "bin int, place int, kg int")
    parents_df = spark.createDataFrame(
        [(key, b[0]) for key, b in enumerate(bins)], "bin int, max int"
    )
    assert (
        to_sorted_tuples(level(children_df, parents_df, "bin", "kg", "max")) == expected
    )


def test_leveling_scales_to_large_amounts(spark):
    children_df = spark.createDataFrame(
        [(1, 2**31 - 1), (1, 2**31 - 2)], "bin int, kg int"
    )
    parents_df = spark.createDataFrame([(1, 10)], "bin int, max int")
    assert to_sorted_tuples(level(children_df, parents_df, "bin", "kg", "max")) == [
        (1, 4),
        (1, 5),
    ]


@pytest.mark.parametrize("receiver_count", [0, 4, 30])
def test_rebalance_reassigns_as_many_as_possible_when_owners_share_items(
    spark, receiver_count
):
    pairs = [(owner, item) for owner in range(100, 104) for item in range(5)]
    pairs += [
        (owner, item) for owner in range(receiver_count) for item in range(owner % 3)
    ]
    assignments_df = spark.createDataFrame(pairs, "owner bigint, item int")
    rebalanced_df = quotas.rebalance(
        assignments_df, spark.range(receiver_count).toDF("owner"), "owner", "item", 3
    )
    assert_rebalanced(pairs, range(receiver_count), to_sorted_tuples(rebalanced_df))


def test_rejected_request_leaves_key_available_to_next_owner(spark):
    requests = [
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("c", 2),
        ("c", 3),
        ("c", None),
        ("d", None),
        ("e", 0),
    ]
    rows = [(seq, *request) for seq, request in enumerate(requests)]
    requests_df = spark.createDataFrame(rows, "seq int, key string, owner int")
    existing_df = spark.createDataFrame([("z", 0)], "key string, owner int")
    admitted_df = quotas.admit_in_order(
        requests_df, existing_df, "key", "owner", "seq", limit=1
    )
    assert to_sorted_tuples(admitted_df, "key", "owner") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", None),
    ]


def test_long_rejection_chain_is_processed_in_bounded_slices(spark, configured):
    requests_df = spark.range(3000).selectExpr(
        "id AS seq",
        "(id + 1) div 2 AS key",
        "if(id % 1000 < 998, id div 2, NULL) AS owner",
    )
    with configured({SLICE_ROWS: "1200"}):
        admitted_df = quotas.admit_in_order(
            requests_df, requests_df.limit(0), "key", "owner", "seq", limit=1
        )

    keys, owners, expected = set(), set(), []
    for seq, key, owner in to_sorted_tuples(requests_df):
        if key not in keys and (owner is None or owner not in owners):
            keys.add(key)
            owners.add(owner)
            expected.append((seq, key, owner))
    assert to_sorted_tuples(admitted_df) == expected


def test_increments_propagate_up_deep_hierarchy_and_are_null_in_cycles(spark):
    chain = [(node, 0, node + 1) for node in range(200)]
    cycle = [(200, 0, 201), (201, 0, 202), (202, 0, 200)]
    large_gap = [(300, 10**12, 301), (301, 0, None)]
    members_df = spark.createDataFrame(
        chain + cycle + large_gap, "id int, value bigint, superior int"
    )
    assert dict(compute_increments_to_outrank(members_df, step=5).collect()) == {
        **{node: node for node in range(1, 200)},
        **dict.fromkeys([200, 201, 202]),
        301: 10**12 // 5 + 1,
    }


def _make_folder_catalog(df, *fk_columns: str) -> Catalog:
    foreign_keys = tuple(
        ForeignKey(name, "folder", name, "folder", "path") for name in fk_columns
    )
    return Catalog(
        {"folder": df.schema}, (PrimaryKey("pk", "folder", ("path",)),), foreign_keys
    )


def test_finds_dependent_rows_in_self_referencing_table_with_long_cycle(spark):
    cycle = [(f"f{i}", f"f{(i - 1) % 150}") for i in range(150)]
    df = spark.createDataFrame(
        [*cycle, ("x", "y"), ("y", "x"), ("z", None)], ["path", "inside"]
    )
    seeds = {"folder": df.where("path IN ('f0', 'f20')")}
    dependents_df = cascade.find_dependent_rows(
        _make_folder_catalog(df, "inside"), {"folder": df}, seeds
    )["folder"]
    expected_depths = {f"f{i}": i - 20 * (i >= 20) for i in range(150)}
    assert Counter(map(tuple, dependents_df.collect())) == Counter(
        expected_depths.items()
    )


def test_rejects_overlapping_foreign_key_cycles(spark):
    df = spark.createDataFrame([("a", "a", "a")], ["path", "inside", "copy_of"])
    with pytest.raises(ValueError, match="more than one ring"):
        cascade.find_dependent_rows(
            _make_folder_catalog(df, "inside", "copy_of"), {"folder": df}, {}
        )
