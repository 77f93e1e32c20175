"""Test running aggregates, folds and interval aggregates against plain Python reference loops."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, struct, zeroifnull
from tableguard.operators.components import connected_components
from tableguard.operators.running import (
    last_value,
    add_shuffled_row_number,
    running,
    last_value_or_default,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples

SCHEMA = "account int, seq bigint, shop int, amount int"


@pytest.fixture(scope="module")
def payments():
    """Return payments skewed toward one account, with `seq` spanning the full bigint range."""
    rng = random.Random(5)
    seq_values = [-(2**63), *sorted(rng.sample(range(-2000, 2000), 298)), 2**63 - 1]
    return [
        {
            "account": rng.choice([7, 7, 7, 7, None, None, 1, 2]),
            "seq": seq,
            "shop": rng.choice([None, 1, 2, 3]),
            "amount": rng.choice([None, *range(-6, 9)]),
        }
        for seq in seq_values
    ]


@pytest.mark.parametrize(
    ("inclusive", "row_bound"), [(True, None), (False, None), (False, 200)]
)
def test_running_aggregates_span_block_boundaries(
    spark, payments, inclusive, row_bound
):
    def build_expected_row(row: dict) -> dict:
        account_rows = [
            other for other in payments if other["account"] == row["account"]
        ]
        frame_rows = [
            other for other in account_rows if other["seq"] < row["seq"] + inclusive
        ]
        amounts = [
            other["amount"] for other in frame_rows if other["amount"] is not None
        ]
        shop_amounts = [-99] + [
            other["amount"] for other in frame_rows if other["shop"] == 1
        ]
        return row | {
            "total": sum(amounts) if amounts else None,
            "last": shop_amounts[-1],
        }

    result_df = running(
        spark.createDataFrame(payments, SCHEMA),
        ["account"],
        ["seq"],
        inclusive=inclusive,
        row_bound=row_bound,
        total=(F.sum, col("amount")),
        last=last_value("amount", "seq", col("shop") == 1),
    )
    result_df = result_df.withColumn("last", last_value_or_default("last", lit(-99)))
    assert_same_rows(result_df, map(build_expected_row, payments))


def test_shuffled_row_numbers_are_dense_and_independent_of_partitioning(spark):
    first, second = (
        to_sorted_tuples(
            add_shuffled_row_number(
                spark.range(200, numPartitions=n_partitions),
                [],
                ["id"],
                "n",
                3,
                row_bound,
            )
        )
        for n_partitions, row_bound in [(2, None), (7, 200)]
    )
    assert first == second
    assert sorted(row_number for _, row_number in first) == list(range(1, 201))


@pytest.mark.parametrize("row_bound", [3, 2**30, None])
def test_nulls_sort_first_regardless_of_row_bound(spark, row_bound):
    df = spark.sql("VALUES (NULL, 1), (5L, 10), (9999L, 100) AS t(seq, amount)")
    result_df = running(
        df, [], ["seq"], row_bound=row_bound, total=(F.sum, col("amount"))
    )
    assert to_sorted_tuples(result_df) == [(None, 1, None), (5, 10, 1), (9999, 100, 11)]


def _apply_payment(payment, account_state, shop_state):
    """Apply a payment, rejecting it if it would exceed the account or per-shop limit."""
    amount = payment.amount or 0
    balance = account_state.get("balance", 0)
    if balance + amount > 20 or shop_state.get("spent", 0) + amount > 12:
        return False, balance
    account_state["balance"], shop_state["spent"] = (
        balance + amount,
        shop_state.get("spent", 0) + amount,
    )
    return True, balance + amount


def _build_payment_result_expr(prior_payments, payment):
    def sum_paid(predicate):
        amounts = F.filter(
            prior_payments, lambda prior: prior["paid"] & predicate(prior)
        )["amount"]
        return aggregate(amounts, lit(0), lambda acc, amount: acc + zeroifnull(amount))

    amount = zeroifnull(payment["amount"])
    balance = sum_paid(lambda _: lit(True))
    spent = sum_paid(lambda prior: prior["shop"].eqNullSafe(payment["shop"]))
    within_limits = (balance + amount <= 20) & (spent + amount <= 12)
    return struct(
        within_limits.alias("paid"),
        (balance + within_limits.cast("int") * amount).alias("balance"),
    )


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    path_nodes = random.Random(6).sample(range(1, 200), 199)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((-1, -n) for n in range(2, 60)),
        (500, 500),
        (None, 600),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert to_sorted_tuples(components_df) == [
        (n, -59 if n < 0 else 1) for n in range(-59, 200) if n
    ]
