"""Test that running aggregates incur block-splitting overhead only for groups larger than a block."""

import pytest
from pyspark.sql.functions import col, when

from tableguard.operators.running import add_row_number
from tests.support.compare import to_sorted_tuples
from tests.support.plans import plan_of


def test_small_groups_use_single_window(spark):
    df = spark.range(900).selectExpr("id", "id % 9 AS account")
    numbered_df = add_row_number(df, ["account"], ["id"], "place", row_bound=900)
    assert to_sorted_tuples(numbered_df, "id", "place") == [
        (n, n // 9 + 1) for n in range(900)
    ]
    assert plan_of(numbered_df).count("Window [") == 1


@pytest.mark.parametrize("hot", [-1, None])
def test_skewed_group_is_split_into_blocks(spark, hot):
    account = when(col("id") >= 600, col("id")).otherwise(hot)
    df = spark.range(900).withColumn("account", account)
    numbered_df = add_row_number(df, ["account"], ["id"], "place", row_bound=900)
    assert to_sorted_tuples(numbered_df, "id", "place") == [
        (n, n + 1 if n < 600 else 1) for n in range(900)
    ]
    assert plan_of(numbered_df).count("Window [") == 4
