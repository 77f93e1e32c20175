import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tableguard.operators import extremes, joins
from tableguard.operators.narrowing import narrow
from tableguard.settings import BROADCAST_KEYS
from tests.support.compare import to_sorted_tuples
from tests.support.plans import get_executed_plan

# Disable automatic broadcast joins and lower the AQE thresholds so small test data counts as skewed.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def numbers(spark, values):
    return spark.createDataFrame([(value,) for value in values], "n int")


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, configured, key_type
):
    key = expr("if(id % 3 = 0, 0, id % 5000)").cast(key_type)
    df = spark.range(90_000, numPartitions=8).withColumn("key", key)
    min_df = df.groupBy("key").agg(F.min("id").alias("lowest"))
    max_df = df.groupBy("key").agg(F.max("id").alias("highest"))
    with configured(LARGE_TABLE_CONFIG):
        joined_df = joins.lookup_join(
            joins.lookup_join(df, min_df, "key"), max_df, "key"
        )
        counts_df = joined_df.groupBy("key").agg(
            expr("count_if(id BETWEEN lowest AND highest)")
        )
        assert sum(count for _, count in counts_df.collect()) == 90_000
        assert get_executed_plan(counts_df).count("skew=true") == 2


def test_null_safe_join_is_opt_in(spark):
    df = numbers(spark, [None, 1])
    lookup_df = numbers(spark, [None, 1]).selectExpr("n", "'x' AS v")
    assert to_sorted_tuples(joins.lookup_join(df, lookup_df, "n")) == [
        (None, None),
        (1, "x"),
    ]
    assert to_sorted_tuples(
        joins.lookup_join(df, lookup_df, "n", nulls_match=True)
    ) == [(None, "x"), (1, "x")]


@pytest.mark.parametrize("wider", ["bigint", "decimal(12,2)"])
def test_join_keys_of_different_numeric_types_match(spark, wider):
    lookup_df = numbers(spark, [-1, 2, 2]).select(col("n").cast(wider))
    assert to_sorted_tuples(
        joins.semi_join(numbers(spark, [-1, 1, 2]), lookup_df, "n")
    ) == [(-1,), (2,)]


@pytest.mark.parametrize(
    ("listed", "passing"),
    [([], [None, 1, 2]), ([1, 1], [2]), ([1, None], []), ([None], [])],
)
def test_filter_not_in_follows_sql_null_semantics(spark, listed, passing):
    filtered_df = joins.filter_not_in(
        numbers(spark, [None, 1, 2]), "n", numbers(spark, listed)
    )
    assert [value for (value,) in to_sorted_tuples(filtered_df)] == passing


def test_lookup_exactly_one_distinguishes_null_value_from_zero_or_multiple_matches(
    spark,
):
    lookup_df = spark.createDataFrame(
        [(1, None), (2, "a"), (2, "a"), (None, "b")], "n int, v string"
    )
    assert to_sorted_tuples(
        joins.lookup_exactly_one(numbers(spark, [None, 1, 2]), lookup_df, "n")
    ) == [
        (None, 0, "NO_DATA_FOUND", None),
        (1, 1, "FOUND", None),
        (2, 2, "TOO_MANY_ROWS", None),
    ]


def test_max_of_others_handles_ties_and_singletons_and_limits_groups_before_shuffle(
    spark,
):
    expected = [(None, 9, None), ("a", None, 5), ("a", 3, 5), ("a", 5, 3), ("b", 4, 4)]
    expected += [("b", 4, 4), ("c", 1, None)]
    df = spark.createDataFrame([row[:2] for row in expected], "team string, score int")
    result_df = extremes.add_max_of_others(df, df, ["team"], "score", "best")
    assert to_sorted_tuples(result_df) == expected
    assert "2, Partial" in get_executed_plan(result_df)


@pytest.mark.parametrize("limit", ["2", "1"])
def test_narrow_filters_by_key_with_and_without_broadcast(spark, configured, limit):
    tables = {"cut": numbers(spark, range(10)), "other": numbers(spark, range(10))}
    with configured({BROADCAST_KEYS: limit}):
        filtered_tables = narrow(tables, ["cut"], numbers(spark, [3, 3, 4]), "n")
    assert (filtered_tables["cut"].count(), filtered_tables["other"].count()) == (2, 10)


def test_finds_common_neighbours_whichever_side_has_lower_degree(spark):
    items_by_person = {"ann": range(20), "bo": [3, 40], "cy": []}
    items_by_shop = {"mall": range(0, 60, 2), "stall": [3, 4]}
    pairs = [(person, shop) for person in items_by_person for shop in items_by_shop]
    left_df, right_df = (
        spark.createDataFrame(
            [(node, item) for node in adjacency for item in adjacency[node]], columns
        )
        for adjacency, columns in [
            (items_by_person, ["person", "item"]),
            (items_by_shop, ["shop", "item"]),
        ]
    )
    pairs_df = spark.createDataFrame(pairs, ["person", "shop"])
    result_df = joins.join_common_neighbours(
        pairs_df, left_df, right_df, ("person", "shop"), "item"
    )
    assert to_sorted_tuples(result_df) == [
        (person, shop, item)
        for person, shop in pairs
        for item in items_by_person[person]
        if item in items_by_shop[shop]
    ]
